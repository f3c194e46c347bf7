"""Covering address blocks, traffic subtotals and drift of values, against plain computations."""

from __future__ import annotations

import ipaddress
import random

import numpy as np
from pyspark.sql import functions as F

from lakekit.operators.audit import covering_blocks
from lakekit.operators.quality import value_drift, value_sketches
from lakekit.operators.telemetry import scope_telemetry
from lakekit.plans import network, telemetry


def test_blocks_are_the_shortest_exact_cover(spark):
    rng = random.Random(6)
    addresses = {0, 2**32 - 1, *range(65_500, 66_600), *range(10 * 2**16, 10 * 2**16 + 300)}
    addresses |= {base + rng.randrange(40) for base in (5_000, 900_000, 2**31 - 20) for _ in range(40)}
    found = covering_blocks(spark.createDataFrame([(a,) for a in addresses], "ip bigint"), "ip").collect()
    assert len(found) == len(addresses)
    expected = ipaddress.collapse_addresses(ipaddress.ip_address(a) for a in sorted(addresses))
    assert {(r["net"], r["prefix"]) for r in found} == {(int(n.network_address), n.prefixlen) for n in expected}


def test_unmatched_blocks_hold_all_unmatched_flows(spark, sf0001):
    flows = spark.read.parquet(f"{sf0001}/flow_logs.parquet").join(network.classify_flows(spark, sf0001), "flow_id").where("verdict = 'unmatched'")
    blocks = network.unmatched_source_blocks(spark, sf0001).collect()
    assert sum(b["flows"] for b in blocks) == flows.count()
    assert sum(b["bytes"] for b in blocks) == flows.agg(F.sum("bytes")).first()[0]
    expected = ipaddress.collapse_addresses(ipaddress.ip_address(r[0]) for r in flows.select("src_ip").distinct().collect())
    assert {b["cidr"]: b["addresses"] for b in blocks} == {str(n): n.num_addresses for n in expected}


def test_subtotals_add_up_and_sources_are_close(spark, sf0001):
    rows = network.traffic_subtotals(spark, sf0001).collect()
    flows = [
        (r["start_time"].date(), r["range_name"], r["protocol"].strip().lower(), r["bytes"], r["src_ip"] if r["valid"] else None)
        for r in spark.read.parquet(f"{sf0001}/flow_logs.parquet").join(network.label_source_ip(spark, sf0001).drop("src_ip"), "flow_id").collect()
    ]
    names = ("day", "range_name", "protocol")
    expected = {}
    for mask in range(8):
        level = "+".join(n for i, n in enumerate(names) if mask >> i & 1) or "total"
        for flow in flows:
            key = (level, *[flow[i] if mask >> i & 1 else None for i in range(3)])
            group = expected.setdefault(key, [0, 0, set()])
            group[0] += 1
            group[1] += flow[3]
            group[2] |= {flow[4]} - {None}
    assert len(rows) == len(expected)
    for r in rows:
        count, size, sources = expected[r["level"], r["day"], r["range_name"], r["protocol"]]
        assert (r["flows"], r["bytes"]) == (count, size)
        assert abs(r["sources"] - len(sources)) <= 0.05 * len(sources)


def test_shift_is_close_to_the_exact_distance(spark):
    rng = np.random.default_rng(3)
    days = [rng.lognormal(3, 1, 4000) for _ in range(9)] + [rng.lognormal(3.6, 1, 4000), np.repeat([5.0, -7.0], 500)]
    rows = [(i + 1 + 9 * (i > 9), float(x)) for i, values in enumerate(days) for x in values] + [(2, None)]
    for scale in (1, 1e6):
        table = spark.createDataFrame(rows, "d int, value double").select(F.date_add(F.to_date(F.lit("2026-11-01")), F.col("d") - 1).alias("day"), F.col("value") * scale)
        found = value_drift(value_sketches(table.toDF("day", "value"), "day", "value"), "day", 0.1).orderBy("day").collect()
        assert [r["day_values"] for r in found] == [len(v) for v in days]
        assert (found[0]["shift"], found[0]["drifted"], found[0]["base_values"]) == (None, False, 0)
        for i in range(1, 10):
            base = np.concatenate(days[max(0, i - 7) : i])
            points = np.concatenate([days[i], base])
            shares = [np.searchsorted(np.sort(v), points, side="right") / len(v) for v in (days[i], base)]
            exact = np.abs(shares[0] - shares[1]).max()
            assert abs(found[i]["shift"] - exact) <= 0.02 and found[i]["base_values"] == len(base)
        assert [r["drifted"] for r in found] == [False] * 9 + [True, False]


def test_only_errors_of_listed_namespaces_are_kept(spark):
    rows = [("a", "ERROR"), ("a", "INFO"), ("a", None), ("b", "ERROR"), (None, "ERROR"), ("a", "error")]
    log = spark.createDataFrame(rows, "namespace string, severity string")
    assert [tuple(r) for r in scope_telemetry(log, ["a"], errors_only=True).collect()] == [("a", "ERROR")]
    assert scope_telemetry(log, errors_only=True).count() == 3


def test_counters_of_containers_and_routes_dont_mix(spark, tmp_path):
    """Made-up counters of one pod and code; each only rises, but their samples alternate."""
    rows = [(minute, c, route, start + minute) for minute in range(4) for c, route, start in (("x", "/a", 10.0), ("x", "/b", 500.0), ("y", "/a", 90.0))]
    frame = spark.createDataFrame(rows, "minute int, container string, route string, value double")
    ts = F.timestamp_seconds(F.lit(1_793_600_000) - F.lit(1_793_600_000) % 3600 + F.col("minute") * 60)
    frame.select(ts.alias("ts"), F.lit("n").alias("namespace"), F.lit("p").alias("pod"), "container", F.lit("http_requests_total").alias("metric"),
                 F.create_map(F.lit("code"), F.lit("200"), F.lit("route"), "route").alias("labels"), "value", ts.alias("received_at"),
                 ).write.parquet(f"{tmp_path}/metric_samples.parquet")
    found = telemetry.counter_increase_hourly(spark, str(tmp_path)).collect()
    assert [(r["code"], r["increase"], r["resets"]) for r in found] == [("200", 9.0, 0)]
