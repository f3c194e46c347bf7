"""Approximate distinct counts and quantiles stay inside their stated error bounds."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from lakekit.functions.ipv4 import is_valid_ipv4
from lakekit.plans import network, telemetry, warehouse
from lakekit.plans.landing import curated_events
from lakekit.sources.tables import read_table


def _distinct_ok(approx_rows, exact):
    for key, estimate in approx_rows:
        truth = exact[key]
        if truth <= 100:
            assert estimate == truth, (key, estimate, truth)
        else:
            assert abs(estimate - truth) <= 0.05 * truth, (key, estimate, truth)


def test_daily_users_estimate(spark, sf001):
    exact = {(r.event_date, r.client_family): r.n for r in curated_events(spark, sf001).groupBy(
        "event_date", F.substring_index("client", "/", 1).alias("client_family")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    got = [((r.event_date, r.client_family), r.n_users_approx) for r in warehouse.approx_daily_users(spark, sf001).collect()]
    assert len(got) == len(exact)
    _distinct_ok(got, exact)


def test_daily_sources_estimate(spark, sf001):
    labelled = network.label_source_ip(spark, sf001).where("valid").join(
        read_table(spark, sf001, "flow_logs").select("flow_id", "start_time"), "flow_id")
    exact = {(r.day, r.range_name): r.n for r in labelled.groupBy(F.to_date("start_time").alias("day"), "range_name").agg(
        F.count_distinct("src_ip").alias("n")).collect()}
    got = [((r.day, r.range_name), r.sources_approx) for r in network.approx_daily_sources(spark, sf001).collect()]
    assert len(got) == len(exact)
    _distinct_ok(got, exact)


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, estimate) + 1, bisect.bisect_right(values, estimate)
    assert hi >= lo, "estimate is not a value of the group"
    assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n, (q, lo, hi, n)


def test_value_quantiles_rank_bounds(spark, sf001):
    values = {}
    for r in curated_events(spark, sf001).where(F.col("value").isNotNull()).select("event_type", "value").collect():
        values.setdefault(r.event_type, []).append(r.value)
    for r in warehouse.approx_value_quantiles(spark, sf001).collect():
        assert r.n == len(values[r.event_type])
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            _rank_ok(values[r.event_type], est, q)


def test_cpu_percentiles_rank_bounds(spark, sf001):
    rows = read_table(spark, sf001, "metric_samples").where(
        (F.col("metric") == "cpu_utilization_percent") & F.col("value").isNotNull() & ~F.isnan("value"))
    values = {}
    for r in rows.select("namespace", F.to_date("ts").alias("day"), "value").collect():
        values.setdefault((r.namespace, r.day), []).append(r.value)
    for r in telemetry.approx_cpu_percentiles(spark, sf001).collect():
        group = values[(r.namespace, r.day)]
        assert r.n == len(group)
        _rank_ok(group, r.p50, 0.5)
        _rank_ok(group, r.p95, 0.95)


def test_valid_filter_is_shared(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("1.2.3.400",)], "ip string")
    assert df.where(is_valid_ipv4(F.col("ip"))).count() == 1
