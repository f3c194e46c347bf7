"""Retention, breach episodes, counter increases and the skew-safe series helpers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakekit.operators.series import hour_bucket, with_neighbour, with_running_sum
from lakekit.operators.telemetry import counter_increases, retain, sustained_breaches
from lakekit.plans.warehouse import sessionize

T0 = dt.datetime(2026, 11, 1)


def test_retain_cutoff_is_inclusive(spark):
    df = spark.createDataFrame([(T0 - dt.timedelta(days=7),), (T0 - dt.timedelta(days=7, microseconds=1),),
                                (T0 + dt.timedelta(days=1),), (None,)], "ts timestamp")
    kept = retain(df, "ts", "2026-11-01T00:00:00Z", 7).collect()
    assert sorted(r.ts for r in kept) == [T0 - dt.timedelta(days=7), T0 + dt.timedelta(days=1)]


def _episodes_brute(samples, threshold, min_seconds):
    out, run = [], []
    for ts, v in sorted(samples, key=lambda s: (s[0], s[1] if s[1] == s[1] and s[1] is not None else -1)):
        if v is not None and v == v and v > threshold:
            run.append((ts, v))
            continue
        if run:
            out.append(run)
        run = []
    if run:
        out.append(run)
    return sorted((r[0][0], r[-1][0], len(r), max(v for _, v in r)) for r in out
                  if (r[-1][0] - r[0][0]).total_seconds() >= min_seconds)


def test_breaches_match_brute_force(spark):
    rng = random.Random(3)
    samples = []
    for i in range(3000):
        v = rng.choice([rng.uniform(60, 100), 80.0, None, float("nan")]) if i % 17 == 0 else rng.uniform(79.5, 100)
        samples.append((T0 + dt.timedelta(seconds=15 * i + (3600 * 5 if i > 1500 else 0)), v))
    df = spark.createDataFrame([("ns", "p", ts, v) for ts, v in samples], "namespace string, pod string, ts timestamp, value double")
    got = sorted((r.start_ts, r.end_ts, r.samples, r.peak)
                 for r in sustained_breaches(df, ["namespace", "pod"], "ts", ["value"], "value", 80.0, 600).collect())
    expected = _episodes_brute(samples, 80.0, 600)
    assert expected and got == expected


def test_counter_increase_through_reset(spark):
    df = spark.createDataFrame([("s", T0 + dt.timedelta(minutes=m), v) for m, v in
                                [(0, 10.0), (1, 15.0), (2, 3.0), (3, None), (4, 4.0), (70, 10.0)]],
                               "k string, ts timestamp, value double")
    got = sorted((r.ts, r.increase, r.reset) for r in counter_increases(df, ["k"], "ts", "value").collect())
    assert [(g[1], g[2]) for g in got] == [(5.0, False), (3.0, True), (1.0, False), (6.0, False)]


def test_series_helpers_match_plain_windows(spark):
    rng = random.Random(11)
    data = [(rng.choice(["hot"] * 8 + ["a", "b", None]), T0 + dt.timedelta(seconds=rng.randrange(3 * 86400)), i,
             rng.randrange(3)) for i in range(4000)]
    df = spark.createDataFrame(data, "k string, ts timestamp, seq long, v long")
    order = ["ts", "seq"]
    mine = with_running_sum(with_neighbour(df, ["k"], order, ["seq"], hour_bucket("ts"), out="prev"),
                            ["k"], order, F.col("v"), hour_bucket("ts"), out="run")
    w = Window.partitionBy("k").orderBy(*order)
    plain = df.select("seq", F.lag("seq").over(w).alias("p"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    expected = {r.seq: (r.p, r.run) for r in plain.collect()}
    got = {r.seq: (r.prev.seq if r.prev else None, r.run) for r in mine.collect()}
    assert got == expected


def test_sessions_gap_of_exactly_thirty_minutes_continues(spark):
    ev = [(1, 1, T0, "submit", 1.0), (2, 1, T0 + dt.timedelta(minutes=30), "view", None),
          (3, 1, T0 + dt.timedelta(minutes=60, seconds=1), "view", None),
          (4, 1, T0 + dt.timedelta(minutes=60, seconds=1), "submit", 2.0), (5, 2, T0, "view", None)]
    df = spark.createDataFrame(ev, "event_id long, user_id long, ts timestamp, event_type string, value double")
    got = sorted((r.user_id, r.session_start, r.events, r.submits, r.total_value) for r in sessionize(df).collect())
    assert got == [(1, T0, 2, 1, 1.0), (1, T0 + dt.timedelta(minutes=60, seconds=1), 2, 1, 2.0), (2, T0, 1, 0, None)]


def test_series_and_sessions_broadcast_nothing_that_grows_with_the_rows(spark):
    ev = [(i, i % 3, T0 + dt.timedelta(minutes=7 * i * (1 + i % 3)), "view", 1.0) for i in range(300)]
    df = spark.createDataFrame(ev, "event_id long, user_id long, ts timestamp, event_type string, value double")

    def plan(found):
        return found._jdf.queryExecution().executedPlan().toString()

    before = with_neighbour(df, ["user_id"], ["ts", "event_id"], ["ts"], hour_bucket("ts"))
    assert "SortMergeJoin" in plan(before) and "Broadcast" not in plan(before)
    assert "Join" not in plan(sessionize(df))
    order = Window.partitionBy("user_id").orderBy("ts")
    begins = F.coalesce(F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order)) > 840_000_000, F.lit(True))
    starts = df.withColumn("begins", begins).where("begins").select("user_id", "ts").collect()
    found = sessionize(df, 840).collect()
    assert sorted((r.user_id, r.session_start) for r in found) == sorted(map(tuple, starts))
    assert sum(r.events for r in found) == len(ev)


def test_arrival_delay_counts_repeats_once_at_first_arrival(spark, tmp_path):
    from lakekit.plans.telemetry import metric_arrival_delay
    from lakekit.sources.tables import SCHEMAS

    utc = dt.timezone.utc
    noon = dt.datetime(2026, 11, 1, 12, tzinfo=utc)

    def at(seconds, micros=0):
        return noon + dt.timedelta(seconds=seconds, microseconds=micros)

    def sample(ts, received, namespace="a", job="x", value=1.0):
        return (ts, namespace, "p", "c", "up", {"job": job}, value, received)

    rows = [
        sample(at(0), at(5)),
        sample(at(0), at(1800)),                   # the same sample again, arriving later
        sample(at(0), at(3), job="y"),             # other labels: another sample
        sample(at(15), at(615)),                   # exactly at the allowance: not late
        sample(at(30), at(630, 1)),                # one microsecond past it: late
        sample(at(3585), at(3584), value=float("nan")),  # received before its timestamp
        sample(at(45), at(46), value=None),
        sample(at(3600), at(3600 + 6 * 3600)),     # next hour, six hours late
        sample(at(0), at(2), namespace="b"),
    ]
    spark.createDataFrame(rows, SCHEMAS["metric_samples"]).write.parquet(f"{tmp_path}/metric_samples.parquet")
    got = {(r.hour_start.replace(tzinfo=None), r.namespace): (r.samples, r.late_samples, r.early_samples,
                                                               r.avg_delay_seconds, r.max_delay_seconds)
           for r in metric_arrival_delay(spark, str(tmp_path)).collect()}
    hour = noon.replace(tzinfo=None)
    assert got == {
        (hour, "a"): (6, 1, 1, pytest.approx((5 + 3 + 600 + 600.000001 - 1 + 1) / 6, abs=1e-9), 600.000001),
        (hour + dt.timedelta(hours=1), "a"): (1, 1, 0, 21600.0, 21600.0),
        (hour, "b"): (1, 0, 0, 2.0, 2.0),
    }
