"""Client history across loads, and streams that report missing events and silent pods, with restarts."""

from __future__ import annotations

import itertools
import time
from collections import defaultdict

from pyspark.sql import functions as F

from lakekit.plans import contributors
from lakekit.streaming import watch

# Made-up events: batch, event id, user, client, day; event 4 is sent again with another user and day.
EVENTS = [
    ("a", 1, 1, "web/1", 1), ("a", 2, 1, "web/1", 9), ("a", 3, 2, "ios/1", 3), ("b", 5, 1, "ios/1", 5), ("b", 4, 2, "ios/2", 4),
    ("c", 4, 1, "ios/2", 6), ("c", 6, 1, "web/1", 5), ("c", 7, 3, "ios/1", 1),
]


def test_history_is_the_same_for_loads_in_any_order(spark, tmp_path):
    body = F.format_string('{"event_id": %d, "user_id": %d, "event_type": "view", "ts": "2026-11-%02dT00:00:00Z"}', "event_id", "user_id", "day")
    rows = spark.createDataFrame(EVENTS, "batch_id string, event_id long, user_id long, client string, day int")
    lines = rows.select("batch_id", F.lit("f").alias("file_name"), F.col("event_id").cast("int").alias("line_no"),
                        F.timestamp_seconds(F.ascii("batch_id") * 1000).alias("received_at"), "client", body.alias("body"))
    expected = [
        (1, 1, "web/1", 1, 5, 1), (1, 2, "ios/1", 5, 5, 1), (1, 3, "web/1", 5, 6, 1), (1, 4, "ios/2", 6, 9, 1), (1, 5, "web/1", 9, None, 1),
        (2, 1, "ios/1", 3, None, 1), (3, 1, "ios/1", 1, None, 1),
    ]
    for order in itertools.islice(itertools.permutations("abc"), 0, 6, 2):
        for n in (1, 2, 3):
            batches = spark.createDataFrame([(b, True) for b in order[:n]], "batch_id string, committed_at boolean")
            table = f"history_{''.join(order)}"
            history = contributors.update_client_history(lines, batches, f"{tmp_path}/{table}", table)
        day = lambda t: t and t.day
        found = sorted((r.user_id, r.version, r.client, day(r.valid_from), day(r.valid_to), r.events) for r in history.collect())
        assert found == expected, order


def _files(spark, path, frames):
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def test_alarms_over_several_files_and_a_restart(spark, tmp_path):
    """Made-up arrivals in seconds; pod c is never seen again, and b's gap of exactly ten minutes is no silence."""
    files = [[("a", 0), ("b", 0), ("c", 5)], [("a", 500), ("b", 600), ("a", 700)], [("b", 1150), ("a", 1400), ("a", 2100)], [("b", 2101)]]

    def samples(rows):
        at = F.timestamp_seconds(F.col("s") + 1_793_600_000)
        return spark.createDataFrame(rows, "pod string, s long").select(
            at.alias("ts"), F.lit("n").alias("namespace"), "pod", F.lit("c").alias("container"), F.lit("up").alias("metric"),
            F.create_map(F.lit("job"), F.lit("j")).alias("labels"), F.lit(1.0).alias("value"), at.alias("received_at"))

    times = defaultdict(list)
    for pod, second in sorted(itertools.chain(*files), key=lambda r: r[1]):
        times[pod].append(second)
    expected = sorted((pod, a, b) for pod, seen in times.items() for a, b in zip(seen, [*seen[1:], None]) if (b or 2101) - a > 600)
    for cut in (2, 4):
        _files(spark, f"{tmp_path}/metric_samples.parquet", [samples(rows) for rows in files[cut - 2 : cut]])
        found = watch.silent_metric_alarms(spark, str(tmp_path), f"{tmp_path}/run", files_per_trigger=1).select(
            "pod", (F.unix_seconds("last_seen") - 1_793_600_000).alias("a"), (F.unix_seconds("resumed_at") - 1_793_600_000).alias("b")).collect()
    assert sorted(map(tuple, found)) == expected


def test_gaps_between_feeds_over_several_files_and_a_restart(spark, tmp_path):
    """Made-up arrivals by hour: event 1 reaches both feeds, 2 and 3 only one, 4 the other too late, 9 moves the clock."""
    landing, topic = [[(1, 0), (2, 1), (4, 2)], [(2, 3), (9, 200)]], [[(1, 40), (3, 41)], [(4, 51), (9, 201)]]
    body = F.format_string('{"event_id": %d, "user_id": 1, "event_type": "view", "ts": "2026-11-01T00:00:00Z"}', "event_id")
    at = F.timestamp_seconds(F.col("hour") * 3600 + 1_793_600_000)

    def rows(found):
        return spark.createDataFrame(found, "event_id long, hour long")

    for i in range(2):
        _files(spark, f"{tmp_path}/ingest_lines.parquet", [rows(landing[i]).select(
            F.lit("b").alias("batch_id"), F.lit("f").alias("file_name"), F.col("hour").cast("int").alias("line_no"), at.alias("received_at"),
            F.lit("c").alias("client"), body.alias("body"))])
        _files(spark, f"{tmp_path}/topic_records.parquet", [rows(topic[i]).select(
            F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.col("hour").alias("offset"), at.alias("timestamp"), F.lit(0).alias("timestampType"))])
        found = watch.feed_gaps_stream(spark, str(tmp_path), f"{tmp_path}/run", files_per_trigger=1)
    hours = ((F.unix_seconds("first_arrival") - 1_793_600_000) / 3600).cast("int")
    assert sorted(map(tuple, found.select("event_id", "found_in", "arrivals", hours).collect())) == [
        (2, "landing", 2, 1), (3, "topic", 1, 41), (4, "landing", 1, 2), (4, "topic", 1, 51)]
