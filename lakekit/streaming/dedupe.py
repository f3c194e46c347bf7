"""Streaming deduplication of redelivered topic events with bounded state.

Redeliveries of an event arrive within a horizon (two days) of its first record's timestamp.
Records are aggregated per event id and tumbling window of record time as long as the horizon:
per (event id, window) the state keeps the fields and order key of the earliest record by
(timestamp, topic, partition, offset), the copies and the first and last record time.  A
window's state is dropped once the watermark on record time (horizon behind the newest record)
passes its end, so state stays bounded.  The result table is partitioned by window; reading it merges the few
windows of an event id (earliest record wins, copies add up), which is exact even for an event
whose copies straddle a window boundary.

All of it is built-in aggregation on the JVM: no per-key Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.tables import stream_table
from lakekit.streaming.jobs import decode_records
from lakekit.streaming.sinks import run_to_table

ORDER = ["timestamp", "topic", "partition", "offset"]
FIELDS = ["user_id", "event_type", "ts", "value"]


def dedupe_events(decoded: DataFrame, horizon_hours: int = 48) -> DataFrame:
    """Per (event id, window): earliest record (fields and order key), copies, first and last
    record time.  A streaming DataFrame for update mode."""
    h = f"{horizon_hours} hours"
    ok = decoded.where(F.col("status") == "ok")
    return (
        ok.withWatermark("timestamp", h)
        .groupBy("event_id", F.window("timestamp", h).alias("w"))
        .agg(
            F.min_by(F.struct(*FIELDS), F.struct(*ORDER)).alias("first"),
            F.min(F.struct(*ORDER)).alias("first_key"),
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select("event_id", F.col("w.start").alias("window_start"), "first", "first_key",
                "copies", "first_seen", "last_seen")
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """One row per event id from its per-window aggregates."""
    merged = windows.groupBy("event_id").agg(
        F.min_by("first", "first_key").alias("first"),
        F.sum("copies").alias("copies"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("event_id", *[F.col(f"first.{c}").alias(c) for c in FIELDS],
                         F.col("copies").cast("bigint").alias("copies"), "first_seen", "last_seen")


def dedupe_topic_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                        files_per_trigger: int | None = None, horizon_hours: int = 48) -> DataFrame:
    """Streamed topic events with redeliveries removed: one row per event id, from its first
    record, with the number of copies and the first and last record time."""
    ensure_utc(spark)
    root = (root or new_run_dir(spark, "topic-dedupe")).rstrip("/")
    decoded = decode_records(stream_table(spark, tables_dir, "topic_records", files_per_trigger))
    return merge_windows(run_to_table(dedupe_events(decoded, horizon_hours), root, ["event_id", "window_start"], F.to_date("window_start")))
