"""Jobs that keep the message topic and the landing batches together in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.series import with_running_sum
from lakekit.plans.landing import EVENT_FIELDS, curated_events
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import next_version, write_parquet
from lakekit.sources.tables import read_table
from lakekit.streaming.jobs import decode_records

EVENT_VALUES = [c for c in EVENT_FIELDS if c != "event_id"]
#: Offsets of a topic partition that are numbered in one task.
OFFSETS_PER_TASK = 1 << 18


def newest_records(decoded: DataFrame) -> DataFrame:
    """One row per event_id of decoded topic records, the one appended last; received_at is its append time."""
    values = F.struct(*EVENT_VALUES, F.col("timestamp").alias("received_at"))
    newest = F.max_by(values, F.struct("timestamp", "topic", "partition", "offset")).alias("r")
    return decoded.where(F.col("status") == "ok").groupBy("event_id").agg(newest).select("event_id", "r.*")


def merge_feeds(landing: DataFrame, topic: DataFrame) -> DataFrame:
    """Each event of two feeds once, whole from the side that received it later, or from landing if equal."""
    columns = [*EVENT_VALUES, "received_at"]
    both = landing.select("event_id", F.struct(*columns).alias("l")).join(
        topic.select("event_id", F.struct(*columns).alias("t")), "event_id", "full_outer")
    from_topic = F.col("l").isNull() | F.coalesce(F.col("t.received_at") > F.col("l.received_at"), F.lit(False))
    return both.select(
        "event_id", F.when(from_topic, F.col("t")).otherwise(F.col("l")).alias("e"),
        F.when(from_topic, "topic").otherwise("landing").alias("feed"),
        (F.col("l").isNotNull() & F.col("t").isNotNull()).alias("in_both"),
    ).select("event_id", "e.*", F.to_date("e.ts").alias("event_date"), "feed", "in_both")


def unify_event_feeds(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """One curated event table from landing batches and topic, partitioned by event_date.

    Every run publishes a whole new version under ``lake_root``, so a rerun adds no duplicates.
    """
    ensure_utc(spark)
    topic = newest_records(decode_records(read_table(spark, tables_dir, "topic_records")))
    events = merge_feeds(curated_events(spark, tables_dir), topic)
    path = write_parquet(events, next_version(spark, lake_root or new_run_dir(spark, "unified")), ["event_date"])
    return spark.read.parquet(path).select(
        "event_id", "user_id", "event_type", "ts", "event_date", "value", "task_id", "lang", "note", "received_at", "feed", "in_both")


def renumber_records(records: DataFrame) -> DataFrame:
    """Records with the offsets that a recreated topic gives them: from 0 without gaps, in their old order.

    Long partitions are numbered in blocks of offsets, so none has to pass through one task.
    """
    block = F.floor(F.col("offset") / OFFSETS_PER_TASK)
    numbered = with_running_sum(records, ["topic", "partition"], ["offset"], F.lit(1), block, "number")
    return numbered.select(
        "topic", "partition", (F.col("number") - 1).alias("new_offset"), F.col("offset").alias("old_offset"), "key", "value", "timestamp")


def restore_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the topic to the lake, then rebuild its records from that copy alone."""
    records = read_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "key", "value", "timestamp")
    copy = write_parquet(records, f"{new_run_dir(spark, 'topic-copy')}/records")
    return renumber_records(spark.read.parquet(copy))
