"""Batch reports over the raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.plans.landing import committed_lines, decode_lines
from lakekit.session import ensure_utc
from lakekit.sources.tables import read_table
from lakekit.streaming.jobs import decode_records

PARTITION = ["topic", "partition"]
RECORD_ORDER = ["timestamp", "topic", "partition", "offset"]
LINE_ORDER = ["received_at", "batch_id", "file_name", "line_no"]
COMPARED = ["user_id", "event_type", "ts", "value"]


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, gaps and redelivered payloads.

    A redelivery is a record whose (key, value) bytes repeat an earlier offset's.  Payloads are
    grouped by a SHA-256 digest of the value, so the shuffle moves 32 bytes per record rather
    than the payload, and partial counts are combined map-side.
    """
    records = read_table(spark, tables_dir, "topic_records")
    stats = records.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("__offsets"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    payloads = records.groupBy(*PARTITION, F.col("key").isNull().alias("__no_key"), F.col("key"),
                               F.sha2(F.col("value"), 256).alias("__digest")).agg(F.count(F.lit(1)).alias("n"))
    repeats = payloads.groupBy(*PARTITION).agg(F.sum(F.col("n") - 1).alias("redelivered"))
    out = stats.join(repeats, PARTITION, "left")
    return out.select(
        *PARTITION, "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("__offsets")).alias("missing_offsets"),
        F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
        "first_ts", "last_ts",
    )


def topic_vs_landing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids that reached only one of the two feeds: decoded in the topic but absent from
    the curated landing events (``found_in = 'topic'``), or the reverse (``'landing'``).

    Each side is reduced to one row per event id by an aggregation (the topic's first record,
    the landing's curated copy: the newest decoded line of a committed batch) with map-side
    partial results; both come out hash-partitioned
    on event_id, so the full outer join between them adds no further shuffle.  ``copies`` is
    the number of decoded records of the id on the side where it was found.
    """
    ensure_utc(spark)
    records = decode_records(read_table(spark, tables_dir, "topic_records")).where(F.col("status") == "ok")
    topic_ids = records.groupBy("event_id").agg(
        F.min_by(F.struct(*COMPARED), F.struct(*RECORD_ORDER)).alias("t"),
        F.count(F.lit(1)).alias("t_copies"),
    )
    lines = committed_lines(read_table(spark, tables_dir, "ingest_lines"),
                            read_table(spark, tables_dir, "ingest_batches"))
    landing_ids = decode_lines(lines).where(F.col("status") == "ok").groupBy("event_id").agg(
        F.max_by(F.struct(*COMPARED), F.struct(*LINE_ORDER)).alias("l"),
        F.count(F.lit(1)).alias("l_copies"),
    )
    joined = topic_ids.join(landing_ids, "event_id", "full_outer")
    only = joined.where(F.col("t").isNull() | F.col("l").isNull())
    in_topic = F.col("t").isNotNull()
    return only.select(
        "event_id",
        F.when(in_topic, F.lit("topic")).otherwise(F.lit("landing")).alias("found_in"),
        *[F.when(in_topic, F.col(f"t.{c}")).otherwise(F.col(f"l.{c}")).alias(c) for c in COMPARED],
        F.when(in_topic, F.col("t_copies")).otherwise(F.col("l_copies")).alias("copies"),
    )
