"""Erasure of contributors who asked for deletion, from every table of the lake that holds their data.

The lake keeps landed lines by receive date, undecodable lines in quarantine, curated events by event
date and a copy of the message topic by day.  An erasure rewrites only the partitions that hold the
contributors' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.events import json_object
from lakekit.operators.sizing import broadcast_if_small
from lakekit.plans.landing import (
    CURATED_COLUMNS,
    LINE_KEY,
    choose_latest_rows,
    committed_lines,
    decode_lines,
    quarantine_rows,
)
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import write_parquet
from lakekit.sources.partitions import change_partitions, run_next, steps_folder, written_once
from lakekit.sources.tables import read_table


def names_user(text: Column, user_ids: Sequence[int]) -> Column:
    """Whether the text is a JSON object whose user_id is one of the ids, as an integer or a string of its digits.

    Only texts that spell such a member out, or hold escapes that may hide one, are parsed.
    """
    spelt_out = text.rlike(rf'"user_id"\s*:\s*"?-?({"|".join(str(i) for i in user_ids)})\b')

    def matches(found: Column) -> Column:
        value = F.call_function("variant_get", found, F.lit("$.user_id"), F.lit("variant"))
        kind = F.call_function("schema_of_variant", value)
        text_value = F.call_function("try_variant_get", found, F.lit("$.user_id"), F.lit("string"))
        return kind.isin("BIGINT", "STRING") & text_value.isin(*[str(i) for i in user_ids])

    return F.coalesce(F.get(F.transform(F.array(F.when(spelt_out | text.contains("\\"), json_object(text))), matches), 0), F.lit(False))


def build_lake(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Fill a new lake under ``root`` from the raw tables: landing, quarantine, curated and topic."""
    batches = read_table(spark, tables_dir, "ingest_batches")
    received = F.to_date("received_at")
    write_parquet(read_table(spark, tables_dir, "ingest_lines").withColumn("received_date", received), f"{root}/landing", ["received_date"])
    with steps_folder(spark, f"{root}/steps/build") as folder:
        decoded = written_once(spark, f"{folder}/decoded", lambda: decode_lines(committed_lines(spark.read.parquet(f"{root}/landing"), batches)))
        write_parquet(quarantine_rows(decoded).withColumn("received_date", received), f"{root}/quarantine", ["received_date"])
        write_parquet(choose_latest_rows(decoded.where(F.col("status") == "ok")), f"{root}/curated", ["event_date"])
    records = read_table(spark, tables_dir, "topic_records").withColumn("day", F.to_date("timestamp"))
    write_parquet(records, f"{root}/topic", ["day"])


def _remove(spark: SparkSession, path: str, column: str, folder: str, theirs: Column) -> None:
    """Remove the rows for which ``theirs`` is true from a partitioned table."""
    table = spark.read.parquet(path)
    change_partitions(
        spark, path, column, folder, lambda: table.where(theirs).select(column).distinct(),
        lambda partitions: table.where(F.col(column).isin(partitions)).where(~theirs))


def erase_users(spark: SparkSession, root: str, batches: DataFrame, user_ids: Sequence[int]) -> None:
    """Remove all rows of the users from the lake under ``root``; rows of others stay as they are.

    A curated event whose copy is removed falls back to the newest remaining copy, if another user has
    one.  Ids without rows change nothing.  If an erasure stops, the next one finishes it first.
    ``root/done`` keeps the erased ids, so that they can be left out of later restores.
    """

    def erase(users: DataFrame, folder: str) -> None:
        ids = [r[0] for r in users.collect()]  # the request itself
        landing = spark.read.parquet(f"{root}/landing")
        curated = spark.read.parquet(f"{root}/curated")
        theirs = names_user(F.col("body"), ids)
        lines = written_once(spark, f"{folder}/lines", lambda: landing.where(theirs).select(*LINE_KEY).distinct())
        gone = written_once(spark, f"{folder}/events", lambda: curated.join(lines, LINE_KEY, "left_semi").select("event_id", "event_date"))

        def remaining_copies() -> DataFrame:
            decoded = decode_lines(committed_lines(landing.where(~theirs).drop("received_date"), batches))
            copies = decoded.where(F.col("status") == "ok").join(broadcast_if_small(gone.select("event_id")), "event_id", "left_semi")
            return choose_latest_rows(copies)

        copies = written_once(spark, f"{folder}/copies", remaining_copies)

        def events(dates: list) -> DataFrame:
            kept = curated.where(F.col("event_date").isin(dates)).join(gone.select("event_id"), "event_id", "left_anti")
            return kept.unionByName(copies)

        dates = gone.select("event_date").union(copies.select("event_date")).distinct()
        change_partitions(spark, f"{root}/curated", "event_date", f"{folder}/curated", lambda: dates, events)
        _remove(spark, f"{root}/quarantine", "received_date", f"{folder}/quarantine", names_user(F.col("raw"), ids))
        has_key = F.coalesce(F.col("key").cast("string").isin(*[str(i) for i in ids]), F.lit(False))
        _remove(spark, f"{root}/topic", "day", f"{folder}/topic", has_key | names_user(F.col("value").cast("string"), ids))
        _remove(spark, f"{root}/landing", "received_date", f"{folder}/landing", theirs)  # last: the steps above read it

    run_next(spark, root, lambda: spark.createDataFrame([(int(i),) for i in user_ids], "user_id bigint"), erase)


def erase_contributors(spark: SparkSession, tables_dir: str, user_ids: Sequence[int] = (1, 2), root: str | None = None) -> DataFrame:
    """Build a lake from the raw tables, erase the contributors from it and return the curated events left.

    With the ``root`` of an existing lake, that one is used.
    """
    ensure_utc(spark)
    if not root:
        root = new_run_dir(spark, "lake")
        build_lake(spark, tables_dir, root)
    erase_users(spark, root, read_table(spark, tables_dir, "ingest_batches"), user_ids)
    return spark.read.parquet(f"{root}/curated").select(*CURATED_COLUMNS)
