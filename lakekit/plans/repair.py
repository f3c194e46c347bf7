"""Repairs of the curated lake: quarantined lines that can be read after all, and partitions of many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.events import with_decoded_event
from lakekit.plans.landing import (
    CURATED_COLUMNS,
    LINE_KEY,
    LINE_ORDER,
    choose_latest_rows,
    committed_lines,
    decode_lines,
    quarantine_rows,
)
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import write_parquet
from lakekit.sources.partitions import change_partitions, merge_newest, run_next, written_once
from lakekit.sources.tables import read_table

#: Most rows in a data file after files were merged.
FILE_ROWS = 100_000


def land_with_quarantine(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Fill a new lake under ``root`` with curated events by event date and quarantined lines by receive date."""
    lines = committed_lines(read_table(spark, tables_dir, "ingest_lines"), read_table(spark, tables_dir, "ingest_batches"))
    decoded = decode_lines(lines)
    write_parquet(quarantine_rows(decoded).withColumn("received_date", F.to_date("received_at")), f"{root}/quarantine", ["received_date"])
    events = choose_latest_rows(decoded.where(F.col("status") == "ok")).withColumn("replayed", F.lit(False))
    write_parquet(events, f"{root}/curated", ["event_date"])


def replay_lines(spark: SparkSession, root: str) -> None:
    """Merge quarantined lines whose only fault is a ts in epoch milliseconds into the curated events.

    Each is one more copy of its event, and the newest copy wins.  The lines leave quarantine; all others stay.
    """
    quarantine = spark.read.parquet(f"{root}/quarantine")
    repaired = with_decoded_event(quarantine, "raw", epoch_millis=True).where(F.col("status") == "ok")

    def replay(keys: DataFrame, folder: str) -> None:
        newest = choose_latest_rows(repaired.join(keys, LINE_KEY, "left_semi")).withColumn("replayed", F.lit(True))
        incoming = written_once(spark, f"{folder}/incoming", lambda: newest)
        merge_newest(f"{root}/curated", incoming, "event_id", LINE_ORDER, "event_date", folder)
        change_partitions(
            spark, f"{root}/quarantine", "received_date", f"{folder}/quarantine",
            lambda: quarantine.join(keys, LINE_KEY, "left_semi").select("received_date").distinct(),
            lambda dates: quarantine.where(F.col("received_date").isin(dates)).join(keys, LINE_KEY, "left_anti"))

    run_next(spark, root, lambda: repaired.select(*LINE_KEY), replay)


def replay_quarantined_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the raw tables, repair what can be repaired in quarantine and return the curated events.

    With the ``root`` of an existing lake, that one is repaired.
    """
    ensure_utc(spark)
    if not root:
        root = new_run_dir(spark, "lake")
        land_with_quarantine(spark, tables_dir, root)
    replay_lines(spark, root)
    return spark.read.parquet(f"{root}/curated").select(*CURATED_COLUMNS, "replayed")


def _files(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Rows of every data file of a partitioned table."""
    return spark.read.parquet(path).groupBy(column, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def compact_partitions(spark: SparkSession, path: str, column: str, root: str, max_rows: int = FILE_ROWS) -> DataFrame:
    """Merge the files of each partition that has more than it needs, without changing its rows.

    Afterwards no file has more than ``max_rows`` rows.  Rows are numbered by their place in the files they
    lie in and dealt out by number, so large partitions are written by many tasks.  ``root`` keeps the steps
    of a run until it is done.  Returns rows, files_before and files_after of every partition.
    """
    before = spark.createDataFrame(_files(spark, path, column).toArrow())  # a row for each file
    needed = F.ceil(F.sum("rows") / max_rows)
    # A partition that fits into one file must be one; a larger one may have a file to spare.
    fine = (F.max("rows") <= max_rows) & (F.count(F.lit(1)) <= needed + F.when(needed > 1, 1).otherwise(0))
    untidy = before.groupBy(column).agg(fine.alias("fine")).where("NOT fine").select(column)

    def compact(partitions: DataFrame, folder: str) -> None:
        preceding = Window.partitionBy(column).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        places = _files(spark, path, column).select("file", F.coalesce(F.sum("rows").over(preceding), F.lit(0)).alias("first"))

        def dealt(values: list) -> DataFrame:
            table = spark.read.parquet(path)
            rows = table.where(F.col(column).isin(values)).select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
            number = F.floor((F.col("first") + F.col("place")) / max_rows)
            return rows.join(F.broadcast(places), "file").select(*table.columns, number.alias("__file"))

        def write(rows: DataFrame) -> None:
            files = rows.select(column, "__file").distinct().count()
            out = rows.repartition(files, column, "__file").drop("__file").write.mode("overwrite").partitionBy(column)
            out.option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows).parquet(path)

        change_partitions(spark, path, column, folder, lambda: partitions, dealt, write)

    run_next(spark, root, lambda: untidy, compact)
    counts = before.groupBy(column).agg(F.count(F.lit(1)).alias("files_before"))
    after = _files(spark, path, column).groupBy(column).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_after"))
    return after.join(counts, column).select(column, "rows", "files_before", "files_after")
