"""Changes to partitioned Parquet tables that can be repeated after a stop.

Whatever a change needs is written once to a folder of its own before the table is touched.  Then
whole partitions are overwritten by plain Spark writes.  A run that stopped anywhere is started again
with the same folder: it reads what was finished there instead of a table that is changed by half, and
puts the same partitions in place again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.sizing import broadcast_if_small
from lakekit.sources.lake import committed_versions, next_version, write_parquet


@contextmanager
def steps_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """A folder for what a change needs, removed after the change if this run created it.

    If the change fails or stops, the folder stays for the next run, and one found here is never removed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    created = not fs.exists(path)
    yield folder
    if created:
        fs.delete(path, True)


def written_once(spark: SparkSession, folder: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """What ``compute`` returned in the first call for this folder that finished; it isn't called again after that."""
    if not committed_versions(spark, folder):
        compute().write.parquet(next_version(spark, folder))
    return spark.read.parquet(f"{folder}/v={committed_versions(spark, folder)[0]}")


def run_next(spark: SparkSession, root: str, task: Callable[[], DataFrame], work: Callable[[DataFrame, str], None]) -> None:
    """Run ``work(rows of the task, folder)`` and record the task under ``root/done``.

    A run that was stopped is finished first, with the task it had; then the new task follows.
    ``work`` must give the same result when it is repeated with the same folder.
    """
    resumed = True
    while resumed:
        number = max(committed_versions(spark, f"{root}/done"), default=0) + 1
        with steps_folder(spark, f"{root}/steps/{number}") as folder:
            resumed = bool(committed_versions(spark, f"{folder}/task"))
            rows = written_once(spark, f"{folder}/task", task)
            if not rows.isEmpty():
                work(rows, folder)
                rows.write.mode("append").parquet(f"{root}/done/v={number}")


def open_table(spark: SparkSession, path: str, schema, column: str) -> DataFrame:
    """The table at ``path``, partitioned by ``column``; it is created empty if missing."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(column).parquet(path)
    return spark.read.schema(schema).parquet(path)


def partition_values(rows: DataFrame, column: str) -> list:
    """The partitions that rows lie in, without null: at most as many values as the table has partitions."""
    return [r[0] for r in rows.where(F.col(column).isNotNull()).select(column).distinct().collect()]


def change_partitions(spark: SparkSession, path: str, column: str, folder: str, touched: Callable[[], DataFrame],
                      rows: Callable[[list], DataFrame], write: Callable[[DataFrame], None] | None = None) -> None:
    """Replace the partitions in ``touched`` by ``rows(partitions)`` and leave all others as they are.

    Partitions without new rows end empty.  ``write`` may overwrite the partitions in another way than usual.
    """
    partitions = partition_values(written_once(spark, f"{folder}/partitions", touched), column)
    if not partitions:
        return
    fresh = written_once(spark, f"{folder}/rows", lambda: rows(partitions))
    if write:
        write(fresh)
    else:
        write_parquet(fresh, path, [column], mode="replace_partitions")
    for value in set(partitions) - set(partition_values(fresh, column)):
        fresh.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def merge_newest(path: str, incoming: DataFrame, key: str, order: Sequence[str], column: str, folder: str,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Merge rows with distinct keys into a table: an incoming row replaces the stored one if it is greater by ``order``.

    Only partitions that gain or lose rows are rewritten.  Returns a row for each key that changed, with
    the structs ``new`` and ``old`` (null for new keys) of the partition column and ``carry``.
    """
    spark = incoming.sparkSession
    stored = open_table(spark, path, incoming.schema, column)
    kept, rank = F.struct(column, *carry), F.struct(*order)

    def compared() -> DataFrame:
        known = stored.select(key, kept.alias("old"), rank.alias("old_rank"))
        both = known.join(broadcast_if_small(incoming.select(key, rank.alias("rank"))), key)
        return both.select(key, "old", (F.col("rank") > F.col("old_rank")).alias("newer"))

    # Most keys are new.  Joins with the few that were stored before leave the whole rows where they are.
    met = broadcast_if_small(written_once(spark, f"{folder}/met", compared))
    changes = incoming.select(key, kept.alias("new")).join(met, key, "left").where(
        F.coalesce("newer", F.lit(True))).select(key, "new", "old")

    def rows(partitions: list) -> DataFrame:
        unchanged = stored.where(F.col(column).isin(partitions)).join(met.where("newer").select(key), key, "left_anti")
        return unchanged.unionByName(incoming.join(met.where("NOT newer").select(key), key, "left_anti"))

    both = changes.select(F.explode(F.array(f"new.{column}", f"old.{column}")).alias(column))
    change_partitions(spark, path, column, folder, lambda: both.distinct(), rows)
    return changes
