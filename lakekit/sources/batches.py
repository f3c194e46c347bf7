"""Landing batches as immutable JSON-lines files, many batches in one job.

Every batch has a folder of its own under ``root/batches``, named by a hash of its id, so ids that a
file system would confuse (in case, with slashes, very long) stay apart.  ``root/finished`` holds the
success markers: readers see a batch only once it has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.lake import JSON_TIME_OPTIONS


def _folder_name():
    return F.sha2("batch_id", 256).alias("batch")


def _existing(spark: SparkSession, root: str) -> DataFrame:
    """Folder names of all batches under ``root``, finished or not."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batches")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return spark.createDataFrame([(n.removeprefix("batch="),) for n in names if n.startswith("batch=")], "batch string")


def land_batches(lines: DataFrame, root: str) -> None:
    """Write the lines of each ``batch_id`` as a new batch.

    If any of the ids exists already, nothing is written and FileExistsError is raised.  Jobs that
    land the same id at the same moment must be kept apart by their scheduler.
    """
    ids = lines.select("batch_id", _folder_name()).distinct()
    if taken := ids.join(_existing(lines.sparkSession, root), "batch", "left_semi").first():
        raise FileExistsError(f"batch {taken['batch_id']!r} exists; batches are never changed")
    named = lines.select("*", _folder_name()).hint("rebalance", "batch")
    named.write.mode("append").partitionBy("batch").options(**JSON_TIME_OPTIONS).json(f"{root}/batches")


def finish_batches(ids: DataFrame, root: str) -> None:
    """Give the batches in ``ids`` (batch_id) their success markers; marking one twice is harmless."""
    ids.select(_folder_name()).distinct().write.mode("append").parquet(f"{root}/finished")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All lines of finished batches.  A line that doesn't fit the schema is an error, never a loss."""
    lines = (
        spark.read.schema(f"{schema}, batch string")
        .options(mode="FAILFAST", maxStringLen=2**31 - 1, **JSON_TIME_OPTIONS)
        .json(f"{root}/batches")
    )
    finished = spark.read.schema("batch string").parquet(f"{root}/finished")
    return lines.join(finished, "batch", "left_semi").drop("batch")
