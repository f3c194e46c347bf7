"""Lake zones: immutable landing batches and partitioned Parquet zones.

A landing batch is a folder of JSON lines plus a ``_SUCCESS`` marker written by the commit
protocol; a batch folder is written once (``errorifexists``), mirroring a create-only grant.
Curated zones are Parquet, partitioned by a date column, and rewritten partition by partition.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def zone_path(root: str, zone: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{dataset}"


def land_batch(df: DataFrame, root: str, dataset: str, batch_id: str) -> str:
    """Write ``df`` as one immutable JSON-lines landing batch; reusing an id is an error."""
    path = f"{zone_path(root, 'landing', dataset)}/batch_id={batch_id}"
    df.write.mode("errorifexists").options(**JSON_TIME_OPTIONS).json(path)
    return path


def land_text(lines: DataFrame, root: str, dataset: str, batch_id: str) -> str:
    """Write a column of raw text as one immutable landing batch, a line for each row."""
    path = f"{zone_path(root, 'landing', dataset)}/batch_id={batch_id}"
    lines.write.mode("errorifexists").text(path)
    return path


def read_zone(spark: SparkSession, root: str, zone: str, dataset: str, schema=None) -> DataFrame:
    """Scan a zone.  Landing needs a schema and keeps malformed lines in ``_corrupt_record``;
    batch folders without a ``_SUCCESS`` marker (uncommitted or failed writes) are skipped."""
    path = zone_path(root, zone, dataset)
    if zone != "landing":
        return spark.read.parquet(path)
    if schema is None:
        raise ValueError("landing reads need an explicit schema")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
    if "_corrupt_record" not in schema.names:
        schema = schema.add("_corrupt_record", StringType())
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    committed = [
        status.getPath().toString()
        for status in fs.listStatus(jvm_path)
        if status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            status.getPath(), "_SUCCESS"))
    ]
    reader = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("basePath", path)
        .options(**JSON_TIME_OPTIONS)
    )
    if not committed:
        return spark.createDataFrame([], schema)
    return reader.json(committed)


def write_zone(
    df: DataFrame,
    root: str,
    zone: str,
    dataset: str,
    partition_by: Sequence[str] = (),
    mode: str = "append",
) -> str:
    """Write a zone as Parquet.

    ``mode`` is ``append``, ``overwrite`` (replace everything) or ``replace_partitions``
    (replace only the partitions present in ``df``).  Output is rebalanced on the partition
    columns so adaptive execution sizes files evenly, without one task per partition value.
    """
    path = zone_path(root, zone, dataset)
    return write_parquet(df, path, partition_by, mode)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "append") -> str:
    writer_mode = "overwrite" if mode in ("overwrite", "replace_partitions") else mode
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode(writer_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option(
            "partitionOverwriteMode", "dynamic" if mode == "replace_partitions" else "static"
        )
    writer.parquet(path)
    return path


def _version_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers under ``root``, and whether each has its success marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(path) if fs.exists(path) else []:
        name = status.getPath().getName()
        if status.isDirectory() and re.fullmatch(r"v=[0-9]+", name):
            found[int(name[2:])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers N of the finished tables ``root/v=N``, in order."""
    return sorted(number for number, done in _version_folders(spark, root).items() if done)


def next_version(spark: SparkSession, root: str) -> str:
    """The folder ``root/v=N`` after all that exist, finished or not."""
    return f"{root.rstrip('/')}/v={max(_version_folders(spark, root), default=0) + 1}"


class OwnedTable:
    """A partitioned Parquet table whose folder this object created in the current run.

    Only such a table may lose partitions: :meth:`drop_partitions` refuses to touch a folder
    that existed before the object wrote it.  Partition folders are removed whole, so the
    partitions that stay are not rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self._fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.created = False

    def write(self, df: DataFrame) -> OwnedTable:
        """Write ``df`` partitioned by the partition column; a rewrite of the same data
        replaces the partitions it holds (dynamic overwrite) instead of appending."""
        if not self.created and self._fs.exists(self._fs_path):
            raise FileExistsError(f"{self.path} exists; an owned table is written to a fresh folder")
        write_parquet(df, self.path, [self.partition_col], mode="replace_partitions")
        self.created = True
        return self

    def partition_values(self) -> list[str]:
        """Partition values present on storage (one folder listing, no data read)."""
        prefix = f"{self.partition_col}="
        return sorted(
            s.getPath().getName()[len(prefix):] for s in self._fs.listStatus(self._fs_path)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)
        )

    def drop_partitions(self, values: Sequence[str]) -> list[str]:
        """Remove the listed partition folders of this table; returns those removed."""
        if not self.created:
            raise PermissionError(f"{self.path} was not created by this run")
        jvm = self.spark.sparkContext._jvm
        removed = []
        for value in values:
            folder = jvm.org.apache.hadoop.fs.Path(self._fs_path, f"{self.partition_col}={value}")
            if self._fs.exists(folder) and self._fs.delete(folder, True):
                removed.append(value)
        return removed

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
