"""Warehouse tables in the session catalog, stored as external Parquet tables.

Tables live at explicit paths under the shared root, so the data survives the cluster and no
machine-local warehouse folder is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class SchemaMismatch(ValueError):
    """Incoming columns do not match the target table's columns."""


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def load_table(df: DataFrame, database: str, table: str, path: str, mode: str = "append") -> DataFrame:
    """Load ``df`` into a warehouse table by ``append`` (columns matched by name; a missing or
    extra column is an error and nothing is written) or ``overwrite``."""
    spark = df.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    if mode == "append" and spark.catalog.tableExists(f"{database}.{table}"):
        target_cols = spark.table(name).columns
        check_same_columns(df.columns, target_cols)
        df.select(*target_cols).write.mode("append").insertInto(name)
    else:
        df.write.mode("overwrite" if mode == "overwrite" else "errorifexists").option(
            "path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def check_same_columns(incoming: Sequence[str], target: Sequence[str]) -> None:
    missing = sorted(set(target) - set(incoming))
    extra = sorted(set(incoming) - set(target))
    if missing or extra:
        raise SchemaMismatch(f"missing columns {missing}, extra columns {extra}")


def read_table(
    spark: SparkSession, database: str, table: str, columns: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Scan a warehouse table; filters and projections reach the Parquet scan."""
    df = spark.table(qualified(database, table))
    if where:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def register_table(spark: SparkSession, database: str, table: str, path: str, schema: str, partition_by: str) -> DataFrame:
    """Make a partitioned Parquet folder that a job maintains known as a warehouse table, with its current partitions."""
    ensure_database(spark, database)
    name = qualified(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet PARTITIONED BY ({partition_by}) LOCATION '{path}'")
    if spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true":  # the catalog keeps a list of partitions
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
