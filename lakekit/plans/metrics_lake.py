"""Metric samples in the lake: a day-partitioned table with repeats removed, and retention
applied by dropping whole expired day partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.telemetry import SAMPLE_COLUMNS, distinct_samples
from lakekit.plans.telemetry import REPORT_AS_OF, RETENTION_DAYS
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import OwnedTable
from lakekit.sources.tables import read_table


def land_samples(spark: SparkSession, tables_dir: str, path: str) -> OwnedTable:
    """Write metric samples, repeats kept once with their earliest arrival, by UTC day."""
    ensure_utc(spark)
    kept = distinct_samples(read_table(spark, tables_dir, "metric_samples"), keep="min")
    return OwnedTable(spark, path, "day").write(kept.withColumn("day", F.to_date("ts")))


def land_metric_samples(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the metric samples as a day-partitioned lake table and read it back."""
    root = lake_root or new_run_dir(spark, "lake")
    table = land_samples(spark, tables_dir, f"{root}/curated/metric_samples")
    return table.read().select(*SAMPLE_COLUMNS, "day")


def expired_days(days: list[str], as_of: str, retention_days: int = RETENTION_DAYS) -> list[str]:
    """Days whose whole span ends at or before ``as_of - retention_days``."""
    instant = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    cutoff = instant - dt.timedelta(days=retention_days)
    out = []
    for d in days:
        start = dt.datetime.combine(dt.date.fromisoformat(d), dt.time(), tzinfo=dt.timezone.utc)
        if start + dt.timedelta(days=1) <= cutoff:
            out.append(d)
    return out


def expire_metric_partitions(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                             lake_root: str | None = None) -> DataFrame:
    """Land the metric table, then drop the day partitions outside the retention window.

    Only partition folders are removed; retained partitions are not rewritten, so a day that
    still holds a retained instant stays whole.
    """
    root = lake_root or new_run_dir(spark, "lake")
    table = land_samples(spark, tables_dir, f"{root}/curated/metric_samples")
    table.drop_partitions(expired_days(table.partition_values(), as_of))
    return table.read().select(*SAMPLE_COLUMNS, "day")
