"""Skew-safe helpers for ordered series (sessions, runs, consecutive pairs).

A plain ``Window.partitionBy(series)`` sends each series to one task, so a series holding a
large share of all rows (a hot user, a hot pod) becomes one huge sort.  These helpers partition
the window by ``(series, bucket)`` instead, where ``bucket`` is a coarse time bucket derived
from the first ordering column, and stitch buckets together through a small per-bucket summary:

* :func:`with_neighbour` - the previous (or next) row's values, also across bucket boundaries;
* :func:`with_running_sum` - a running sum over the whole series, as bucket offset plus the
  running sum inside the bucket;
* :func:`with_latest` - the latest value of some rows of the series at the time of every row.

Series keys compare null-safely.  The ordering must be total within a series and the bucket
must never decrease along it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join a summary to its rows.  It grows with them, so it is never broadcast, however small Spark's estimate is."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys]).hint("merge")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    out: str = "prev",
    direction: str = "previous",
) -> DataFrame:
    """Add struct column ``out`` holding ``carry`` of the previous (or next) row of the series.

    ``out`` is null for the series' first (or last) row.
    """
    keys, order = list(keys), list(order)
    data = df.withColumn("__bucket", bucket)
    part = keys + ["__bucket"]
    payload = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(*order)
    if direction == "previous":
        inner = F.lag(payload).over(w)
        edge = F.max_by(payload, F.struct(*order))
        across = F.lag("__edge").over(Window.partitionBy(*keys).orderBy("__bucket"))
    else:
        inner = F.lead(payload).over(w)
        edge = F.min_by(payload, F.struct(*order))
        across = F.lead("__edge").over(Window.partitionBy(*keys).orderBy("__bucket"))
    local = data.withColumn(out, inner)
    summary = data.groupBy(*part).agg(edge.alias("__edge")).select(*part, across.alias("__across"))
    joined = _null_safe_join(local, summary, part, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__across"))).drop("__across", "__bucket")


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the series' rows up to and including this one."""
    keys, order = list(keys), list(order)
    data = df.withColumn("__bucket", bucket).withColumn("__v", value.cast("bigint"))
    part = keys + ["__bucket"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("__local", F.sum("__v").over(w))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = data.groupBy(*part).agg(F.sum("__v").alias("__total")).select(
        *part, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    joined = _null_safe_join(local, offsets, part, "left")
    return joined.withColumn(out, F.col("__local") + F.col("__offset")).drop(
        "__local", "__offset", "__v", "__bucket")


def with_latest(df: DataFrame, keys: Sequence[str], ts: str, value: Column, bucket: Column, out: str,
                strictly_before: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the series' rows up to this row's ``ts``, null values left out.

    ``value`` must grow with ``ts``, as a struct that begins with it does, so that the greatest is the
    latest.  Rows with an equal ``ts`` count too, unless ``strictly_before``.
    """
    keys = list(keys)
    data = df.withColumn("__bucket", bucket).withColumn("__value", value)
    part = [*keys, "__bucket"]
    until = Window.partitionBy(*part).orderBy(F.unix_micros(ts)).rangeBetween(
        Window.unboundedPreceding, -1 if strictly_before else Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = data.groupBy(*part).agg(F.max("__value").alias("__last")).select(*part, F.max("__last").over(before).alias("__earlier"))
    local = data.withColumn(out, F.max("__value").over(until))
    joined = _null_safe_join(local, earlier, part, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__earlier"))).drop("__earlier", "__value", "__bucket")


def day_bucket(ts: str) -> Column:
    return F.date_trunc("day", F.col(ts))


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))
