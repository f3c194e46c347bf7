"""Data quality checks: not-null, unique, accepted values, range and foreign key.

All checks over one subject run in a single aggregation pass; a foreign-key check adds one
anti join against the distinct referenced keys.  The result has one row per check:
``(check_name, total_rows, failed_rows, passed)``.  NULL fails only not-null checks, unique
counts surplus rows (``count(c) - count(distinct c)``), ranges are inclusive, an empty subject
passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    name: str
    column: str


@dataclass(frozen=True)
class Unique:
    name: str
    column: str


@dataclass(frozen=True)
class AcceptedValues:
    name: str
    column: str
    values: tuple


@dataclass(frozen=True)
class InRange:
    name: str
    column: str
    low: float | None
    high: float | None


@dataclass(frozen=True)
class Condition:
    """A custom row check: rows where ``failing`` is true fail (null counts as passing)."""
    name: str
    failing: Column


@dataclass(frozen=True)
class ForeignKey:
    """Rows whose non-null key matches no row of ``reference`` fail."""
    name: str
    columns: tuple
    reference: DataFrame
    reference_columns: tuple


def _failed_expr(check) -> Column:
    if isinstance(check, NotNull):
        return F.count_if(F.col(check.column).isNull())
    if isinstance(check, Unique):
        return F.count(check.column) - F.count_distinct(check.column)
    if isinstance(check, AcceptedValues):
        c = F.col(check.column)
        return F.count_if(c.isNotNull() & ~c.isin(*check.values))
    if isinstance(check, InRange):
        c = F.col(check.column)
        bad = F.lit(False)
        if check.low is not None:
            bad = bad | (c < check.low)
        if check.high is not None:
            bad = bad | (c > check.high)
        return F.count_if(c.isNotNull() & bad)
    if isinstance(check, Condition):
        return F.count_if(F.coalesce(check.failing, F.lit(False)))
    raise TypeError(f"not an aggregate check: {check!r}")


def check_quality(df: DataFrame, checks: Sequence) -> DataFrame:
    """Run ``checks`` over ``df``; one output row per check, in the order given."""
    simple = [c for c in checks if not isinstance(c, ForeignKey)]
    parts = []
    if simple:
        aggs = [F.count(F.lit(1)).alias("__total")] + [
            _failed_expr(c).alias(f"__f{i}") for i, c in enumerate(simple)
        ]
        stacked = ", ".join(f"'{c.name}', __f{i}" for i, c in enumerate(simple))
        parts.append(
            df.agg(*aggs).selectExpr(
                f"stack({len(simple)}, {stacked}) AS (check_name, failed_rows)", "__total AS total_rows"
            )
        )
    for fk in (c for c in checks if isinstance(c, ForeignKey)):
        keys = [F.col(k).alias(f"__k{i}") for i, k in enumerate(fk.columns)]
        ref = fk.reference.select(
            *[F.col(k).alias(f"__k{i}") for i, k in enumerate(fk.reference_columns)]
        ).distinct()
        subject = df.select(*keys).withColumn("__all", F.lit(1))
        non_null = reduce(lambda a, b: a & b, [F.col(f"__k{i}").isNotNull() for i in range(len(keys))])
        joined = subject.join(ref.withColumn("__hit", F.lit(1)), [f"__k{i}" for i in range(len(keys))], "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(non_null & F.col("__hit").isNull()).alias("failed_rows"),
            ).select(F.lit(fk.name).alias("check_name"), "failed_rows", "total_rows")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "check_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        (F.col("failed_rows") == 0).alias("passed"),
    )


def assert_passed(results: DataFrame) -> None:
    """Raise when any check in a ``check_quality`` result failed."""
    failed = results.where(~F.col("passed")).select("check_name", "failed_rows").collect()
    if failed:
        detail = ", ".join(f"{r.check_name}={r.failed_rows}" for r in failed)
        raise AssertionError(f"data quality checks failed: {detail}")


def value_sketches(rows: DataFrame, date: str, value: str, k: int = 1024) -> DataFrame:
    """Per date the number of non-null values and a quantile sketch of them, which later days can merge."""
    return rows.where(F.col(value).isNotNull()).groupBy(date).agg(
        F.count(F.lit(1)).alias("day_values"), F.kll_sketch_agg_double(value, k).alias("sketch"))


def value_drift(sketches: DataFrame, date: str, max_shift: float, days: int = 7, points: int = 250) -> DataFrame:
    """Compare each date's values with those of the ``days`` before: day_values, base_values, shift and drifted.

    ``shift`` is the largest difference between the two cumulative shares, looked up at evenly spaced
    quantiles of both sides; it is off by at most 1 / points and the error of the sketches.  It is null
    without earlier values.  Only sketches are read, one row a date.
    """
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.date_add(date, d))).alias(date)
    base = sketches.select(later, "day_values", "sketch").groupBy(date).agg(
        F.sum("day_values").alias("base_values"), F.kll_merge_agg_double("sketch").alias("base"))
    both = sketches.join(base, date, "left")
    ranks = F.array(*[F.lit(i / points) for i in range(points + 1)])
    both = both.select("*", F.kll_sketch_get_quantile_double("sketch", ranks).alias("own"), F.kll_sketch_get_quantile_double("base", ranks).alias("earlier"))

    def share(quantiles: str, x: Column) -> Column:
        """Share of values up to x: the highest rank whose quantile isn't above it."""
        return F.greatest(F.size(F.filter(quantiles, lambda q: q <= x)) - 1, F.lit(0)) / points

    apart = F.transform(F.concat("own", "earlier"), lambda x: F.abs(share("own", x) - share("earlier", x)))
    found = both.withColumn("shift", F.when(F.col("base").isNotNull(), F.array_max(apart)))
    return found.select(date, "day_values", F.coalesce("base_values", F.lit(0)).cast("bigint").alias("base_values"), "shift",
                        F.coalesce(F.col("shift") > max_shift, F.lit(False)).alias("drifted"))
