"""Keyed reconciliation between two snapshots of the same entities.

Keys match exactly and must be non-null.  :func:`insert_missing`, :func:`upsert` and
:func:`diff_snapshots` also expect each key to be unique on each side (``check_quality`` with a
``Unique`` check verifies it).  Every operator returns a new snapshot; none writes over its input.
All of them are joins on the key, so Spark shuffles both sides by key once (or broadcasts a side
that the planner measures as small) and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys_only(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys)


def find_missing(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``expected`` whose key is absent from ``actual``."""
    return expected.join(_keys_only(actual, keys), list(keys), "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` unchanged plus the ``source`` rows whose key it lacks (idempotent)."""
    return target.unionByName(find_missing(source, target, keys))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` rows whole (the source wins, nulls included) plus ``target`` rows whose key
    the source lacks (idempotent)."""
    return source.unionByName(find_missing(target, source, keys))


def delete_keys(target: DataFrame, removals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` without the listed keys; keys absent from the target are skipped."""
    return target.join(_keys_only(removals, keys), list(keys), "left_anti")


def changed_map_keys(left: Column, right: Column, ignore: Sequence[str] = ()) -> Column:
    """Sorted keys whose entries differ between two maps, null-safely.  A key present with a
    null value differs from an absent key; keys in ``ignore`` are skipped."""
    if ignore:
        left = F.map_filter(left, lambda k, _: ~k.isin(*ignore))
        right = F.map_filter(right, lambda k, _: ~k.isin(*ignore))
    lk, rk = F.map_keys(left), F.map_keys(right)
    every = F.array_distinct(F.concat(lk, rk))
    differs = F.filter(every, lambda k: (F.array_contains(lk, k) != F.array_contains(rk, k))
                       | ~F.try_element_at(left, k).eqNullSafe(F.try_element_at(right, k)))
    return F.array_sort(differs)


def diff_snapshots(
    actual: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] = (),
    map_column: str | None = None,
    ignore_map_keys: Sequence[str] = (),
    protect: Column | None = None,
) -> DataFrame:
    """Label every key ``create``, ``update``, ``delete``, ``noop`` or ``blocked``.

    ``compare`` columns compare null-safely and ``map_column`` compares per map key (ignoring
    ``ignore_map_keys``).  ``changed`` lists the differing column names and map keys, sorted.
    ``protect`` is a condition over the actual row's columns (referenced as ``a.<col>``): a
    delete it matches becomes ``blocked``.  Output: the keys, ``in_desired``, ``in_actual``,
    structs ``d`` and ``a`` of the two rows, ``action`` and ``changed``.
    """
    keys = list(keys)
    value_cols = [c for c in desired.columns if c not in keys]
    d = desired.select(*keys, F.struct(*value_cols).alias("d"))
    a = actual.select(*keys, F.struct(*[c for c in actual.columns if c not in keys]).alias("a"))
    joined = d.join(a, keys, "full_outer")
    diffs = [F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"a.{c}")), F.array(F.lit(c)))
             .otherwise(F.array().cast("array<string>")) for c in compare]
    if map_column:
        diffs.append(changed_map_keys(F.col(f"d.{map_column}"), F.col(f"a.{map_column}"), ignore_map_keys))
    changed = F.array_sort(F.concat(*diffs)) if diffs else F.array().cast("array<string>")
    in_d, in_a = F.col("d").isNotNull(), F.col("a").isNotNull()
    protected = F.coalesce(protect, F.lit(False)) if protect is not None else F.lit(False)
    action = (
        F.when(~in_a, "create")
        .when(~in_d & protected, "blocked")
        .when(~in_d, "delete")
        .when(F.size(changed) > 0, "update")
        .otherwise("noop")
    )
    return joined.select(
        *keys, in_d.alias("in_desired"), in_a.alias("in_actual"), "d", "a", action.alias("action"),
        F.when(action == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed"),
    )
