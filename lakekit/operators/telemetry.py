"""Telemetry operators: retention, scoping, latest state, rollups and threshold episodes.

Series operators (episodes, counter increases, phase spells) never send a whole series to one
task: windows run per (series, hour) and the hours are stitched through small per-hour
summaries (``operators.series``), so one very busy pod is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.operators.series import hour_bucket, with_latest, with_neighbour, with_running_sum

SAMPLE_COLUMNS = ["ts", "namespace", "pod", "container", "metric", "labels", "value", "received_at"]


def retain(df: DataFrame, ts: str, as_of: str, days: int = 7, date_col: str | None = None) -> DataFrame:
    """Rows with ``ts >= as_of - days`` (the cutoff included; null ``ts`` dropped).

    ``as_of`` is an ISO instant supplied by the caller; the clock is never read.  With
    ``date_col`` (a date partition column) the same cutoff also prunes partitions at the scan.
    """
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    out = df.where(F.col(ts) >= cutoff)
    if date_col:
        out = out.where(F.col(date_col) >= F.to_date(cutoff))
    return out


def scope_telemetry(df: DataFrame, namespaces: Sequence[str] | None = None, errors_only: bool = False,
                    namespace_col: str = "namespace", severity_col: str = "severity") -> DataFrame:
    """Rows of allow-listed namespaces (exact names) and, optionally, only ``ERROR`` rows."""
    out = df
    if namespaces is not None:
        out = out.where(F.col(namespace_col).isin(*namespaces))
    if errors_only:
        out = out.where(F.col(severity_col) == "ERROR")
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: ``payload`` of the row greatest by ``order_by`` (which must break ties).

    An aggregation (``max_by`` with map-side partial results) rather than a window, so a key
    with many rows is combined in pieces before the shuffle.
    """
    best = F.max_by(F.struct(*payload), F.struct(*order_by)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def unhealthy_entities(log: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: Sequence[str],
                       healthy: Sequence[str] = ("Running", "Succeeded"), phase: str = "phase") -> DataFrame:
    """Entities whose latest ``phase`` is not one of ``healthy`` (exact; null is unhealthy)."""
    latest = latest_per_key(log, keys, order_by, payload)
    return latest.where(~F.coalesce(F.col(phase).isin(*healthy), F.lit(False)))


def is_number(value: Column) -> Column:
    """Not null and not NaN (Spark orders NaN above every number, so it must be excluded)."""
    return value.isNotNull() & ~F.isnan(value)


def distinct_samples(samples: DataFrame, keep: str = "min") -> DataFrame:
    """Samples equal in every column except ``received_at`` collapsed to one row, keeping the
    smallest (or largest) ``received_at``.  Labels are grouped as sorted entries because maps
    cannot be compared."""
    keys = [c for c in SAMPLE_COLUMNS if c not in ("labels", "received_at")]
    agg = F.min if keep == "min" else F.max
    grouped = samples.groupBy(*keys, F.array_sort(F.map_entries("labels")).alias("__labels")).agg(
        agg("received_at").alias("received_at"))
    return grouped.select(
        "ts", "namespace", "pod", "container", "metric",
        F.map_from_entries("__labels").alias("labels"), "value", "received_at")


def rollup_metrics(df: DataFrame, ts: str, dims: Sequence[str], value: str, width: str,
                   watermark: str | None = None) -> DataFrame:
    """Count, sum, min and max of numeric values per tumbling window of ``ts`` and ``dims``.

    Windows are half-open and UTC; a group with rows but no numeric value has count 0 and
    null sum, min and max; empty windows give no row.  With ``watermark`` the input is a
    stream and state older than the watermark is dropped.
    """
    src = df.withWatermark(ts, watermark) if watermark else df
    v = F.col(value)
    ok = is_number(v)
    grouped = src.groupBy(F.window(ts, width).alias("__w"), *dims).agg(
        F.count_if(ok).alias("samples"),
        F.sum(F.when(ok, v)).alias("value_sum"),
        F.min(F.when(ok, v)).alias("value_min"),
        F.max(F.when(ok, v)).alias("value_max"),
    )
    return grouped.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"),
                          *dims, "samples", "value_sum", "value_min", "value_max")


def sustained_breaches(df: DataFrame, keys: Sequence[str], ts: str, seq: Sequence[str], value: str,
                       threshold: float, min_duration_seconds: int) -> DataFrame:
    """Episodes where ``value > threshold`` holds for consecutive samples of a series.

    Each series is ordered by ``ts`` then ``seq``; any other sample (null, NaN, at or below the
    threshold) ends an episode, time gaps do not.  The episode id is the running count of
    non-breach samples, so breach samples sharing it form one episode.  Episodes lasting at
    least ``min_duration_seconds`` from first to last sample are kept.
    """
    v = F.col(value)
    breach = is_number(v) & (v > threshold)
    marked = df.withColumn("__breach", breach)
    numbered = with_running_sum(marked, keys, [ts, *seq], (~F.col("__breach")).cast("int"),
                                hour_bucket(ts), out="__episode")
    episodes = numbered.where("__breach").groupBy(*keys, "__episode").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("samples"), F.max(value).alias("peak"))
    span = F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))
    return episodes.where(span >= min_duration_seconds * 1_000_000).drop("__episode")


def counter_increases(df: DataFrame, keys: Sequence[str], ts: str, value: str, seq: Sequence[str] = ()) -> DataFrame:
    """Per consecutive pair of numeric samples of a counter series: ``increase`` (``v2 - v1``,
    or ``v2`` after a reset where ``v2 < v1``), ``reset`` and the later sample's ``ts``."""
    numeric = df.where(is_number(F.col(value)))
    paired = with_neighbour(numeric, keys, [ts, *seq], [value], hour_bucket(ts), out="__prev")
    prev = F.col(f"__prev.{value}")
    cur = F.col(value)
    return paired.where(F.col("__prev").isNotNull()).select(
        *keys, ts,
        F.when(cur >= prev, cur - prev).otherwise(cur).alias("increase"),
        (cur < prev).alias("reset"),
    )


def phase_spells(log: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], phase: str) -> DataFrame:
    """Each row except an entity's last opens a spell of its ``phase`` lasting until the next
    row's ``ts``; returns ``keys``, ``phase`` and ``seconds`` per spell."""
    nxt = with_neighbour(log, keys, [ts, *order], [ts], hour_bucket(ts), out="__next", direction="next")
    seconds = (F.unix_micros(F.col(f"__next.{ts}")) - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)
    return nxt.where(F.col("__next").isNotNull()).select(*keys, phase, seconds.alias("seconds"))


def with_report_in_force(rows: DataFrame, reports: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                         carry: Sequence[str], reported_at: str = "reported_at") -> DataFrame:
    """Every row with ``carry`` of its entity's latest report at or before the row's ``ts``, and that report's time.

    Among reports with equal ``ts`` the greatest by ``order`` is in force.  Rows older than the first
    report have nulls.  Rows and reports are laid out together by time, so no range join is needed.
    """
    row, report = F.struct(*rows.columns), F.struct(ts, *order, *carry)
    types = {name: frame.select(column.alias("c")).schema["c"].dataType for name, frame, column in (("row", rows, row), ("report", reports, report))}
    together = rows.select(*keys, ts, row.alias("row"), F.lit(None).cast(types["report"]).alias("report")).union(
        reports.select(*keys, ts, F.lit(None).cast(types["row"]), report))
    found = with_latest(together, keys, ts, F.col("report"), hour_bucket(ts), "last").where(F.col("row").isNotNull())
    return found.select("row.*", *[F.col(f"last.{c}").alias(c) for c in carry], F.col(f"last.{ts}").alias(reported_at))


def peak_running(log: DataFrame, entity: str, ts: str, order: Sequence[str], group: str, running: Column) -> DataFrame:
    """Per group and UTC day: ``peak``, the most entities running at one moment, and ``peak_at``, the first such moment.

    An entity is in the state of its latest row.  Starts and ends are added up in order of time; a
    change of nothing at every midnight carries the count over.  Days without a running entity give no row.
    """
    state = F.struct(F.col(group), F.coalesce(running, F.lit(False)).alias("running"))
    states = log.groupBy(entity, ts).agg(F.max_by(state, F.struct(*order)).alias("state"))
    changes = with_neighbour(states, [entity], [ts], ["state"], hour_bucket(ts), "before")
    was = F.col("before.state")
    steps = changes.select(ts, F.inline(F.array(
        F.struct(F.col(f"state.{group}").alias(group), F.col("state.running").cast("long").alias("step")),
        F.struct(was[group].alias(group), (-F.coalesce(was["running"], F.lit(False)).cast("long")).alias("step")),
    ))).where("step != 0")
    span = log.agg(F.date_trunc("day", F.min(ts)).alias("lo"), F.date_trunc("day", F.max(ts)).alias("hi")).where("lo is not null")
    midnights = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(ts))
    grid = midnights.crossJoin(F.broadcast(log.select(group).distinct())).select(ts, group, F.lit(0).cast("long").alias("step"))
    moments = steps.union(grid).groupBy(group, ts).agg(F.sum("step").alias("step"))
    counted = with_running_sum(moments, [group], [ts], F.col("step"), hour_bucket(ts), "running")
    best = F.max(F.struct("running", (-F.unix_micros(ts)).alias("early"))).alias("best")
    return counted.groupBy(group, F.to_date(ts).alias("day")).agg(best).where("best.running > 0").select(
        group, "day", F.col("best.running").alias("peak"), F.timestamp_micros(-F.col("best.early")).alias("peak_at"))
