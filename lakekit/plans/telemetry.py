"""Cluster telemetry jobs over metric samples and pod phase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.operators import telemetry as tm
from lakekit.operators.quality import AcceptedValues, Condition, NotNull, Unique, check_quality
from lakekit.session import ensure_utc
from lakekit.sources.tables import read_table

# Namespaces the monitoring stack watches.
WATCHED_NAMESPACES = ("monitoring", "kafka", "spark", "airflow", "ingest-api", "cert-manager", "external-secrets")
HEALTHY_PHASES = ("Running", "Succeeded")
RETENTION_DAYS = 7
# The instant reports are evaluated at when the caller passes none (end of the reporting month).
REPORT_AS_OF = "2026-12-01T00:00:00Z"
POD_KEY = ["pod_uid"]
POD_ORDER = ["ts", "event_id"]


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "metric_samples")


def retain_metric_samples(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Metric samples inside the seven-day retention window before ``as_of``."""
    return tm.retain(_samples(spark, tables_dir), "ts", as_of, RETENTION_DAYS)


def scope_watched_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric samples of the watched namespaces only."""
    return tm.scope_telemetry(_samples(spark, tables_dir), WATCHED_NAMESPACES)


def unhealthy_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods whose latest phase report is neither Running nor Succeeded."""
    events = read_table(spark, tables_dir, "pod_events")
    return tm.unhealthy_entities(events, POD_KEY, POD_ORDER, ["namespace", "pod", "phase", "reason", "ts"],
                                 HEALTHY_PHASES)


def rollup_metrics(spark: SparkSession, tables_dir: str, width: str = "5 minutes") -> DataFrame:
    """Five-minute count, sum, min and max per namespace and metric, repeats counted once."""
    samples = tm.distinct_samples(_samples(spark, tables_dir))
    return tm.rollup_metrics(samples, "ts", ["namespace", "metric"], "value", width)


def _episodes(spark: SparkSession, tables_dir: str, metric: str, keys: list[str], threshold: float,
              minutes: int, extra=None) -> DataFrame:
    samples = tm.distinct_samples(_samples(spark, tables_dir).where(F.col("metric") == metric))
    if extra is not None:
        samples = samples.withColumn(*extra)
    series = samples.select(*keys, "ts", "value", "container",
                            F.to_json(F.col("labels")).alias("__labels"))
    return tm.sustained_breaches(series, keys, "ts", ["value", "container", "__labels"], "value",
                                 threshold, minutes * 60)


def sustained_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes where a pod's CPU utilization stays above 80% for at least ten minutes."""
    out = _episodes(spark, tables_dir, "cpu_utilization_percent", ["namespace", "pod"], 80.0, 10)
    return out.select("namespace", "pod", "start_ts", "end_ts", "samples", "peak")


def consumer_lag_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes where a consumer group's lag stays above 1000 messages for 15 minutes or more."""
    group = ("consumer_group", F.col("labels").getItem("consumer_group"))
    out = _episodes(spark, tables_dir, "consumer_lag_messages", ["namespace", "pod", "consumer_group"],
                    1000.0, 15, extra=group)
    return out.select("namespace", "pod", "consumer_group", "start_ts", "end_ts", "samples", "peak")


def counter_increase_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly increase of every counter series, counting through resets."""
    counters = tm.distinct_samples(_samples(spark, tables_dir).where(F.col("metric").endswith("_total")))
    series = counters.select("namespace", "pod", "metric", F.col("labels").getItem("code").alias("code"),
                             "ts", "value", "container", F.to_json(F.col("labels")).alias("__labels"))
    keys = ["namespace", "pod", "metric", "code"]
    # Containers, routes and instances count apart; only their increases are added up.
    pairs = tm.counter_increases(series, [*keys, "container", "__labels"], "ts", "value", seq=["value"])
    return pairs.groupBy(*keys, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum("increase").alias("increase"), F.count_if("reset").alias("resets"))


def pod_restart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pod: events, failures, highest restart count and its latest state."""
    events = read_table(spark, tables_dir, "pod_events")
    latest = F.max_by(F.struct("namespace", "pod", "phase", "reason", "ts"), F.struct(*POD_ORDER))
    return events.groupBy("pod_uid").agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("phase") == "Failed").alias("failures"),
        F.max("restart_count").alias("max_restarts"),
    ).select("pod_uid", "l.namespace", "l.pod", "events", "failures", "max_restarts",
             F.col("l.phase").alias("last_phase"), F.col("l.reason").alias("last_reason"),
             F.col("l.ts").alias("last_ts"))


def pod_phase_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each pod spent in each reported phase, from consecutive phase reports."""
    events = read_table(spark, tables_dir, "pod_events").select("pod_uid", "ts", "event_id", "phase")
    spells = tm.phase_spells(events, POD_KEY, "ts", ["event_id"], "phase")
    return spells.groupBy("pod_uid", "phase").agg(
        F.count(F.lit(1)).alias("spells"), F.sum("seconds").alias("seconds"))


def namespace_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per namespace and day: pods seen, failed reports and the availability ratio."""
    ensure_utc(spark)
    events = read_table(spark, tables_dir, "pod_events")
    pods = events.groupBy("namespace", F.to_date("ts").alias("day")).agg(
        F.count_distinct("pod_uid").alias("pods_seen"),
        F.count_if(F.col("phase") == "Failed").alias("failed_events"))
    up = tm.distinct_samples(_samples(spark, tables_dir).where(F.col("metric") == "up"))
    ratio = up.groupBy("namespace", F.to_date("ts").alias("day")).agg(
        F.avg(F.when(tm.is_number(F.col("value")), F.col("value"))).alias("up_ratio"))
    both = pods.join(ratio, ["namespace", "day"], "full_outer")
    return both.select("namespace", "day",
                       F.coalesce("pods_seen", F.lit(0)).cast("bigint").alias("pods_seen"),
                       F.coalesce("failed_events", F.lit(0)).cast("bigint").alias("failed_events"),
                       "up_ratio")


def top_memory_pods_daily(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per day, the ``n`` pods with the highest peak memory working set."""
    mem = _samples(spark, tables_dir).where(
        (F.col("metric") == "container_memory_working_set_bytes") & tm.is_number(F.col("value")))
    peaks = mem.groupBy(F.to_date("ts").alias("day"), "namespace", "pod").agg(F.max("value").alias("peak_bytes"))
    # Spark keeps a partial top n per day in every task before the shuffle by day (a partial
    # window group limit), so a day moves at most n rows per task however many pods it has.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(
        F.col("peak_bytes").desc(), F.col("namespace"), F.col("pod")))
    return peaks.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n).select(
        "day", "rank", "namespace", "pod", "peak_bytes")


def approx_cpu_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Daily median and 95th percentile of CPU utilization per namespace (rank error at most
    n / accuracy, from mergeable summaries)."""
    cpu = _samples(spark, tables_dir).where(
        (F.col("metric") == "cpu_utilization_percent") & tm.is_number(F.col("value")))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return cpu.groupBy("namespace", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "namespace", "day", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def check_metric_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and NaN values, repeated samples, unknown namespaces and clock skew."""
    samples = _samples(spark, tables_dir).withColumn(
        "__sample", F.struct("ts", "namespace", "pod", "metric", F.array_sort(F.map_entries("labels"))))
    return check_quality(samples, [
        NotNull("value_not_null", "value"),
        Condition("value_is_number", F.isnan("value")),
        Unique("sample_unique", "__sample"),
        AcceptedValues("namespace_watched", "namespace", WATCHED_NAMESPACES),
        Condition("received_after_ts", F.col("received_at") < F.col("ts")),
    ])


def missing_watched_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the pod event log, watched namespaces that reported no pod events."""
    ensure_utc(spark)
    events = read_table(spark, tables_dir, "pod_events").select("namespace", F.to_date("ts").alias("day"))
    span = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(n) for n in WATCHED_NAMESPACES])).alias("namespace"))
    seen = events.where(F.col("namespace").isin(*WATCHED_NAMESPACES)).distinct()
    return grid.join(seen, ["day", "namespace"], "left_anti")


def pod_crash_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed pod reports per namespace, UTC day, reason and first line of the message, to spot
    repeated crash causes; multi-line crash messages are grouped by their first line."""
    ensure_utc(spark)
    failed = read_table(spark, tables_dir, "pod_events").where(F.col("phase") == "Failed")
    first_line = F.substring_index(F.col("message"), "\n", 1)
    return failed.groupBy("namespace", F.to_date("ts").alias("day"), "reason", first_line.alias("first_line")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("pod_uid").alias("pods"),
        F.max("restart_count").alias("max_restarts"),
    )


def node_daily_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and UTC day: pod reports, distinct pods, failed reports (phase exactly
    'Failed'), distinct pods that failed and the highest restart count, to spot bad nodes.

    Reports are first combined per pod, then per node, so both distinct counts come from one
    row per (node, day, pod) instead of two expanded distinct aggregations.
    """
    ensure_utc(spark)
    events = read_table(spark, tables_dir, "pod_events")
    per_pod = events.groupBy("node", F.to_date("ts").alias("day"), "pod_uid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("phase") == "Failed").alias("failed"),
        F.max("restart_count").alias("restarts"))
    return per_pod.groupBy("node", "day").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("pods"),
        F.sum("failed").cast("bigint").alias("failed_events"),
        F.count_if(F.col("failed") > 0).alias("failed_pods"),
        F.max("restarts").alias("max_restarts"))

def consumer_lag_by_topic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly consumer lag per topic and consumer group: numeric samples (repeats once), the
    largest and the average lag."""
    lag = tm.distinct_samples(_samples(spark, tables_dir).where(F.col("metric") == "consumer_lag_messages"))
    numeric = lag.where(tm.is_number(F.col("value")))
    return numeric.groupBy(
        F.col("labels").getItem("topic").alias("topic"),
        F.col("labels").getItem("consumer_group").alias("consumer_group"),
        F.date_trunc("hour", "ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("samples"), F.max("value").alias("max_lag"), F.avg("value").alias("avg_lag"))


def metric_arrival_delay(spark: SparkSession, tables_dir: str, allowance_seconds: int = 600) -> DataFrame:
    """How late metric samples arrive, per hour of sample time and namespace.

    A repeated sample counts once, at its first arrival.  Delay is ``received_at - ts``;
    ``late_samples`` are those later than the allowance (the ten minutes the streaming rollup
    waits), which a live rollup may leave out, and ``early_samples`` those received before their
    own timestamp (scraper clock skew).  Tells whether the streaming allowance fits the feed.
    """
    samples = tm.distinct_samples(_samples(spark, tables_dir))
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return samples.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "namespace").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(delay > allowance_seconds * 1_000_000).alias("late_samples"),
        F.count_if(delay < 0).alias("early_samples"),
        (F.avg(delay) / 1e6).alias("avg_delay_seconds"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def lag_breach_pod_failures(spark: SparkSession, tables_dir: str, lookback_minutes: int = 15) -> DataFrame:
    """Per episode of high consumer lag, the pod failures in its namespace shortly before and during it.

    Episodes are laid out over the hours they touch and meet failures by namespace and hour.
    """
    keys = ["namespace", "pod", "consumer_group", "start_ts", "end_ts"]
    episodes = consumer_lag_breaches(spark, tables_dir).select(*keys)
    begin = F.col("start_ts") - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    hours = F.sequence(F.date_trunc("hour", begin), F.date_trunc("hour", "end_ts"), F.expr("INTERVAL 1 HOUR"))
    spread = episodes.select(*keys, begin.alias("begin"), F.explode(hours).alias("hour"))
    failed = read_table(spark, tables_dir, "pod_events").where(F.col("phase") == "Failed").select(
        "namespace", F.date_trunc("hour", "ts").alias("hour"), "ts", "pod_uid", F.col("pod").alias("failed_pod"))
    related = spread.join(failed, ["namespace", "hour"]).where(F.col("ts").between(F.col("begin"), F.col("end_ts")))
    counts = related.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("pod_uid").alias("failed_pods"),
        F.count_if(F.col("failed_pod") == F.col("pod")).alias("own_failures"), F.min("ts").alias("first_failure_ts"))
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    return episodes.alias("e").join(counts.alias("c"), same, "left").select(
        *[F.col(f"e.{k}") for k in keys], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("failures", "failed_pods", "own_failures")],
        "first_failure_ts")


def pod_phase_at_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric sample with the phase its pod was in at that time, to read metrics together with failures."""
    reports = read_table(spark, tables_dir, "pod_events")
    return tm.with_report_in_force(_samples(spark, tables_dir), reports, ["namespace", "pod"], "ts", ["event_id"], ["pod_uid", "phase"])


def peak_running_pods_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per namespace and day, the most pods running at once and when, for capacity planning."""
    ensure_utc(spark)
    events = read_table(spark, tables_dir, "pod_events")
    return tm.peak_running(events, "pod_uid", "ts", ["event_id"], "namespace", F.col("phase") == "Running")
