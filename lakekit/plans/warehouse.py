"""Warehouse jobs: load curated events, run the SQL models, report on curated events.

Models read the curated events (landing output) through a warehouse table or a view named
``stg_events``; each model is plain Spark SQL so the optimizer sees the whole plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.events import ACCEPTED_EVENT_TYPES
from lakekit.operators.models import Model, run_dag, run_model
from lakekit.operators.quality import NotNull, Unique, check_quality, value_drift, value_sketches
from lakekit.operators.series import hour_bucket
from lakekit.plans.landing import CURATED_COLUMNS, curated_events
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import next_version, write_parquet
from lakekit.sources.warehouse import (
    check_same_columns,
    ensure_database,
    load_table,
    qualified,
    read_table,
)

WAREHOUSE_DB = "warehouse"
EVENTS_TABLE = "events"

# Events, distinct users and total value per day and event type.
DAILY_ACTIVITY_SQL = """
SELECT event_date,
       event_type,
       count(*)                                                          AS n_events,
       count(DISTINCT user_id)                                           AS n_users,
       CAST(coalesce(sum(CAST(value AS decimal(18,2))), 0) AS decimal(18,2)) AS total_value
FROM stg_events
GROUP BY event_date, event_type
"""

# Per contributor: activity span, counts per kind and error share.
CONTRIBUTOR_SCORECARD_SQL = """
SELECT user_id,
       min(ts)                                         AS first_ts,
       max(ts)                                         AS last_ts,
       count(DISTINCT event_date)                      AS active_days,
       count(*)                                        AS events,
       count_if(event_type = 'submit')                 AS submits,
       count_if(event_type = 'review')                 AS reviews,
       coalesce(sum(CASE WHEN event_type = 'reward' THEN value END), 0D) AS rewards_value,
       count_if(event_type = 'error')                  AS errors,
       count_if(event_type = 'error') / count(*)       AS error_share
FROM stg_events
GROUP BY user_id
"""

# Per task: submissions, reviews, distinct contributors, first submission and languages.
TASK_ACTIVITY_SQL = """
SELECT task_id,
       count(*)                                              AS events,
       count_if(event_type = 'submit')                       AS submits,
       count_if(event_type = 'review')                       AS reviews,
       count(DISTINCT user_id)                               AS contributors,
       min(CASE WHEN event_type = 'submit' THEN ts END)      AS first_submit_ts,
       array_sort(collect_set(lang))                         AS languages
FROM stg_events
WHERE task_id IS NOT NULL
GROUP BY task_id
"""

# The twenty contributors with the most submissions.
TOP_CONTRIBUTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY submits DESC, user_id) AS int) AS rank, user_id, submits, events
FROM (
  SELECT user_id, submits, events
  FROM (SELECT user_id, count_if(event_type = 'submit') AS submits, count(*) AS events
        FROM stg_events GROUP BY user_id)
  WHERE submits > 0
  ORDER BY submits DESC, user_id
  LIMIT 20
)
"""


def fresh_table_name(prefix: str) -> str:
    """A table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = curated_events(spark, tables_dir)
    events.createOrReplaceTempView("stg_events")
    return events


def _model_table(spark: SparkSession, tables_dir: str, name: str, sql: str) -> DataFrame:
    _stage_events(spark, tables_dir)
    return run_model(spark, name, sql, "table", WAREHOUSE_DB, f"{new_run_dir(spark, 'models')}/{name}")


def daily_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_table(spark, tables_dir, "daily_activity", DAILY_ACTIVITY_SQL)


def contributor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_table(spark, tables_dir, "contributor_scorecard", CONTRIBUTOR_SCORECARD_SQL)


def task_activity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_table(spark, tables_dir, "task_activity", TASK_ACTIVITY_SQL)


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _stage_events(spark, tables_dir)
    return spark.sql(TOP_CONTRIBUTORS_SQL)


def client_family(client: str = "client"):
    return F.substring_index(F.col(client), "/", 1)


def approx_daily_users(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per event date and client family from mergeable HLL sketches.

    Sketches are built map-side and merged, so no task sees all user ids of a group.  With
    ``lg_config_k=14`` the relative standard error is about 0.8%; small groups stay in the
    sketch's exact list mode.
    """
    events = curated_events(spark, tables_dir)
    return events.groupBy("event_date", client_family().alias("client_family")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("n_users_approx"),
    )


def event_value_outliers(spark: SparkSession, tables_dir: str, low: float = 0.0,
                         high: float = 1000.0) -> DataFrame:
    """Per event date and client family: curated events, events with a value, and how many
    values fall below ``low`` or above ``high`` (the bounds themselves are in range), with the
    smallest and largest value.  Only groups with at least one outlier are reported.

    One aggregation with map-side partial counts, so a hot client family costs no more than
    its share of the scan.  Values come from JSON numbers, so they are never NaN.
    """
    events = curated_events(spark, tables_dir)
    value = F.col("value")
    below = value < F.lit(low)
    above = value > F.lit(high)
    report = events.groupBy("event_date", client_family().alias("client_family")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(value).alias("n_valued"),
        F.count_if(below).alias("n_below"),
        F.count_if(above).alias("n_above"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    return report.where((F.col("n_below") + F.col("n_above")) > 0)


def approx_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of value per event type from mergeable GK summaries
    (rank error at most n / accuracy)."""
    events = curated_events(spark, tables_dir).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "event_type", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"),
        F.col("__q")[2].alias("p99"))


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, late (> 1 h) and very late (> 24 h) arrivals, early events and
    the largest receive lag in seconds."""
    lag = _seconds_between("received_at", "ts")
    return curated_events(spark, tables_dir).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > 3600).alias("late_events"),
        F.count_if(lag > 86400).alias("very_late_events"),
        F.count_if(F.col("ts") > F.col("received_at")).alias("early_events"),
        F.max(lag).alias("max_lag_seconds"),
    )


def sessionize(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's events into sessions separated by more than ``gap_seconds``.

    Events are first joined into sessions within each hour of a user, so that one very active user is
    spread over many tasks.  The few sessions of each hour are then joined across hours in the same way.
    """
    single = events.select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).alias("events"),
        (F.col("event_type") == "submit").cast("int").alias("submits"), F.col("value").alias("total_value"))
    hourly = _join_sessions(single, ["user_id", hour_bucket("session_start").alias("hour")], gap_seconds)
    return _join_sessions(hourly.drop("hour"), ["user_id"], gap_seconds)


def _join_sessions(parts: DataFrame, keys: list, gap_seconds: int) -> DataFrame:
    """Join parts of sessions with the same keys that follow each other within ``gap_seconds``; parts don't overlap."""
    data = parts.select(*keys, *[c for c in parts.columns if c != "user_id"])
    keys = data.columns[:len(keys)]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    gap = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order))
    begins = data.withColumn("__begins", F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = begins.withColumn("__session", F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum("submits"), F.lit(0)).alias("submits"),
        F.sum("total_value").alias("total_value"),
    ).drop("__session")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionize(curated_events(spark, tables_dir))


def append_new_batches(events: DataFrame, database: str, table: str, path: str) -> DataFrame:
    """Append ``events`` to a warehouse table by column name, skipping batches already loaded.

    The table is created (empty) when missing.  A missing or extra column raises before
    anything is written.
    """
    spark = events.sparkSession
    ensure_database(spark, database)
    name = qualified(database, table)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        events.limit(0).write.format("parquet").option("path", path).saveAsTable(name)
    target_cols = spark.table(name).columns
    check_same_columns(events.columns, target_cols)
    loaded = spark.table(name).select("batch_id").distinct()
    fresh = events.select(*target_cols).join(loaded, "batch_id", "left_anti").select(*target_cols)
    fresh.write.mode("append").insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def load_events_warehouse(spark: SparkSession, tables_dir: str, database: str = WAREHOUSE_DB,
                          table: str | None = None) -> DataFrame:
    """Load the curated events into a warehouse events table (idempotent per batch).

    Without ``table`` each run loads a table of its own, named ``events_<run>``.
    """
    ensure_utc(spark)
    table = table or fresh_table_name(EVENTS_TABLE)
    return append_new_batches(curated_events(spark, tables_dir).select(*CURATED_COLUMNS), database, table,
                              f"{new_run_dir(spark, 'warehouse')}/{table}")


def publish_dates(staged: DataFrame, database: str, table: str, path: str, max_bad_share: float) -> DataFrame:
    """Replace the dates of a published table by those staged rows whose date passes the checks.

    An event is bad if its type is not accepted or its value is null or outside 0 to 1000.  A date
    passes if at most ``max_bad_share`` of its events are bad; all its rows are then published.
    Other dates of the published table stay as they are.  Returns one row per staged date.
    """
    spark, name = staged.sparkSession, qualified(database, table)
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        staged.limit(0).write.format("parquet").partitionBy("event_date").option("path", path).saveAsTable(name)
    good = F.col("event_type").isin(*ACCEPTED_EVENT_TYPES) & F.col("value").between(0, 1000)
    checked = staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(~F.coalesce(good, F.lit(False))).alias("bad_events"),
    ).withColumn("passed", F.col("bad_events") / F.col("events") <= max_bad_share)
    passing = staged.join(checked.where("passed"), "event_date", "left_semi").select(*spark.table(name).columns)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous_mode = spark.conf.get(mode_key)
    try:
        spark.conf.set(mode_key, "dynamic")
        passing.hint("rebalance", "event_date").write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode_key, previous_mode)
    published = read_table(spark, database, table, ["event_date"]).groupBy("event_date").agg(F.count(F.lit(1)).alias("published_rows"))
    return checked.join(published, "event_date", "left").na.fill(0, ["published_rows"])


def publish_checked_dates(spark: SparkSession, tables_dir: str, max_bad_share: float = 0.025,
                          table: str | None = None) -> DataFrame:
    """Stage the curated events in the warehouse, check each date there and publish the dates that pass.

    Without ``table`` each run publishes to a table of its own.
    """
    ensure_utc(spark)
    folder = new_run_dir(spark, "publish")
    staged = load_table(curated_events(spark, tables_dir), WAREHOUSE_DB, fresh_table_name("staged_events"), f"{folder}/staged")
    return publish_dates(staged, WAREHOUSE_DB, table or fresh_table_name("published_events"), f"{folder}/published", max_bad_share)


def run_sql_model(spark: SparkSession, tables_dir: str, sql: str | None = None,
                  name: str = "client_daily_events", materialize: str = "table") -> DataFrame:
    """Load events into the warehouse, then materialize an arbitrary SELECT over it.

    The default model counts events and users per event date and client family.
    """
    events = load_events_warehouse(spark, tables_dir)
    events.createOrReplaceTempView("stg_events")
    sql = sql or CLIENT_DAILY_EVENTS_SQL
    return run_model(spark, name, sql, materialize, WAREHOUSE_DB, f"{new_run_dir(spark, 'models')}/{name}")


# Events and distinct users per event date and client family.
CLIENT_DAILY_EVENTS_SQL = """
SELECT event_date,
       substring_index(client, '/', 1) AS client_family,
       count(*)                        AS events,
       count(DISTINCT user_id)         AS users
FROM stg_events
GROUP BY event_date, substring_index(client, '/', 1)
"""


def _key_tests(*key: str):
    def run(df: DataFrame) -> DataFrame:
        checks = [NotNull(f"{k}_not_null", k) for k in key]
        if len(key) == 1:
            checks.append(Unique(f"{key[0]}_unique", key[0]))
        else:
            df = df.withColumn("__key", F.to_json(F.struct(*key)))
            checks.append(Unique("key_unique", "__key"))
        return check_quality(df, checks)
    return run


def model_dag_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load fresh events, then run the warehouse models in dependency order with key tests
    after each; returns the run report (one row per model)."""
    ensure_utc(spark)
    table = fresh_table_name(EVENTS_TABLE)
    load_events_warehouse(spark, tables_dir, WAREHOUSE_DB, table)
    models = [
        Model("stg_events", f"SELECT * FROM {qualified(WAREHOUSE_DB, table)}", "view",
              tests=_key_tests("event_id")),
        Model("daily_activity", DAILY_ACTIVITY_SQL, "table", ["stg_events"],
              tests=_key_tests("event_date", "event_type")),
        Model("contributor_scorecard", CONTRIBUTOR_SCORECARD_SQL, "table", ["stg_events"],
              tests=_key_tests("user_id")),
        Model("task_activity", TASK_ACTIVITY_SQL, "table", ["stg_events"], tests=_key_tests("task_id")),
        Model("top_contributors", TOP_CONTRIBUTORS_SQL, "view", ["stg_events"], tests=_key_tests("rank")),
    ]
    return run_dag(spark, models, WAREHOUSE_DB, new_run_dir(spark, "dag"))


def reconcile_events(expected: DataFrame, actual: DataFrame, key: str = "event_id") -> DataFrame:
    """Events missing from, extra in, or different in ``actual`` compared with ``expected``.

    One full outer join on the key; columns compare null-safely and ``changed_columns`` lists
    the differing column names in sorted order.
    """
    cols = sorted(c for c in expected.columns if c != key)
    check_same_columns(actual.columns, expected.columns)
    e = expected.select(key, F.struct(*cols).alias("e"), F.lit(True).alias("__in_e"))
    a = actual.select(key, F.struct(*cols).alias("a"), F.lit(True).alias("__in_a"))
    j = e.join(a, key, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("__in_a").isNull(), "missing")
        .when(F.col("__in_e").isNull(), "extra")
        .when(F.size(diffs) > 0, "changed")
    )
    out = j.select(key, status.alias("status"),
                   F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias(
                       "changed_columns"))
    return out.where(F.col("status").isNotNull())


def contributor_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse model: of the contributors who started in a week, how many were active in each later one.

    Weeks start on Monday (UTC).  Each contributor is reduced to the set of their active weeks first.
    """
    ensure_utc(spark)
    week = F.to_date(F.date_trunc("week", "ts"))
    people = curated_events(spark, tables_dir).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    active = people.select(first.alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")).agg(F.count(F.lit(1)).alias("active"))
    sizes = people.groupBy(first.alias("cohort_week")).agg(F.count(F.lit(1)).alias("contributors"))
    model = active.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "contributors", "active", (F.col("active") / F.col("contributors")).alias("retention"))
    folder = new_run_dir(spark, "retention")
    return load_table(model, WAREHOUSE_DB, f"contributor_retention_{uuid.uuid4().hex[:12]}", f"{folder}/table", mode="overwrite")


def value_drift_daily(spark: SparkSession, tables_dir: str, max_shift: float = 0.1, root: str | None = None) -> DataFrame:
    """Event dates whose values are distributed differently from those of the seven days before.

    Each date's sketch is kept in the lake, and dates are compared by their sketches alone.
    """
    sketches = value_sketches(curated_events(spark, tables_dir), "event_date", "value")
    path = write_parquet(sketches, next_version(spark, root or new_run_dir(spark, "value-sketches")))
    return value_drift(spark.read.parquet(path), "event_date", max_shift)
