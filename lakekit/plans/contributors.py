"""Warehouse models of single contributors over time: client history, funnel and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.operators.series import day_bucket, with_latest, with_neighbour, with_running_sum
from lakekit.plans.landing import LINE_ORDER, choose_latest_rows, curated_events, decode_lines, load_new_batches
from lakekit.plans.warehouse import WAREHOUSE_DB, fresh_table_name
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.partitions import change_partitions, merge_newest, open_table, written_once
from lakekit.sources.warehouse import load_table, register_table

#: Partitions of tables that are kept by user.
USER_PARTS = 64
#: Steps of the funnel, and the most days from one to the next.
FUNNEL_STEPS = ("signup", "submit", "review", "reward")
FUNNEL_DAYS = 7
PERIODS = "user_id bigint, version bigint, client string, valid_from timestamp, valid_to timestamp, events bigint, user_part int"


def client_periods(events: DataFrame) -> DataFrame:
    """Periods in which a user kept to one client: user_id, version, client, valid_from, valid_to and events.

    Events are taken in order of ts, then event_id.  A period lasts until the next one begins.
    """
    order = ["ts", "event_id"]
    before = with_neighbour(events, ["user_id"], order, ["client"], day_bucket("ts"), "before")
    changed = F.col("before").isNull() | ~F.col("client").eqNullSafe(F.col("before.client"))
    numbered = with_running_sum(before, ["user_id"], order, changed.cast("int"), day_bucket("ts"), "version")
    periods = numbered.groupBy("user_id", "version").agg(
        F.any_value("client").alias("client"), F.min("ts").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    following = with_neighbour(periods, ["user_id"], ["version"], ["valid_from"], F.floor(F.col("version") / 4096), "following", "next")
    return following.select("user_id", "version", "client", "valid_from", F.col("following.valid_from").alias("valid_to"), "events")


def update_client_history(lines: DataFrame, batches: DataFrame, root: str, table: str | None = None) -> DataFrame:
    """Merge the events of batches committed since the last run into the stored history of clients.

    ``root/events`` keeps the newest copy of each event by user, ``root/history`` the periods, which is
    registered as a warehouse table if ``table`` names one.  An event that comes late, or whose newer copy
    has another user, time or client, changes periods of the users concerned; only theirs are computed
    again.  Loads in any order lead to the same history.
    """
    spark = lines.sparkSession
    part = F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int").alias("user_part")

    def merge(new: DataFrame, folder: str) -> None:
        newest = choose_latest_rows(decode_lines(new).where(F.col("status") == "ok"))
        incoming = written_once(spark, f"{folder}/incoming", lambda: newest.select("event_id", "user_id", "client", "ts", *LINE_ORDER, part))
        changes = merge_newest(f"{root}/events", incoming, "event_id", LINE_ORDER, "user_part", f"{folder}/events", carry=["user_id"])
        concerned = changes.select(F.inline(F.array("new", "old"))).where("user_id is not null").distinct()
        users = written_once(spark, f"{folder}/users", lambda: concerned)
        history = open_table(spark, f"{root}/history", PERIODS, "user_part")

        def periods(parts: list) -> DataFrame:
            events = open_table(spark, f"{root}/events", incoming.schema, "user_part").where(F.col("user_part").isin(parts))
            theirs = events.join(users.select("user_id"), "user_id", "left_semi")
            others = history.where(F.col("user_part").isin(parts)).join(users.select("user_id"), "user_id", "left_anti")
            return others.unionByName(client_periods(theirs).withColumn("user_part", part))

        change_partitions(spark, f"{root}/history", "user_part", f"{folder}/history", lambda: users.select("user_part").distinct(), periods)

    load_new_batches(lines, batches, root, merge)
    history = open_table(spark, f"{root}/history", PERIODS, "user_part")
    if table:
        history = register_table(spark, WAREHOUSE_DB, table, f"{root}/history", PERIODS, "user_part")
    return history.drop("user_part")


def contributor_client_history(spark: SparkSession, tables_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """Which client version each contributor used, from when until when.

    With the ``root`` and ``table`` of an earlier run, only batches committed since then are merged.
    """
    ensure_utc(spark)
    batches = spark.read.parquet(f"{tables_dir}/ingest_batches.parquet")
    lines = spark.read.parquet(f"{tables_dir}/ingest_lines.parquet")
    return update_client_history(lines, batches, root or new_run_dir(spark, "client-history"), table or fresh_table_name("client_history"))


def funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, days: int = FUNNEL_DAYS) -> DataFrame:
    """How far each user with an event of the first type gets: the earliest time of each step, and the steps reached.

    An event reaches a later step if one that reached the step before lies earlier, by at most ``days``.
    The latest such event decides, which is carried from day to day, so that no user is one task.
    """
    reached = events.where(F.col("event_type").isin(*steps)).select("user_id", "ts", "event_type").distinct().withColumn(
        "reached", F.when(F.col("event_type") == steps[0], F.col("ts")))
    for before, step in zip(steps[:-1], steps[1:], strict=True):
        source = F.when(F.col("event_type") == before, F.col("reached"))
        reached = with_latest(reached, ["user_id"], "ts", source, day_bucket("ts"), "last", strictly_before=True)
        in_time = F.col("last") >= F.col("ts") - F.expr(f"INTERVAL {int(days)} DAYS")
        reached = reached.withColumn("reached", F.when((F.col("event_type") == step) & in_time, F.col("ts")).otherwise(F.col("reached"))).drop("last")
    firsts = [F.min(F.when(F.col("event_type") == step, F.col("reached"))).alias(f"{step}_at") for step in steps]
    count = sum((F.col(f"{step}_at").isNotNull().cast("int") for step in steps), F.lit(0))
    return reached.groupBy("user_id").agg(*firsts).where(F.col(f"{steps[0]}_at").isNotNull()).withColumn("steps", count)


def _table(spark: SparkSession, model: DataFrame, name: str) -> DataFrame:
    """The model materialized as a warehouse table of its own."""
    return load_table(model, WAREHOUSE_DB, fresh_table_name(name), f"{new_run_dir(spark, 'models')}/{name}")


def contributor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far new contributors get from signup through submission and review to a reward."""
    return _table(spark, funnel(curated_events(spark, tables_dir)), "contributor_funnel")


def active_users(events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct users per date and over the days up to it, as event_date and ``active_<days>d``.

    A day of activity makes a user active from then until the span ends or the next such day begins, so
    every user-day adds one start and one end per span instead of a row for each day.
    """
    days = events.select("user_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    columns = [f"active_{span}d" for span in spans]

    def change(at: str, seen: bool, steps: list[int]) -> Column:
        return F.struct(F.expr(at).alias("event_date"), F.lit(seen).alias("seen"), *[F.lit(n).alias(c) for n, c in zip(steps, columns, strict=True)])

    ends = [change(f"least(date_add(event_date, {int(span)}), following)", False, [-(other == span) for other in spans]) for span in spans]
    changes = days.withColumn("following", following).select(F.inline(F.array(change("event_date", True, [1] * len(spans)), *ends)))
    daily = changes.groupBy("event_date").agg(F.max("seen").alias("seen"), *[F.sum(c).alias(c) for c in columns])
    until = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    return daily.select("event_date", "seen", *[F.sum(c).over(until).alias(c) for c in columns]).where("seen").drop("seen")


def rolling_active_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contributors on each day and in the 7 and 28 days up to it."""
    active = active_users(curated_events(spark, tables_dir))
    return _table(spark, active.withColumn("stickiness", F.col("active_1d") / F.col("active_28d")), "active_contributors")
