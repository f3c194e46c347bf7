"""How the figures of event dates change as late batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.plans.landing import LINE_ORDER, decode_lines
from lakekit.plans.warehouse import WAREHOUSE_DB, fresh_table_name
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.lake import write_parquet
from lakekit.sources.tables import read_table
from lakekit.sources.warehouse import load_table


def load_days(batches: DataFrame) -> DataFrame:
    """The date on which each committed batch was first committed, as batch_id and known_on."""
    committed = batches.where("batch_id is not null and committed_at is not null")
    return committed.groupBy("batch_id").agg(F.to_date(F.min("committed_at")).alias("known_on"))


def event_versions(lines: DataFrame, days: DataFrame) -> DataFrame:
    """What was known of each event, from one load day until the next that changed it.

    Returns event_id, user_id, event_date, value, known_from and known_until (null: still so).  Copies are
    reduced to one per event and load day first, so that even an event sent very often is a short history.
    """
    copies = decode_lines(lines.join(days, "batch_id")).where(F.col("status") == "ok")
    copy = F.struct(*LINE_ORDER, "user_id", "ts", "value")
    daily = copies.groupBy("event_id", "known_on").agg(F.max(copy).alias("copy"))
    history = Window.partitionBy("event_id").orderBy("known_on")
    before = F.max("copy").over(history.rowsBetween(Window.unboundedPreceding, -1))
    newer = daily.withColumn("before", before).where("before is null or copy > before")
    return newer.select(
        "event_id", "copy.user_id", F.to_date("copy.ts").alias("event_date"), "copy.value",
        F.col("known_on").alias("known_from"), F.lead("known_on").over(history).alias("known_until"))


def contributor_spans(versions: DataFrame) -> DataFrame:
    """Spans of load days in which a user had any event on a date: event_date, user_id, known_from and known_until."""
    steps = F.inline(F.array(
        F.struct(F.col("known_from").alias("day"), F.lit(1).alias("step")), F.struct(F.col("known_until").alias("day"), F.lit(-1).alias("step"))))
    changes = versions.select("event_date", "user_id", steps).where("day is not null").groupBy("event_date", "user_id", "day").agg(F.sum("step").alias("step"))
    history = Window.partitionBy("event_date", "user_id").orderBy("day")
    events = changes.withColumn("events", F.sum("step").over(history))
    turns = events.withColumn("earlier", F.col("events") - F.col("step")).where("(events > 0) != (earlier > 0)")
    spans = turns.select("event_date", "user_id", "events", F.col("day").alias("known_from"), F.lead("day").over(history).alias("known_until"))
    return spans.where("events > 0").drop("events")


def figures_by_load_day(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Events, contributors and total value of each event date as they stood on every load day.

    Versions are added up by the span of load days that they hold for; only these few sums are repeated
    for each day.  Nothing is subtracted, so values keep their precision.
    """
    span = ["event_date", "known_from", "known_until"]
    events = versions.groupBy(*span).agg(F.count("*").alias("events"), F.lit(0).alias("contributors"), F.sum("value").alias("total_value"))
    users = contributor_spans(versions).groupBy(*span).agg(F.lit(0).alias("events"), F.count("user_id").alias("contributors"), F.lit(None).cast("double").alias("total_value"))
    known = days.select("known_on").distinct()
    last = F.coalesce(F.date_sub("known_until", 1), known.agg(F.max("known_on")).scalar())
    repeated = events.unionByName(users).withColumn("known_on", F.explode(F.sequence("known_from", last)))
    sums = [F.sum(name).alias(name) for name in ("events", "contributors", "total_value")]
    return repeated.join(known, "known_on", "left_semi").groupBy("event_date", "known_on").agg(*sums)


def daily_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event date's figures as they stood on every load day, to see when late batches stop changing them."""
    ensure_utc(spark)
    folder = new_run_dir(spark, "figure-revisions")
    days = load_days(read_table(spark, tables_dir, "ingest_batches"))
    versions = spark.read.parquet(write_parquet(event_versions(read_table(spark, tables_dir, "ingest_lines"), days), f"{folder}/versions"))
    return load_table(figures_by_load_day(versions, days), WAREHOUSE_DB, fresh_table_name("figure_revisions"), f"{folder}/model")
