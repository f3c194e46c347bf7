"""Figures of event dates as late batches change them."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lakekit.plans import revisions

# Made-up events: batch, event id, user, day and value.  Batch c moves event 2 to another date and user, d lowers event 1.
EVENTS = [
    ("a", 1, 1, 1, 5.0), ("a", 2, 1, 1, 7.0), ("b", 3, 2, 1, None), ("c", 2, 3, 2, 7.0), ("d", 1, 1, 1, 2.0), ("never", 9, 9, 1, 1.0),
]
# Batch b is committed again later, which changes nothing; e has no lines.
COMMITS = [("a", 10), ("b", 11), ("b", 13), ("c", 13), ("d", 14), ("d", 14), ("e", 12), ("never", None)]


def _tables(spark):
    body = F.format_string('{"event_id": %d, "user_id": %d, "event_type": "view", "ts": "2026-11-%02dT00:00:00Z", "value": %s}',
                           "event_id", "user_id", "day", F.coalesce(F.col("value").cast("string"), F.lit("null")))
    rows = spark.createDataFrame(EVENTS, "batch_id string, event_id long, user_id long, day int, value double")
    lines = rows.select("batch_id", F.lit("f").alias("file_name"), F.col("event_id").cast("int").alias("line_no"),
                        F.timestamp_seconds(F.ascii("batch_id") * 1000).alias("received_at"), F.lit("web").alias("client"), body.alias("body"))
    commits = [(batch, day and datetime(2026, 11, day, 12)) for batch, day in COMMITS]
    return lines, revisions.load_days(spark.createDataFrame(commits, "batch_id string, committed_at timestamp"))


def test_figures_rise_fall_and_stay(spark):
    lines, days = _tables(spark)
    found = revisions.figures_by_load_day(revisions.event_versions(lines, days), days).collect()
    first, second = date(2026, 11, 1), date(2026, 11, 2)
    assert sorted((r.event_date, r.known_on.day, r.events, r.contributors, r.total_value) for r in found) == [
        (first, 10, 2, 1, 12.0), (first, 11, 3, 2, 12.0), (first, 12, 3, 2, 12.0), (first, 13, 2, 2, 5.0), (first, 14, 2, 2, 2.0),
        (second, 13, 1, 1, 7.0), (second, 14, 1, 1, 7.0),
    ]


def test_no_committed_batches_give_no_figures(spark):
    lines, days = _tables(spark)
    none = days.where("false")
    assert revisions.figures_by_load_day(revisions.event_versions(lines, none), none).count() == 0
