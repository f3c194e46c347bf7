"""Batch files, dates published after checks, events from two feeds and renumbered topic records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakekit.plans import feeds, warehouse
from lakekit.session import new_run_dir
from lakekit.sources.batches import finish_batches, land_batches, read_batches

LINES = "batch_id string, received_at timestamp, body string"
AT = dt.datetime(2026, 11, 1, 1, 2, 3, 456789)


def test_batch_files_keep_odd_text_and_never_change(spark):
    root = new_run_dir(spark, "test-batches")
    # Odd and deliberately broken bodies, made up for the test.
    bodies = ["", '{"a": ', " x\r\ny \t", '"\\', "\0é𝄞", "long " * 100_000]
    rows = [(batch, AT, body) for batch in ("b/1", "B/1", "") for body in bodies]
    land_batches(spark.createDataFrame(rows, LINES), root)
    finish_batches(spark.createDataFrame([("b/1",), ("",)], "batch_id string"), root)
    expected = sorted(r for r in rows if r[0] != "B/1")
    assert sorted(tuple(r) for r in read_batches(spark, root, LINES).collect()) == expected
    for batch in ("b/1", "B/1"):  # finished or not
        with pytest.raises(FileExistsError):
            land_batches(spark.createDataFrame([("new", AT, "x"), (batch, AT, "x")], LINES), root)
    assert read_batches(spark, root, LINES).count() == len(expected)


def test_only_dates_that_pass_are_replaced(spark):
    folder, table = new_run_dir(spark, "test-publish"), warehouse.fresh_table_name("published_test")

    def publish(rows):
        staged = spark.createDataFrame(rows, "event_id long, event_type string, value double, day string").select(
            "event_id", "event_type", "value", F.to_date("day").alias("event_date"))
        found = warehouse.publish_dates(staged, "publish_test", table, folder, 0.5)
        return sorted((r.event_date.day, r.events, r.bad_events, r.passed, r.published_rows) for r in found.collect())

    first = [(1, "view", 1.0, "2026-11-01"), (2, "view", None, "2026-11-01"), (3, "submit", 0.0, "2026-11-02"), (4, "other", -1.0, "2026-11-03")]
    assert publish(first) == [(1, 2, 1, True, 2), (2, 1, 0, True, 1), (3, 1, 1, False, 0)]
    assert publish(first) == [(1, 2, 1, True, 2), (2, 1, 0, True, 1), (3, 1, 1, False, 0)]
    assert publish([(9, "view", 1001.0, "2026-11-01"), (8, "view", 1000.0, "2026-11-03")]) == [(1, 1, 1, False, 2), (3, 1, 0, True, 1)]
    assert sorted(r.event_id for r in spark.table(f"publish_test.{table}").collect()) == [1, 2, 3, 8]


def test_events_of_both_feeds_are_never_mixed(spark):
    schema = "event_id long, user_id long, event_type string, ts timestamp, value double, task_id long, lang string, note string, received_at timestamp"
    early, late = AT, AT + dt.timedelta(seconds=1)

    def event(event_id, user_id, note, received_at):
        return event_id, user_id, "view", AT, None, None, None, note, received_at

    landing = spark.createDataFrame([event(1, 10, "l", early), event(2, 10, "l", late), event(3, 10, None, early)], schema)
    topic = spark.createDataFrame([event(1, 20, None, late), event(2, 20, "t", early), event(3, 20, "t", early), event(4, 20, "t", early)], schema)
    found = sorted((r.event_id, r.user_id, r.note, r.feed, r.in_both) for r in feeds.merge_feeds(landing, topic).collect())
    assert found == [(1, 20, None, "topic", True), (2, 10, "l", "landing", True), (3, 10, None, "landing", True), (4, 20, "t", "topic", False)]


def test_new_offsets_have_no_gaps_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(feeds, "OFFSETS_PER_TASK", 10)
    rows = [(t, p, o * 7, None if o % 2 else b"", b"x", AT) for t in ("a", "A") for p in (0, 1) for o in range(5 + 20 * p)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    found = feeds.renumber_records(records).collect()
    assert len(found) == len(rows)
    assert all(r.old_offset == 7 * r.new_offset and (r.key is None) == (r.new_offset % 2 == 1) for r in found)
