"""Value outliers of curated events and the comparison of the topic feed with landing.

Tables are built by hand with edge rows: values on the range bounds, a null value, a bad line,
an uncommitted batch, redelivered topic records and copies of a line in two batches.
"""

from __future__ import annotations

import datetime as dt
import json

from lakekit.plans.topic import topic_vs_landing_events
from lakekit.plans.warehouse import event_value_outliers
from lakekit.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)


def _body(event_id, user_id=1, value=None, event_type="view", ts="2026-03-01T10:00:00Z") -> str:
    doc = {"event_id": event_id, "user_id": user_id, "event_type": event_type, "ts": ts}
    if value is not None:
        doc["value"] = value
    return json.dumps(doc)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _landing(spark, folder, lines, committed=("b1", "b2")):
    batches = [("b1", _at(0), _at(1) if "b1" in committed else None, 1, 4),
               ("b2", _at(0), _at(2) if "b2" in committed else None, 1, 4),
               ("b3", _at(0), None, 1, 1)]
    _write(spark, folder, "ingest_batches", batches)
    _write(spark, folder, "ingest_lines", lines)


def test_outliers_count_values_outside_bounds_only(spark, tmp_path):
    folder = str(tmp_path)
    lines = [
        ("b1", "f1", 1, _at(5), "web/1.0", _body(1, value=0)),
        ("b1", "f1", 2, _at(5), "web/1.0", _body(2, value=1000)),
        ("b1", "f1", 3, _at(5), "web/2.0", _body(3, value=-0.5)),
        ("b1", "f1", 4, _at(5), "web", _body(4, value=1000.25)),
        ("b2", "f2", 1, _at(6), "ios/7", _body(5)),
        ("b2", "f2", 2, _at(6), "ios/7", _body(6, value=5)),
        # Copy of event 6 received earlier with an outlying value: the newer copy wins.
        ("b1", "f1", 5, _at(4), "ios/7", _body(6, value=5000)),
        # An uncommitted batch is never curated.
        ("b3", "f3", 1, _at(7), "web/1.0", _body(7, value=-9)),
        ("b2", "f2", 3, _at(6), "web/1.0", "{not json"),
    ]
    _landing(spark, folder, lines)
    rows = {(r.client_family, r.event_date.isoformat()): r for r in event_value_outliers(spark, folder).collect()}
    assert set(rows) == {("web", "2026-03-01")}
    web = rows[("web", "2026-03-01")]
    assert (web.n_events, web.n_valued, web.n_below, web.n_above) == (4, 4, 1, 1)
    assert (web.min_value, web.max_value) == (-0.5, 1000.25)


def _record(offset, payload, minute, partition=0):
    return (None, payload.encode(), "events", partition, offset, _at(minute), 0)


def test_feed_comparison_by_brute_force(spark, tmp_path):
    folder = str(tmp_path)
    lines = [
        ("b1", "f1", 1, _at(5), "web/1.0", _body(1, value=1)),
        ("b1", "f1", 2, _at(5), "web/1.0", _body(2, value=2)),
        ("b2", "f2", 1, _at(9), "web/1.0", _body(2, value=20)),
        ("b2", "f2", 2, _at(9), "web/1.0", _body(3, user_id=3)),
        ("b3", "f3", 1, _at(9), "web/1.0", _body(4)),
        ("b2", "f2", 3, _at(9), "web/1.0", _body(5, event_type=7)),
    ]
    _landing(spark, folder, lines)
    records = [
        _record(0, _body(1), 1),
        _record(1, _body(4, user_id=40, value=4), 3),
        _record(2, _body(4, user_id=41), 2, partition=1),
        _record(3, _body(6, event_type="submit"), 4),
        _record(4, "", 4),
        _record(5, _body(5, event_type=7), 5),
    ]
    _write(spark, folder, "topic_records", records)
    got = sorted((r.event_id, r.found_in, r.user_id, r.event_type, r.value, r.copies)
                 for r in topic_vs_landing_events(spark, folder).collect())
    # Landing curates 1, 2 (newest copy, two lines) and 3; event 4 is only in an uncommitted
    # batch and event 5 has a non-string type on both sides.  The topic decodes 1, 4 and 6;
    # event 4's first record by time is the one in partition 1.
    assert got == [
        (2, "landing", 1, "view", 20.0, 2),
        (3, "landing", 3, "view", None, 1),
        (4, "topic", 41, "view", None, 2),
        (6, "topic", 1, "submit", None, 1),
    ]


def test_feed_comparison_is_empty_when_feeds_agree(spark, tmp_path):
    folder = str(tmp_path)
    lines = [("b1", "f1", 1, _at(5), "web/1.0", _body(1)), ("b2", "f2", 1, _at(6), "web/1.0", _body(2))]
    _landing(spark, folder, lines)
    _write(spark, folder, "topic_records", [_record(0, _body(2), 0), _record(1, _body(1), 0), _record(2, _body(1), 1)])
    assert topic_vs_landing_events(spark, folder).count() == 0
