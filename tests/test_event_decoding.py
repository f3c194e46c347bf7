"""Status and typed fields of individual landing lines."""

from __future__ import annotations

import hashlib

from lakekit.functions.events import with_decoded_event

BASE = '"event_id": 1, "user_id": 2, "event_type": " Sign_Up ", "ts": "2026-11-01T10:00:00.5+01:00"'


def decode(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    return {r.i: r for r in with_decoded_event(df, "body").collect()}


def test_statuses(spark):
    # Made-up landing lines, some deliberately broken for the test.
    bodies = [
        "{" + BASE + "}",
        "{" + BASE + ', "value": "12.50"}',
        "{" + BASE + ', "value": 12.50, "props": {"task_id": 9, "lang": "de", "note": "caf\\u00e9"}}',
        "{" + BASE.replace('"2026-11-01T10:00:00.5+01:00"', "1793520000000") + "}",
        "{" + BASE.replace("+01:00", "") + "}",
        "{" + BASE.replace('"event_id": 1', '"event_id": "1"') + "}",
        "{" + BASE[:30],
        "",
        "[1, 2]",
        "null",
        "{" + BASE + ', "extra": true}',
    ]
    got = decode(spark, bodies)
    assert [got[i].status for i in range(len(bodies))] == [
        "ok", "ok", "ok", "missing_field", "missing_field", "missing_field", "malformed", "malformed",
        "malformed", "malformed", "ok"]
    assert got[0].event_type == "sign_up" and got[0].value is None
    assert got[0].ts.isoformat() == "2026-11-01T09:00:00.500000"
    assert got[1].value is None
    assert (got[2].value, got[2].task_id, got[2].lang, got[2].note) == (12.5, 9, "de", "café")
    assert got[3].event_id is None and got[3].ts is None


def test_text_around_the_object_and_white_space(spark):
    """Bodies made up for the test."""
    good = '{"event_id": 1, "user_id": 2, "event_type": "\\t View\\n", "ts": "2026-11-02T09:00:00Z"}'
    bodies = [good, f" {good}\n", good + " junk", good + good, good + "," + good, good + "]", good.replace("00Z", "00Z\\n"), "{}", "[{}]"]
    rows = with_decoded_event(spark.createDataFrame(list(enumerate(bodies)), "i int, body string")).orderBy("i").collect()
    assert [r.status for r in rows] == ["ok", "ok", *["malformed"] * 4, "missing_field", "missing_field", "malformed"]
    assert rows[0].event_type == rows[1].event_type == "view"


def test_nothing_may_follow_the_object(spark):
    """Made-up lines that end the object early and try to pass for complete ones."""
    good = '{"event_id": 1, "user_id": 2, "event_type": "view", "ts": "2026-11-02T00:00:00Z"}'
    texts = [good, f" {good}\n", f'{good},"end"', f'{good},"end of the text"', f'{good},"end of the text"] junk', f"{good}]", f"{good} {{}}", f"{good},"]
    texts.append(f'{good},"{hashlib.md5(good.encode()).hexdigest()}"]')
    rows = with_decoded_event(spark.createDataFrame(list(enumerate(texts)), "i int, body string")).orderBy("i").collect()
    assert [r["status"] for r in rows] == ["ok", "ok"] + ["malformed"] * 7


def test_a_filter_on_the_status_repeats_no_lookup(spark):
    rows = with_decoded_event(spark.createDataFrame([("{}",)], "body string")).where("status = 'ok'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f".{field}, ") for field in ("event_id", "user_id", "event_type", "ts", "value")] == [1] * 5
