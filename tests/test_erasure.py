"""Erasure of contributors: what is removed, what stays, and runs that stop half way."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakekit.plans import erasure
from lakekit.sources import partitions

# Made-up lines and records; user 1 asked for deletion.
EVENT = '{"event_id": %d, "user_id": %s, "event_type": "view", "ts": "2026-11-%02dT00:00:00Z"}'
LINES = [
    ("a", 1, EVENT % (1, "1", 2)), ("a", 2, EVENT % (2, "2", 2)), ("a", 3, EVENT % (3, "2", 3)),
    ("b", 4, EVENT % (3, "1", 4)),  # a newer copy of event 3, by user 1
    ("b", 5, '{"user_id": "1", "note": "no event"}'), ("b", 6, '{"user_id": "01"}'), ("b", 7, '{"user_id": 1'), ("b", 8, '{"user_id": 1.0}'),
    ("open", 9, EVENT % (9, "1", 5)), ("open", 10, EVENT % (10, "11", 5)),
]
RECORDS = [(b"1", b"junk"), (b"2", b'{"user_id": 1}'), (None, b'{"user_id": 12}'), (b"11", b"\xff"), (b"x", None)]


@pytest.fixture
def tables(spark, tmp_path):
    day = F.to_timestamp(F.lit("2026-11-09"))
    lines = spark.createDataFrame(LINES, "batch_id string, line_no int, body string")
    lines.select("batch_id", F.lit("f").alias("file_name"), "line_no", (F.unix_seconds(day) + F.col("line_no") * 40_000).cast("timestamp").alias("received_at"),
                 F.lit("web/1").alias("client"), "body").write.parquet(f"{tmp_path}/ingest_lines.parquet")
    spark.createDataFrame([("a", True), ("b", True), ("open", False)], "batch_id string, done boolean").select(
        "batch_id", day.alias("created_at"), F.when(F.col("done"), day).alias("committed_at"), F.lit(1).alias("file_count"), F.lit(1).alias("line_count"),
    ).write.parquet(f"{tmp_path}/ingest_batches.parquet")
    spark.createDataFrame([(*r, i) for i, r in enumerate(RECORDS)], "key binary, value binary, offset bigint").select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset",
        (F.unix_seconds(day) + F.col("offset") * 86_400).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.parquet(f"{tmp_path}/topic_records.parquet")
    return str(tmp_path)


def contents(spark, root):
    read = lambda name: spark.read.parquet(f"{root}/{name}").collect()
    return (
        sorted(r.line_no for r in read("landing")), sorted(r.line_no for r in read("quarantine")),
        sorted((r.event_id, r.user_id, r.event_date.day) for r in read("curated")), sorted(r.offset for r in read("topic")),
    )


LEFT = ([2, 3, 6, 7, 8, 10], [6, 7, 8], [(2, 2, 2), (3, 2, 3)], [2, 3, 4])


def test_all_traces_of_a_user_go_and_all_else_stays(spark, tables):
    root = f"{tables}/lake"
    erasure.build_lake(spark, tables, root)
    before = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}
    erasure.erase_contributors(spark, tables, [1, 77], root)
    assert contents(spark, root) == LEFT
    after = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet")}
    kept = {f.parent.name for f in before if after.get(f) == before[f]}
    assert {"day=2026-11-11", "day=2026-11-12", "day=2026-11-13"} <= kept  # days without their records
    for ids in ([1], [500]):
        erasure.erase_contributors(spark, tables, ids, root)
    again = {f: f.stat().st_mtime_ns for f in Path(root).rglob("*.parquet") if "/done/" not in str(f)}
    assert again == {f: t for f, t in after.items() if "/done/" not in str(f)}


@pytest.mark.parametrize("stop", [1, 3])
def test_a_stopped_erasure_is_finished(spark, tables, monkeypatch, stop):
    root, write, calls = f"{tables}/lake", partitions.write_parquet, []
    erasure.build_lake(spark, tables, root)

    def stopping(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(1)
        if len(calls) == stop:
            raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(partitions, "write_parquet", stopping)
        with pytest.raises(InterruptedError):
            erasure.erase_contributors(spark, tables, [1], root)
    erasure.erase_contributors(spark, tables, [500], root)  # another request also finishes the first
    assert contents(spark, root) == LEFT


def test_users_are_found_however_their_id_is_written(spark):
    """Made-up texts, some of them written with escapes."""
    theirs = ['{"user_id": 1}', '{"user_id" :\t"2", "a": 3}', '{"a": [1], "user\\u005fid": 1}', '{"user_id": "\\u0031"}']
    others = ['{"user_id": 12}', '{"user_id": 1.5}', '{"user_id": "1 "}', '{"a": {"user_id": 1}}', '{"user_id": 1', '{"note": "\\"user_id\\": 1"}', "", None]
    texts = spark.createDataFrame([(t,) for t in theirs + others], "body string")
    found = texts.select("body", erasure.names_user(F.col("body"), [1, 2]).alias("named")).collect()
    assert [r.body for r in found if r.named] == theirs
    parsed = texts.select(F.lit('{"user_id": 7}').alias("body")).select(erasure.names_user(F.col("body"), [1, 2]).alias("named"))
    assert "RLIKE" in parsed._jdf.queryExecution().analyzed().toString()
