"""Incremental landing across runs, a stopped run and batches committed late."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakekit.plans import landing
from lakekit.plans.landing import CURATED_COLUMNS, curated_events, land_api_batches, land_new_batches, landing_row_accounting
from lakekit.session import shared_root
from lakekit.sources import partitions
from lakekit.sources.tables import read_table


def test_runs_converge_to_full_landing(spark, sf001):
    lines = read_table(spark, sf001, "ingest_lines")
    batches = read_table(spark, sf001, "ingest_batches")
    root = f"{shared_root(spark)}/inc-{time.time_ns()}"
    cuts = batches.agg(F.percentile_approx("committed_at", [0.3, 0.7]).alias("c")).first().c

    def committed_by(cut):
        return batches.withColumn("committed_at", F.when(F.col("committed_at") <= F.lit(cut), F.col("committed_at")))

    first = land_new_batches(lines, committed_by(cuts[0]), root).collect()
    land_new_batches(lines, committed_by(cuts[0]), root)
    land_new_batches(lines, committed_by(cuts[1]), root)
    final = land_new_batches(lines, batches, root)
    expected = curated_events(spark, sf001).select(*CURATED_COLUMNS)
    assert final.count() == final.select("event_id").distinct().count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    partial = land_new_batches(lines, committed_by(cuts[0]), f"{root}-fresh")
    assert sorted(first) == sorted(partial.collect())


@pytest.mark.parametrize(("step", "call"), [("written_once", 2), ("written_once", 3), ("write_parquet", 1)])
def test_a_run_stopped_at_any_step_is_finished_by_the_next(spark, tmp_path, monkeypatch, step, call):
    """Stops right after a step: what changed is noted, new rows are staged, or dates are replaced."""
    _tables(spark, tmp_path, [("a", n, n, n, 2 + n % 3) for n in range(9)], ["a"])
    landing.incremental_landing_load(spark, str(tmp_path), f"{tmp_path}/state")
    _tables(spark, tmp_path, [("b", n, 20 + n, n, 3 + n % 3) for n in range(5)], ["b"])
    run, calls = getattr(partitions, step), []

    def stopping(*args, **kwargs):
        found = run(*args, **kwargs)
        calls.append(1)
        if len(calls) == call:
            raise InterruptedError
        return found

    with monkeypatch.context() as patched:
        patched.setattr(partitions, step, stopping)
        with pytest.raises(InterruptedError):
            landing.incremental_landing_load(spark, str(tmp_path), f"{tmp_path}/state")
    found = landing.incremental_landing_load(spark, str(tmp_path), f"{tmp_path}/state").select("event_id", "event_date")
    assert sorted(found.collect()) == sorted(curated_events(spark, str(tmp_path)).select("event_id", "event_date").collect())


def test_only_dates_with_changes_are_rewritten(spark, tmp_path):
    _tables(spark, tmp_path, [("a", n, n, n, 2 + n) for n in range(4)], ["a"])
    landing.incremental_landing_load(spark, str(tmp_path), f"{tmp_path}/state")
    before = {f: f.stat().st_mtime_ns for f in Path(tmp_path).glob("state/curated/*/*.parquet")}
    _tables(spark, tmp_path, [("b", 1, 9, 3, 9)], ["b"])  # moves event 3 from day 5 to day 9
    rows = landing.incremental_landing_load(spark, str(tmp_path), f"{tmp_path}/state").collect()
    assert sorted((r.event_id, r.event_date.day) for r in rows) == [(0, 2), (1, 3), (2, 4), (3, 9)]
    after = {f: f.stat().st_mtime_ns for f in Path(tmp_path).glob("state/curated/*/*.parquet")}
    assert {f.parent.name[-2:] for f in before.keys() ^ after.keys()} == {"05", "09"}


def test_merging_new_rows_shuffles_only_keys(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(partitions, "change_partitions", lambda *args: plans.append(
        args[5]([0])._jdf.queryExecution().sparkPlan().toString()))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        incoming = spark.range(5).selectExpr("id", "id AS rank", "0 AS part")
        partitions.merge_newest(f"{tmp_path}/table", incoming, "id", ["rank"], "part", f"{tmp_path}/step")
    finally:
        spark.conf.set(setting, before)
    assert "SortMergeJoin" not in plans[0] and "ShuffledHashJoin" not in plans[0]


def _tables(spark, folder, lines, batches):
    """Small made-up landing tables; a line is (batch, line number, received minute, event id, event day)."""
    body = '{"event_id": %d, "user_id": 1, "event_type": "view", "ts": "2026-11-%02dT00:00:00Z"}'
    rows = [(b, "f", n, f"2026-11-09 00:{m:02d}:00", "c", body % (e, d)) for b, n, m, e, d in lines]
    spark.createDataFrame(rows, "batch_id string, file_name string, line_no int, received_at string, client string, body string").withColumn(
        "received_at", F.to_timestamp("received_at")).write.mode("append").parquet(f"{folder}/ingest_lines.parquet")
    stamp = F.to_timestamp(F.lit("2026-11-09"))
    spark.createDataFrame([(b,) for b in batches], "batch_id string").select(
        "batch_id", stamp.alias("created_at"), stamp.alias("committed_at"), F.lit(1).alias("file_count"), F.lit(1).alias("line_count"),
    ).write.mode("append").parquet(f"{folder}/ingest_batches.parquet")


def test_an_event_that_moves_to_another_date_is_landed_once(spark, tmp_path):
    _tables(spark, tmp_path, [("a", 1, 1, 7, 2)], ["a"])
    land_api_batches(spark, str(tmp_path), f"{tmp_path}/lake")
    _tables(spark, tmp_path, [("b", 1, 2, 7, 5)], ["b"])
    rows = land_api_batches(spark, str(tmp_path), f"{tmp_path}/lake").collect()
    assert [(r.event_id, str(r.event_date)) for r in rows] == [(7, "2026-11-05")]


def test_batches_without_lines_are_accounted_for(spark, tmp_path):
    _tables(spark, tmp_path, [("a", 1, 1, 7, 2), ("b", 1, 2, 7, 2)], ["a", "b", "empty"])
    rows = landing_row_accounting(spark, str(tmp_path)).orderBy("batch_id").collect()
    assert [tuple(r) for r in rows] == [("a", 1, 1, 0, 0, 1), ("b", 1, 1, 0, 1, 0), ("empty", 0, 0, 0, 0, 0)]


def test_a_batch_between_the_reads_waits_for_the_next_run(spark, tmp_path, monkeypatch):
    _tables(spark, tmp_path, [("a", 1, 1, 7, 2)], ["a"])
    read, late = landing.read_table, []

    def read_and_add(spark, folder, name):
        found = read(spark, folder, name)
        if not late:
            late.append(name)
            _tables(spark, tmp_path, [("b", 1, 2, 8, 2)], ["b"])
        return found

    monkeypatch.setattr(landing, "read_table", read_and_add)
    state = f"{tmp_path}/state"
    landing.incremental_landing_load(spark, str(tmp_path), state)
    assert {r.event_id for r in landing.incremental_landing_load(spark, str(tmp_path), state).collect()} == {7, 8}


def test_planning_curated_events_runs_no_job(spark, sf001):
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    curated_events(spark, sf001)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) == before
