"""Landing batches, zone reads and writes, warehouse tables."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from lakekit.session import shared_root
from lakekit.sources.lake import land_batch, read_zone, write_zone
from lakekit.sources.warehouse import SchemaMismatch, load_table, read_table

SCHEMA = "event_id long, ts timestamp, note string"


def _root(spark):
    return f"{shared_root(spark)}/lake-{time.time_ns()}"


def test_landing_batches_are_create_only_and_uncommitted_ones_skipped(spark):
    root = _root(spark)
    rows = spark.createDataFrame([(1, dt.datetime(2026, 11, 1, 1, 2, 3, 456789), "a")], SCHEMA)
    land_batch(rows, root, "events", "b1")
    with pytest.raises(Exception):
        land_batch(rows, root, "events", "b1")
    # A batch folder without its commit marker, as a failed writer leaves it.
    rows.write.json(f"{root}/landing/events/batch_id=b2")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/landing/events/batch_id=b2/_SUCCESS"), False)
    got = read_zone(spark, root, "landing", "events", SCHEMA + ", _corrupt_record string").collect()
    assert [(r.event_id, r.batch_id, r.ts.microsecond) for r in got] == [(1, "b1", 456789)]


def test_malformed_landing_lines_are_kept(spark):
    root = _root(spark)
    folder = f"{root}/landing/events/batch_id=b1"
    # Deliberately broken JSON lines, made up for the test.
    spark.createDataFrame([('{"event_id": 1, "note": "x"}',), ('{"event_id": ',)], "value string").coalesce(1) \
        .write.text(folder)
    got = read_zone(spark, root, "landing", "events", SCHEMA) \
        .select("event_id", "_corrupt_record").collect()
    assert sorted(((r.event_id, r._corrupt_record) for r in got), key=str) == [(1, None), (None, '{"event_id": ')]


def test_replace_partitions_leaves_other_days(spark):
    root = _root(spark)
    day = F.to_date("ts")
    base = spark.createDataFrame([(1, dt.datetime(2026, 11, 1), "a"), (2, dt.datetime(2026, 11, 2), "b")], SCHEMA)
    write_zone(base.withColumn("day", day), root, "curated", "e", ["day"], "overwrite")
    update = spark.createDataFrame([(3, dt.datetime(2026, 11, 2), "c")], SCHEMA)
    write_zone(update.withColumn("day", day), root, "curated", "e", ["day"], "replace_partitions")
    assert sorted(r.event_id for r in read_zone(spark, root, "curated", "e").collect()) == [1, 3]


def test_load_table_matches_columns_by_name(spark):
    name = f"t_{time.time_ns()}"
    path = f"{_root(spark)}/{name}"
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    load_table(df, "wh_io", name, path, mode="overwrite")
    load_table(df.select("v", "id"), "wh_io", name, path)
    with pytest.raises(SchemaMismatch):
        load_table(df.withColumn("x", F.lit(1)), "wh_io", name, path)
    assert read_table(spark, "wh_io", name, ["id"], "v = 'a'").count() == 2
