"""Merging of small files, and replay of quarantined lines on made-up lines."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakekit.plans import repair
from lakekit.plans.repair import compact_partitions


@pytest.mark.parametrize("max_rows", [100, 1000])
def test_files_are_merged_without_changing_rows(spark, tmp_path, max_rows):
    table = spark.range(1250).select("id", F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("note"),
                                     F.when(F.col("id") < 900, 1).when(F.col("id") < 1249, 2).otherwise(3).alias("day"))
    table.repartition(9).write.partitionBy("day").parquet(f"{tmp_path}/t")
    found = {r["day"]: r for r in compact_partitions(spark, f"{tmp_path}/t", "day", f"{tmp_path}/steps", max_rows).collect()}
    assert {d: r["rows"] for d, r in found.items()} == {1: 900, 2: 349, 3: 1}
    for r in found.values():
        least = -(-r["rows"] // max_rows)
        assert r["files_after"] <= least + (least > 1) and r["files_before"] == min(9, r["rows"])
    sizes = spark.read.parquet(f"{tmp_path}/t").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes <= max_rows
    after = spark.read.parquet(f"{tmp_path}/t").select("id", "note", "day")
    assert after.exceptAll(table).count() == 0 and after.count() == 1250
    files = {f: f.stat().st_mtime_ns for f in Path(tmp_path).glob("t/*/*.parquet")}
    compact_partitions(spark, f"{tmp_path}/t", "day", f"{tmp_path}/steps", max_rows)
    assert files == {f: f.stat().st_mtime_ns for f in Path(tmp_path).glob("t/*/*.parquet")}


def test_a_second_replay_changes_nothing(spark, sf0001, tmp_path):
    root = f"{tmp_path}/lake"
    repair.land_with_quarantine(spark, sf0001, root)
    before = spark.read.parquet(f"{root}/quarantine").count()
    first = sorted(repair.replay_quarantined_lines(spark, sf0001, root).select("event_id", "replayed").collect())
    files = {f for f in Path(root).glob("*/*/*.parquet") if "done" not in str(f)}
    left = spark.read.parquet(f"{root}/quarantine").count()
    assert left < before and any(replayed for _, replayed in first)
    assert sorted(repair.replay_quarantined_lines(spark, sf0001, root).select("event_id", "replayed").collect()) == first
    assert files == {f for f in Path(root).glob("*/*/*.parquet") if "done" not in str(f)}
