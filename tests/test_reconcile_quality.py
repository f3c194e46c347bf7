"""Keyed reconciliation and quality checks on small snapshots."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.operators.quality import AcceptedValues, ForeignKey, InRange, NotNull, Unique, check_quality
from lakekit.operators.reconcile import delete_keys, diff_snapshots, find_missing, insert_missing, upsert
from lakekit.plans.resources import current_rows, plan_changes

SCHEMA = "address string, resource_type string, attributes map<string,string>"


def rows(df):
    return sorted((r.address, r.resource_type, tuple(sorted((r.attributes or {}).items(), key=str))) for r in df.collect())


def test_insert_upsert_delete_are_idempotent(spark):
    target = spark.createDataFrame([("a", "t", {"k": "1"}), ("b", "t", {"k": "2"})], SCHEMA)
    source = spark.createDataFrame([("b", "t", {"k": None}), ("c", "t", {})], SCHEMA)
    once = insert_missing(target, source, ["address"])
    assert rows(once) == rows(insert_missing(once, source, ["address"]))
    assert {r.address: r.attributes for r in once.collect()}["b"] == {"k": "2"}
    up = upsert(target, source, ["address"])
    assert rows(up) == rows(upsert(up, source, ["address"]))
    assert {r.address: r.attributes for r in up.collect()}["b"] == {"k": None}
    removals = spark.createDataFrame([("a",), ("zz",)], "address string")
    pruned = delete_keys(target, removals, ["address"])
    assert rows(pruned) == rows(delete_keys(pruned, removals, ["address"]))
    assert [r.address for r in pruned.collect()] == ["b"]
    assert [r.address for r in find_missing(source, target, ["address"]).collect()] == ["c"]


def test_diff_rules(spark):
    desired = spark.createDataFrame([
        ("same", "t", {"k": "1", "labels.last_applied": "x"}),
        ("null-vs-absent", "t", {"k": "1", "n": None}),
        ("retyped", "u", {"k": "1"}),
        ("changed", "t", {"k": "2", "location": "EU"}),
        ("new", "t", {}),
    ], SCHEMA)
    actual = spark.createDataFrame([
        ("same", "t", {"k": "1", "labels.last_applied": "y"}),
        ("null-vs-absent", "t", {"k": "1"}),
        ("retyped", "t", {"k": "1"}),
        ("changed", "t", {"k": "1", "location": "US"}),
        ("gone", "t", {}),
        ("kept", "google_storage_bucket", {}),
    ], SCHEMA)
    got = {r.address: (r.action, r.changed_keys) for r in plan_changes(desired, actual).collect()}
    assert got == {
        "same": ("noop", []), "null-vs-absent": ("update", ["n"]), "retyped": ("update", ["resource_type"]),
        "changed": ("update", ["k", "location"]), "new": ("create", []), "gone": ("delete", []),
        "kept": ("blocked", []),
    }


def test_diff_with_itself_is_all_noop(spark):
    snap = spark.createDataFrame([("a", "t", {"k": "1", "n": None}), ("b", "u", {})], SCHEMA)
    out = diff_snapshots(snap, snap, ["address"], compare=["resource_type"], map_column="attributes")
    assert {r.action for r in out.collect()} == {"noop"}


def test_current_rows_latest_capture_wins(spark):
    snaps = spark.createDataFrame([
        ("actual", "a", "t", {"k": "old"}, None, "2026-11-01 00:00:00"),
        ("actual", "a", "t", {"k": "new"}, None, "2026-11-02 00:00:00"),
        ("actual", "b", "t", {"k": "1"}, None, "2026-11-02 00:00:00"),
        ("actual", "b", "t", {"k": "2"}, None, "2026-11-02 00:00:00"),
    ], "snapshot string, address string, resource_type string, attributes map<string,string>, "
       "prevent_destroy boolean, captured_at string").withColumn("captured_at", F.to_timestamp("captured_at"))
    got = {r.address: r.attributes["k"] for r in current_rows(snaps, "actual").collect()}
    assert got == {"a": "new", "b": "2"}


def test_quality_rules(spark):
    df = spark.createDataFrame([(1, "x", 5.0), (1, None, None), (2, "bad", 1001.0), (None, "x", -1.0)],
                               "id long, kind string, v double")
    ref = spark.createDataFrame([(1,)], "id long")
    got = {r.check_name: (r.total_rows, r.failed_rows, r.passed) for r in check_quality(df, [
        NotNull("nn", "kind"), Unique("uq", "id"), AcceptedValues("av", "kind", ("x",)),
        InRange("rg", "v", 0, 1000), ForeignKey("fk", ("id",), ref, ("id",)),
    ]).collect()}
    assert got == {"nn": (4, 1, False), "uq": (4, 1, False), "av": (4, 1, False), "rg": (4, 2, False),
                   "fk": (4, 1, False)}


def test_quality_on_empty_subject_passes(spark):
    df = spark.createDataFrame([], "id long, kind string")
    out = check_quality(df, [NotNull("nn", "kind"), Unique("uq", "id")]).collect()
    assert all(r.passed and r.total_rows == 0 for r in out)


def test_state_keeps_protected_rows_that_both_snapshots_lack(spark):
    from lakekit.plans.resources import merge_desired_state

    def rows(*addresses):
        return spark.createDataFrame([(a, t, {"k": "v"}) for a, t in addresses], "address string, resource_type string, attributes map<string,string>")

    state = rows(("old", "google_storage_bucket"), ("gone", "x"), ("stays", "google_storage_bucket")).selectExpr("*", "'actual' AS origin")
    merged = merge_desired_state(state, rows(("new", "x")), rows(("gone", "x"), ("stays", "google_storage_bucket")))
    assert {r.address for r in merged.collect()} == {"old", "stays", "new"}
