"""Resource state jobs: compare declared (``desired``) and deployed (``actual``) snapshots.

Each side is reduced to its current rows first: per snapshot and address, the row with the
latest ``captured_at``, ties broken by the greatest attribute text (entries sorted by key).
That reduction is one aggregation with map-side partial results, not a sort per address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.reconcile import delete_keys, diff_snapshots, find_missing, insert_missing, upsert
from lakekit.session import new_run_dir
from lakekit.sources.lake import committed_versions, next_version, write_parquet
from lakekit.sources.tables import read_table

KEY = ["address"]
# Resource types whose data must survive removal from the declared state.
PROTECTED_TYPES = ("google_storage_bucket", "google_bigquery_dataset")
# Attribute keys maintained by the tooling itself, not part of the declared configuration.
IGNORED_ATTRIBUTES = ("labels.last_applied",)
STATE_COLUMNS = ["address", "resource_type", "attributes", "origin"]


def attributes_text(attributes: Column) -> Column:
    """The map as text: entries sorted by key, ``key=value`` joined by commas."""
    entries = F.array_sort(F.map_entries(attributes))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        e["key"], F.lit("="), F.coalesce(e["value"], F.lit("\u0000")))), ",")


def current_rows(snapshots: DataFrame, snapshot: str) -> DataFrame:
    """Current rows of one snapshot: one per address."""
    rows = snapshots.where(F.col("snapshot") == snapshot)
    order = F.struct("captured_at", attributes_text(F.col("attributes")).alias("text"))
    best = F.max_by(F.struct("resource_type", "attributes", "prevent_destroy", "captured_at"), order)
    return rows.groupBy("address").agg(best.alias("b")).select(
        "address", "b.resource_type", "b.attributes", "b.prevent_destroy", "b.captured_at")


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    snaps = read_table(spark, tables_dir, "resource_snapshots")
    return current_rows(snaps, "desired"), current_rows(snaps, "actual")


def find_missing_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared resources that are absent from the deployed snapshot."""
    desired, actual = _sides(spark, tables_dir)
    return find_missing(desired, actual, KEY).select("address", "resource_type", "attributes", "prevent_destroy")


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.select("address", "resource_type", "attributes", F.lit(origin).alias("origin"))


def insert_missing_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed snapshot plus declared resources it lacks."""
    desired, actual = _sides(spark, tables_dir)
    return insert_missing(_with_origin(actual, "actual"), _with_origin(desired, "desired"), KEY)


def upsert_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared rows replace deployed ones; deployed rows with no declaration stay."""
    desired, actual = _sides(spark, tables_dir)
    return upsert(_with_origin(actual, "actual"), _with_origin(desired, "desired"), KEY)


def prune_undeclared_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed snapshot without resources that are no longer declared."""
    desired, actual = _sides(spark, tables_dir)
    removals = find_missing(actual, desired, KEY).select(*KEY)
    return delete_keys(actual, removals, KEY).select("address", "resource_type", "attributes")


def plan_changes(desired: DataFrame, actual: DataFrame) -> DataFrame:
    """Snapshot diff with the platform's rules: protected types block deletes and tooling
    labels are ignored."""
    diff = diff_snapshots(
        actual.select("address", "resource_type", "attributes"),
        desired.select("address", "resource_type", "attributes"),
        KEY,
        compare=["resource_type"],
        map_column="attributes",
        ignore_map_keys=IGNORED_ATTRIBUTES,
        protect=F.col("a.resource_type").isin(*PROTECTED_TYPES),
    )
    return diff.select(
        "address",
        F.coalesce(F.col("d.resource_type"), F.col("a.resource_type")).alias("resource_type"),
        "action",
        F.col("changed").alias("changed_keys"),
    )


def diff_resource_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address labelled create, update, delete, noop or blocked."""
    desired, actual = _sides(spark, tables_dir)
    return plan_changes(desired, actual)


def resource_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned actions per resource type, with updates that move a resource's location."""
    diff = diff_resource_snapshots(spark, tables_dir)
    return diff.groupBy("resource_type", "action").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if((F.col("action") == "update") & F.array_contains("changed_keys", "location"))
        .alias("changed_location"),
    )


def duplicate_resource_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that occur more than once within one snapshot."""
    snaps = read_table(spark, tables_dir, "resource_snapshots")
    whole_row = F.struct("resource_type", F.array_sort(F.map_entries("attributes")).alias("attributes"),
                         "prevent_destroy", "captured_at")
    return snaps.groupBy("snapshot", "address").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    ).where(F.col("rows") > 1)


def merge_desired_state(state: DataFrame, desired: DataFrame, actual: DataFrame) -> DataFrame:
    """The next state version: declared rows win, and only rows that the snapshot diff deletes
    leave the stored state."""
    deleted = plan_changes(desired, actual).where(F.col("action") == "delete").select(*KEY)
    kept = state.join(deleted, KEY, "left_anti")
    return upsert(kept.select(*STATE_COLUMNS), _with_origin(desired, "desired"), KEY)


def apply_desired_state(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Merge the declared snapshot into a versioned state table and return the new version.

    Versions live in ``state_root/v=N``; a version counts once its ``_SUCCESS`` marker exists.
    The first run seeds version 1 from the deployed snapshot.  Each run reads the latest
    committed version and writes the next free number, so the input is never overwritten; a
    failed attempt leaves an uncommitted folder that later runs skip.
    """
    state_root = (state_root or new_run_dir(spark, "state")).rstrip("/")
    desired, actual = _sides(spark, tables_dir)
    versions = committed_versions(spark, state_root)
    if not versions:
        write_parquet(_with_origin(actual, "actual"), f"{state_root}/v=1", mode="errorifexists")
        versions = [1]
    state = spark.read.parquet(f"{state_root}/v={versions[-1]}")
    target = next_version(spark, state_root)
    write_parquet(merge_desired_state(state, desired, actual), target, mode="errorifexists")
    return spark.read.parquet(target).select(*STATE_COLUMNS)
