"""Landing jobs: decode raw ingest lines, quarantine bad ones, land curated events.

A batch counts as committed when at least one manifest row for it has a commit time.  Lines of
other batches are never curated or quarantined; the line-level reports cover every line.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.events import (
    ACCEPTED_EVENT_TYPES,
    EXPECTED_EVENT_KEYS,
    is_accepted_event_type,
    json_object,
    normalize_event_type,
    raw_event_type,
    with_decoded_event,
)
from lakekit.operators.quality import AcceptedValues, ForeignKey, InRange, NotNull, Unique, check_quality
from lakekit.session import ensure_utc, new_run_dir
from lakekit.sources.batches import finish_batches, land_batches, read_batches
from lakekit.sources.lake import committed_versions, next_version, write_parquet
from lakekit.sources.partitions import merge_newest, open_table, run_next, written_once
from lakekit.sources.tables import SCHEMAS, read_table

LINE_KEY = ["batch_id", "file_name", "line_no"]
EVENT_FIELDS = ["event_id", "user_id", "event_type", "ts", "value", "task_id", "lang", "note"]
CURATED_COLUMNS = [
    "event_id", "user_id", "event_type", "ts", "event_date", "value", "task_id", "lang", "note",
    "client", "received_at", "batch_id",
]


def committed_batch_ids(batches: DataFrame) -> DataFrame:
    """Distinct batch ids with at least one committed manifest row."""
    return batches.where(F.col("committed_at").isNotNull()).select("batch_id").distinct()


def decode_lines(lines: DataFrame) -> DataFrame:
    """Ingest lines plus ``status`` and the decoded event fields (see ``functions.events``)."""
    return with_decoded_event(lines, "body")


def committed_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines of committed batches (a semi join against the small set of committed ids)."""
    return lines.join(committed_batch_ids(batches), "batch_id", "left_semi")


def choose_latest_copies(decoded_ok: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the greatest (received_at, batch_id, file_name,
    line_no).  A single aggregation with map-side partial maxima; no per-key sort or window."""
    order = ["received_at", "batch_id", "file_name", "line_no"]
    payload = ["user_id", "event_type", "ts", "value", "task_id", "lang", "note", "client"]
    best = F.max(F.struct(*order, *payload)).alias("best")
    return (
        decoded_ok.groupBy("event_id")
        .agg(best)
        .select(
            "event_id",
            *[F.col(f"best.{c}").alias(c) for c in payload],
            F.col("best.received_at").alias("received_at"),
            F.col("best.batch_id").alias("batch_id"),
        )
        .withColumn("event_date", F.to_date("ts"))
        .select(*CURATED_COLUMNS)
    )


def curated_events_from(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Curated events as a lazy DataFrame (no write): decode committed lines, dedupe by id."""
    decoded = decode_lines(committed_lines(lines, batches))
    return choose_latest_copies(decoded.where(F.col("status") == "ok"))


def curated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    batches = read_table(spark, tables_dir, "ingest_batches")
    return curated_events_from(read_table(spark, tables_dir, "ingest_lines"), batches)


def parse_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line, committed or not, with its decode status and typed fields."""
    ensure_utc(spark)
    decoded = decode_lines(read_table(spark, tables_dir, "ingest_lines"))
    return decoded.select(*LINE_KEY, "status", *EVENT_FIELDS, F.col("body").alias("raw"))


def quarantine_rows(decoded_committed: DataFrame) -> DataFrame:
    return decoded_committed.where(F.col("status") != "ok").select(
        *LINE_KEY, F.col("status").alias("reason"), "received_at", "client", F.col("body").alias("raw")
    )


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Committed lines that cannot be decoded, written to their own quarantine table."""
    ensure_utc(spark)
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    path = write_parquet(quarantine_rows(decode_lines(committed_lines(lines, batches))),
                         f"{out_dir}/quarantine", mode="overwrite")
    return spark.read.parquet(path)


def land_events(lines: DataFrame, batches: DataFrame, lake_root: str) -> tuple[str, str]:
    """Land committed batches as a new version under ``lake_root``: the undecodable lines in
    quarantine, and the deduplicated curated events partitioned by event_date.  Returns both paths.

    Every run computes and publishes both tables whole, so an event that moved to another date
    leaves nothing behind.  Decoded lines are written once and both tables built from them.
    """
    spark = lines.sparkSession
    version = next_version(spark, lake_root)
    decoded = spark.read.parquet(write_parquet(decode_lines(committed_lines(lines, batches)), f"{version}/decoded"))
    quarantine = write_parquet(quarantine_rows(decoded), f"{version}/quarantine")
    curated = write_parquet(
        choose_latest_copies(decoded.where(F.col("status") == "ok")), f"{version}/curated", partition_by=["event_date"])
    return curated, quarantine


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


def land_api_batches(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land committed API batches and return the curated events read back from the lake."""
    ensure_utc(spark)
    lake_root = lake_root or new_run_dir(spark, "lake")
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    curated, _ = land_events(lines, batches, lake_root)
    return read_curated(spark, curated)


def land_batch_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all ingest lines as batch files, mark the committed batches and read those back."""
    ensure_utc(spark)
    root = root or new_run_dir(spark, "batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    committed = committed_batch_ids(read_table(spark, tables_dir, "ingest_batches"))
    land_batches(lines, root)
    finish_batches(lines.select("batch_id").distinct().join(committed, "batch_id", "left_semi"), root)
    return read_batches(spark, root, SCHEMAS["ingest_lines"])


def batch_manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch id, the manifest against the lines that actually landed, with a status."""
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    manifest = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("manifest_rows"),
        F.max(F.col("committed_at").isNotNull()).alias("committed"),
        F.max(F.struct(F.col("committed_at").isNotNull(), "created_at", "line_count")).alias("__pick"),
        F.count_distinct(F.struct(*batches.columns)).alias("__variants"),
    )
    landed = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("actual_lines"),
        F.count_distinct("file_name").alias("actual_files"),
    )
    both = manifest.join(landed, "batch_id", "full_outer")
    declared = F.col("__pick.line_count")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0))
    status = (
        F.when(F.col("manifest_rows").isNull(), "unregistered")
        .when(~F.col("committed"), "open")
        .when(F.col("__variants") > 1, "reused_id")
        .when(~declared.eqNullSafe(actual), "count_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "batch_id",
        F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("bigint").alias("manifest_rows"),
        F.coalesce(F.col("committed"), F.lit(False)).alias("committed"),
        declared.alias("declared_lines"),
        actual.cast("bigint").alias("actual_lines"),
        F.coalesce(F.col("actual_files"), F.lit(0)).cast("bigint").alias("actual_files"),
        status.alias("status"),
    )


def raw_event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event_type spelling in landing, its normalized form and whether it is accepted."""
    lines = read_table(spark, tables_dir, "ingest_lines").select("body")
    decoded = with_decoded_event(lines, "body", keep_object=True)
    raw = decoded.where(F.col("__obj").isNotNull()).select(raw_event_type().alias("raw_event_type"))
    return (
        raw.where(F.col("raw_event_type").isNotNull())
        .groupBy("raw_event_type")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "raw_event_type",
            normalize_event_type(F.col("raw_event_type")).alias("normalized"),
            is_accepted_event_type(normalize_event_type(F.col("raw_event_type"))).alias("accepted"),
            "lines",
        )
    )


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON keys seen in landing bodies, flagged when outside the event schema."""
    lines = read_table(spark, tables_dir, "ingest_lines").select("body")
    objects = lines.where(json_object(F.col("body")).isNotNull())
    keys = objects.select(F.explode(F.array_distinct(F.json_object_keys("body"))).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "key_name", "lines", F.col("key_name").isin(*EXPECTED_EVENT_KEYS).alias("expected")
    )


def line_errors_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client version and receive date: lines and how many failed to decode."""
    ensure_utc(spark)
    decoded = decode_lines(read_table(spark, tables_dir, "ingest_lines").select("client", "received_at", "body"))
    grouped = decoded.groupBy("client", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "missing_field").alias("missing_field"),
        F.count_if(F.col("status") == "ok").alias("ok"),
    )
    return grouped.withColumn("bad_share", (F.col("malformed") + F.col("missing_field")) / F.col("lines"))


def landing_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch: lines = ok + quarantined, and ok = curated + superseded.

    Batches without lines have zeros.
    """
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    decoded = decode_lines(committed_lines(lines, batches))
    per_batch = decoded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("status") == "ok").alias("ok"))
    chosen = decoded.where(F.col("status") == "ok").groupBy("event_id").agg(
        F.max(F.struct("received_at", "batch_id", "file_name", "line_no")).alias("k"))
    curated = chosen.groupBy(F.col("k.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("curated"))
    all_batches = committed_batch_ids(batches).join(per_batch, "batch_id", "left").join(curated, "batch_id", "left").na.fill(0)
    return all_batches.select(
        "batch_id", "lines", "ok", (F.col("lines") - F.col("ok")).alias("quarantined"), "curated",
        (F.col("ok") - F.col("curated")).alias("superseded"))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids on two or more decoded committed lines, and whether the copies disagree."""
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    ok = decode_lines(committed_lines(lines, batches)).where(F.col("status") == "ok")
    content = F.struct(*[c for c in EVENT_FIELDS if c != "event_id"])
    return (
        ok.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.min(content).alias("__lo"),
            F.max(content).alias("__hi"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("copies") > 1)
        .select(
            "event_id", "copies", "batches",
            (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("conflicting"),
            "first_received", "last_received",
        )
    )


def check_event_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quality checks over decoded committed events, before deduplication."""
    batches = read_table(spark, tables_dir, "ingest_batches")
    lines = read_table(spark, tables_dir, "ingest_lines")
    ok = decode_lines(committed_lines(lines, batches)).where(F.col("status") == "ok")
    event_checks = check_quality(ok, [
        NotNull("value_not_null", "value"),
        Unique("event_id_unique", "event_id"),
        AcceptedValues("event_type_accepted", "event_type", ACCEPTED_EVENT_TYPES),
        InRange("value_range", "value", 0, 1000),
    ])
    registered = check_quality(lines, [
        ForeignKey("batch_registered", ("batch_id",), batches, ("batch_id",)),
    ])
    return event_checks.unionByName(registered)


def rebuild_event_partitions(spark: SparkSession, tables_dir: str, curated_path: str,
                             dates: list[str]) -> DataFrame:
    """Recompute the curated events of the UTC dates in ``dates`` from all committed lines and
    replace exactly those ``event_date`` partitions of the table at ``curated_path``.

    Partitions outside ``dates`` are left as they are, even when stale.  Dates that now have no
    events end empty.  Returns the table read back.
    """
    ensure_utc(spark)
    wanted = [F.to_date(F.lit(d)) for d in dates]
    staged = write_parquet(
        curated_events(spark, tables_dir).where(F.col("event_date").isin(*wanted)), f"{new_run_dir(spark, 'rebuild')}/events")
    fresh = spark.read.parquet(staged)
    table = f"__rebuild_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(table, path=curated_path, source="parquet")
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous_mode = spark.conf.get(mode_key)
    try:
        target_cols = [c for c in spark.table(table).columns]
        fresh.createOrReplaceTempView(f"{table}_fresh")
        spark.conf.set(mode_key, "dynamic")
        cols = ", ".join(f"`{c}`" for c in target_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_date) SELECT {cols} FROM {table}_fresh")
        # A date with no recomputed events gets an empty static-partition overwrite.
        present = {str(r.event_date) for r in fresh.select("event_date").distinct().collect()}
        data_cols = ", ".join(f"`{c}`" for c in target_cols if c != "event_date")
        for d in dates:
            if d not in present:
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (event_date = DATE '{d}') "
                          f"SELECT {data_cols} FROM {table}_fresh WHERE false")
    finally:
        spark.conf.set(mode_key, previous_mode)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(f"{table}_fresh")
    return read_curated(spark, curated_path)


LINE_ORDER = ["received_at", "batch_id", "file_name", "line_no"]


def load_new_batches(lines: DataFrame, batches: DataFrame, root: str, merge: Callable[[DataFrame, str], None]) -> None:
    """Hand the lines of all committed batches not loaded yet to ``merge(lines, folder)``, then record the batches.

    See ``partitions.run_next`` for runs that are stopped.
    """
    spark = lines.sparkSession

    def todo() -> DataFrame:
        done = [f"{root}/done/v={n}" for n in committed_versions(spark, f"{root}/done")]
        committed = committed_batch_ids(batches)
        return committed.join(spark.read.parquet(*done), "batch_id", "left_anti") if done else committed

    run_next(spark, root, todo, lambda ids, folder: merge(lines.join(ids, "batch_id", "left_semi"), folder))


def merge_lines(lines: DataFrame, root: str, folder: str) -> None:
    """Decode lines and merge their events into the curated table, the newest copy of each event winning."""
    spark = lines.sparkSession
    decoded = decode_lines(lines).where(F.col("status") == "ok")
    incoming = written_once(spark, f"{folder}/incoming", lambda: choose_latest_rows(decoded))
    merge_newest(f"{root}/curated", incoming, "event_id", LINE_ORDER, "event_date", folder)


def choose_latest_rows(decoded_ok: DataFrame) -> DataFrame:
    """Curated rows plus the line key of the chosen copy (``file_name``, ``line_no``)."""
    return newest_per_event(decoded_ok.withColumn("event_date", F.to_date("ts")).select(
        *CURATED_COLUMNS, "file_name", "line_no"))


def newest_per_event(rows: DataFrame) -> DataFrame:
    """One row per event_id: the greatest by (received_at, batch_id, file_name, line_no)."""
    payload = [c for c in CURATED_COLUMNS if c != "event_id"] + ["file_name", "line_no"]
    best = F.max(F.struct(*LINE_ORDER, *[c for c in payload if c not in LINE_ORDER])).alias("b")
    return rows.groupBy("event_id").agg(best).select("event_id", *[F.col(f"b.{c}").alias(c) for c in payload])


def land_new_batches(lines: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Land the committed batches not landed yet and return the curated table.

    Only the event dates that gain or lose rows are rewritten.
    """
    load_new_batches(lines, batches, root, lambda new, folder: merge_lines(new, root, folder))
    schema = choose_latest_rows(decode_lines(lines)).schema
    return open_table(lines.sparkSession, f"{root}/curated", schema, "event_date").select(*CURATED_COLUMNS)


def incremental_landing_load(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """One scheduled run: land batches committed since the previous run into the curated table.

    The manifest is listed before the lines, so a batch that arrives in between waits for the next run.
    """
    ensure_utc(spark)
    batches = read_table(spark, tables_dir, "ingest_batches")
    return land_new_batches(read_table(spark, tables_dir, "ingest_lines"), batches, state_root or new_run_dir(spark, "incremental"))
