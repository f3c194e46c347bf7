"""Typed readers for the raw platform tables.

Each table is one Parquet dataset named after the table under a tables folder.  Reads pass an
explicit schema, so a drifting file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ingest_lines": "batch_id string, file_name string, line_no int, received_at timestamp, "
    "client string, body string",
    "ingest_batches": "batch_id string, created_at timestamp, committed_at timestamp, "
    "file_count int, line_count int",
    "topic_records": "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int",
    "metric_samples": "ts timestamp, namespace string, pod string, container string, metric string, "
    "labels map<string,string>, value double, received_at timestamp",
    "pod_events": "event_id bigint, ts timestamp, namespace string, pod string, pod_uid string, "
    "node string, phase string, reason string, restart_count int, message string",
    "flow_logs": "flow_id bigint, start_time timestamp, end_time timestamp, src_ip string, "
    "src_port int, dst_ip string, dst_port int, protocol string, packets bigint, bytes bigint, "
    "target_tags array<string>, reporter string",
    "access_audit": "audit_id bigint, ts timestamp, namespace string, k8s_sa string, method string, "
    "resource string, role string, status string, caller_ip string",
    "ci_tokens": "token_id bigint, issued_at timestamp, claims string",
    "resource_snapshots": "snapshot string, address string, resource_type string, "
    "attributes map<string,string>, prevent_destroy boolean, captured_at timestamp",
    "ip_ranges": "range_name string, cidr string",
    "firewall_rules": "rule_name string, priority int, action string, source_ranges array<string>, "
    "protocols array<string>, ports array<string>, target_tags array<string>, disabled boolean",
    "service_accounts": "account string, namespace string, k8s_sa string, roles array<string>",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


#: Bytes of raw files that one micro-batch takes together, unless a single file is larger.
BYTES_PER_TRIGGER = 128 << 20


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` as a file stream, oldest files first.

    A micro-batch costs time however little it holds, so it takes many small files at once, up to
    ``BYTES_PER_TRIGGER``; with ``files_per_trigger`` it takes that number of files instead.  The table
    may be one Parquet file or a folder of them; the path is given as a one-name glob
    (``{name.parquet}``) because a file stream otherwise insists on a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")
