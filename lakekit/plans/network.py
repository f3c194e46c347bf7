"""Network jobs over the flow log: range labels, firewall verdicts and traffic reports.

All jobs read ``flow_logs`` with the small ``ip_ranges`` / ``firewall_rules`` tables.  Labels
come from broadcast lookups (see ``operators.audit``), so the flow log is read once, labelled in
place and only shuffled by the final aggregation, which combines partial results map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.ipv4 import ipv4_to_long, is_valid_ipv4, long_to_ipv4
from lakekit.operators.audit import classify_flows as classify
from lakekit.operators.audit import covering_blocks, flow_rule_matches, label_ip
from lakekit.session import ensure_utc
from lakekit.sources.tables import read_table

# Relative standard error of an HLL sketch is about 1.04 / sqrt(2^k): 0.8% at k = 14.
HLL_LG_K = 14
INTERNAL_RANGE = "internal"
SSH_PORT = 22


def label_source_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow with the most specific configured range containing its source address."""
    flows = read_table(spark, tables_dir, "flow_logs").select("flow_id", "src_ip")
    return label_ip(flows, "src_ip", read_table(spark, tables_dir, "ip_ranges"))


def classify_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flow labelled allowed, denied, unmatched or invalid against the firewall rules."""
    flows = read_table(spark, tables_dir, "flow_logs").select(
        "flow_id", "src_ip", "protocol", "dst_port", "target_tags")
    out = classify(flows, read_table(spark, tables_dir, "firewall_rules"))
    return out.select("flow_id", "verdict", "rule_name", "matches")


def traffic_by_range_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, packets, bytes and distinct sources per UTC day and source range."""
    ensure_utc(spark)
    flows = read_table(spark, tables_dir, "flow_logs").select("start_time", "src_ip", "packets", "bytes")
    labelled = label_ip(flows, "src_ip", read_table(spark, tables_dir, "ip_ranges"))
    return labelled.groupBy(F.to_date("start_time").alias("day"), "range_name").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("src_ip").alias("sources"),
    )


def top_talkers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` valid source addresses with the most bytes (ties by address text)."""
    flows = read_table(spark, tables_dir, "flow_logs").select("src_ip", "bytes")
    totals = flows.where(is_valid_ipv4(F.col("src_ip"))).groupBy("src_ip").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("flows"))
    top = totals.orderBy(F.col("bytes").desc(), F.col("src_ip")).limit(n)
    # The window orders the n rows left after the limit; it is not a global sort of the log.
    rank = F.row_number().over(Window.orderBy(F.col("bytes").desc(), F.col("src_ip")))
    return top.select(rank.cast("int").alias("rank"), "src_ip", "bytes", "flows")


def ssh_exposure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, SSH attempts from outside the internal ranges, their sources, how many the
    firewall allowed and the busiest source."""
    ensure_utc(spark)
    flows = read_table(spark, tables_dir, "flow_logs").select(
        "flow_id", "start_time", "src_ip", "protocol", "dst_port", "target_tags")
    ssh = flows.where((F.lower(F.trim(F.col("protocol"))) == "tcp") & (F.col("dst_port") == SSH_PORT)
                      & is_valid_ipv4(F.col("src_ip")))
    internal = read_table(spark, tables_dir, "ip_ranges").where(F.col("range_name") == INTERNAL_RANGE)
    outside = label_ip(ssh, "src_ip", internal).where(F.col("range_name").isNull()).drop(
        "valid", "range_name", "prefix_len")
    judged = classify(outside, read_table(spark, tables_dir, "firewall_rules")).withColumn(
        "day", F.to_date("start_time"))
    per_source = judged.groupBy("day", "src_ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") == "allowed").alias("allowed"))
    return per_source.groupBy("day").agg(
        F.sum("n").alias("flows"),
        F.count(F.lit(1)).alias("sources"),
        F.sum("allowed").alias("allowed"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("src_ip"))).alias("__top"),
    ).select("day", "flows", "sources", "allowed", F.col("__top.src_ip").alias("top_source"))


def approx_daily_sources(spark: SparkSession, tables_dir: str, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Distinct valid sources per day and range from mergeable HLL sketches built map-side."""
    ensure_utc(spark)
    flows = read_table(spark, tables_dir, "flow_logs").select("start_time", "src_ip")
    labelled = label_ip(flows, "src_ip", read_table(spark, tables_dir, "ip_ranges")).where("valid")
    return labelled.groupBy(F.to_date("start_time").alias("day"), "range_name").agg(
        F.count(F.lit(1)).alias("flows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("src_ip", lg_config_k)).cast("double").alias("sources_approx"),
    )


def invalid_flow_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows grouped by malformed source address text (null as its own group)."""
    flows = read_table(spark, tables_dir, "flow_logs").select("src_ip", "bytes", "start_time")
    return flows.where(~is_valid_ipv4(F.col("src_ip"))).groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.min("start_time").alias("first_seen"))


def firewall_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firewall rule with the flows it matched, the flows it decided (won), their bytes
    and the first and last matched flow start; rules never hit are candidates for removal.

    Disabled rules are listed with zero hits.  Counts are one aggregation per rule over the
    (flow, matching rule) pairs, combined map-side, so a rule matching most flows stays cheap.
    """
    ensure_utc(spark)
    flows = read_table(spark, tables_dir, "flow_logs").select(
        "flow_id", "start_time", "src_ip", "protocol", "dst_port", "target_tags", "bytes")
    rules = read_table(spark, tables_dir, "firewall_rules")
    hits = flow_rule_matches(flows, rules).groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("flows_matched"),
        F.count_if("won").alias("flows_won"),
        F.sum(F.when(F.col("won"), F.col("bytes"))).alias("bytes_won"),
        F.min("start_time").alias("first_hit"),
        F.max("start_time").alias("last_hit"),
    )
    listed = rules.select("rule_name", "priority", F.lower("action").alias("action"), "disabled")
    return listed.join(hits, "rule_name", "left").select(
        "rule_name", "priority", "action", "disabled",
        F.coalesce("flows_matched", F.lit(0)).alias("flows_matched"),
        F.coalesce("flows_won", F.lit(0)).alias("flows_won"),
        F.coalesce("bytes_won", F.lit(0)).cast("bigint").alias("bytes_won"),
        "first_hit", "last_hit",
    )


def traffic_subtotals(spark: SparkSession, tables_dir: str, lg_config_k: int = HLL_LG_K) -> DataFrame:
    """Flows, packets, bytes and distinct sources by day, source range and protocol, with all subtotals.

    Flows are added up once at the finest level; subtotals come from its rows.  Distinct sources are
    mergeable sketches, so a source in several groups counts once in their subtotal.
    """
    ensure_utc(spark)
    flows = read_table(spark, tables_dir, "flow_logs").select("start_time", "src_ip", "protocol", "packets", "bytes")
    labelled = label_ip(flows, "src_ip", read_table(spark, tables_dir, "ip_ranges"))
    dims = ["day", "range_name", "protocol"]
    finest = labelled.groupBy(F.to_date("start_time").alias("day"), "range_name", F.lower(F.trim("protocol")).alias("protocol")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"),
        F.hll_sketch_agg(F.when(F.col("valid"), F.col("src_ip")), lg_config_k).alias("sketch"))
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, d) for d in dims])
    return finest.cube(*dims).agg(
        level.alias("level"), F.sum("flows").alias("flows"), F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias("sources"),
    ).select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *dims, "flows", "packets", "bytes", "sources")


def unmatched_source_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest list of address blocks with exactly the sources of flows that no firewall rule matches."""
    flows = read_table(spark, tables_dir, "flow_logs").select("src_ip", "protocol", "dst_port", "target_tags", "bytes")
    unmatched = classify(flows, read_table(spark, tables_dir, "firewall_rules")).where(F.col("verdict") == "unmatched")
    sources = unmatched.groupBy(ipv4_to_long(F.col("src_ip")).alias("ip")).agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
    blocks = covering_blocks(sources, "ip").groupBy("net", "prefix").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"))
    return blocks.select(F.concat_ws("/", long_to_ipv4(F.col("net")), "prefix").alias("cidr"), "addresses", "flows", "bytes")
