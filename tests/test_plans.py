"""Plan shape: filters reach the scan, lookups are broadcast, no Python UDF runs."""

from __future__ import annotations

from lakekit.operators.telemetry import retain
from lakekit.plans import landing, network, telemetry


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_core_jobs(spark, sf0001):
    for df in (landing.parse_landing_lines(spark, sf0001), network.classify_flows(spark, sf0001),
               telemetry.sustained_breaches(spark, sf0001), landing.curated_events(spark, sf0001)):
        plan = physical(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_retention_prunes_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "m")
    spark.range(10).select(F.timestamp_seconds(F.lit(1793500000) + F.col("id") * 86400).alias("ts")).withColumn(
        "day", F.to_date("ts")).write.partitionBy("day").parquet(path)
    plan = physical(retain(spark.read.parquet(path), "ts", "2026-11-05T00:00:00Z", 2, date_col="day"))
    assert "PartitionFilters: [isnotnull(day" in plan and "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_range_labels_are_broadcast_hash_joins(spark, sf0001):
    plan = physical(network.label_source_ip(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_curated_events_parse_once(spark, sf0001):
    plan = physical(landing.curated_events(spark, sf0001))
    assert plan.count("parseJson") == 1


def test_daily_top_pods_limit_before_the_shuffle_by_day(spark, sf0001):
    plan = physical(telemetry.top_memory_pods_daily(spark, sf0001))
    by_day = plan.index("Exchange hashpartitioning(day")
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert partial and plan.index(partial[0]) > by_day


def test_rules_are_joined_by_network(spark):
    from lakekit.operators.audit import classify_flows

    rules = spark.createDataFrame(
        [("any-web", 1000, "allow", ["0.0.0.0/0"], ["tcp"], ["80"], [], False),
         ("internal", 1000, "allow", ["10.1.2.0/24"], ["tcp"], [], [], False)],
        "rule_name string, priority int, action string, source_ranges array<string>, protocols array<string>, "
        "ports array<string>, target_tags array<string>, disabled boolean")
    flows = spark.createDataFrame([(1, "10.1.2.3", "tcp", 80, None)],
                                  "flow_id long, src_ip string, protocol string, dst_port int, target_tags array<string>")
    plan = physical(classify_flows(flows, rules))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning(flow_id" not in plan


def test_node_failures_count_distinct_pods_without_expanding_rows(spark, sf0001):
    plan = physical(telemetry.node_daily_failures(spark, sf0001))
    assert "Expand" not in plan and plan.count("Exchange hashpartitioning") == 2
