"""Warehouse loads, SQL models and the model DAG."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from lakekit.operators.models import Model, dependency_order, run_dag
from lakekit.plans.landing import CURATED_COLUMNS, curated_events
from lakekit.plans.warehouse import append_new_batches, model_dag_run, run_sql_model
from lakekit.session import shared_root
from lakekit.sources.warehouse import SchemaMismatch


def _name(prefix):
    return f"{prefix}_{time.time_ns()}"


def test_load_by_name_skips_loaded_batches_and_refuses_drift(spark, sf0001):
    events = curated_events(spark, sf0001).select(*CURATED_COLUMNS)
    table, root = _name("events"), shared_root(spark)
    first_batch = events.agg(F.min("batch_id")).first()[0]
    part = events.where(F.col("batch_id") == first_batch)
    loaded = append_new_batches(part.select(*reversed(CURATED_COLUMNS)), "wh_test", table, f"{root}/{table}")
    assert loaded.count() == part.count()
    loaded = append_new_batches(events, "wh_test", table, f"{root}/{table}")
    assert loaded.count() == events.count()
    assert append_new_batches(events, "wh_test", table, f"{root}/{table}").count() == events.count()
    with pytest.raises(SchemaMismatch):
        append_new_batches(events.drop("note"), "wh_test", table, f"{root}/{table}")
    with pytest.raises(SchemaMismatch):
        append_new_batches(events.withColumn("extra", F.lit(1)), "wh_test", table, f"{root}/{table}")
    assert spark.table(f"wh_test.{table}").count() == events.count()


def test_dependency_order_and_cycles():
    models = [Model("c", "", depends_on=["b"]), Model("a", ""), Model("b", "", depends_on=["a"])]
    assert [m.name for m in dependency_order(models)] == ["a", "b", "c"]
    with pytest.raises(ValueError):
        dependency_order([Model("x", "", depends_on=["y"]), Model("y", "", depends_on=["x"])])


def test_failed_tests_skip_downstream_models(spark):
    root = f"{shared_root(spark)}/{_name('dag')}"

    def always_fails(df):
        return spark.createDataFrame([("t", 1, 1, False)], "check_name string, total_rows long, failed_rows long, passed boolean")

    report = run_dag(spark, [
        Model("base_v", "SELECT 1 AS x", "view", tests=always_fails),
        Model("child_t", "SELECT x FROM base_v", "table", ["base_v"]),
    ], "dag_test", root).collect()
    assert [(r.model, r.status) for r in report] == [("base_v", "tests_failed"), ("child_t", "skipped")]


def test_model_dag_run_passes_its_tests(spark, sf0001):
    report = model_dag_run(spark, sf0001).collect()
    assert [r.model for r in report][0] == "stg_events"
    assert all(r.status == "ok" and r.tests_failed == 0 for r in report)


def test_run_sql_model_view_and_table(spark, sf0001):
    sql = "SELECT event_type, count(*) AS n FROM stg_events GROUP BY event_type"
    as_table = run_sql_model(spark, sf0001, sql, _name("types_t"), "table")
    as_view = run_sql_model(spark, sf0001, sql, _name("types_v"), "view")
    assert sorted(as_table.collect()) == sorted(as_view.collect())
    assert as_table.agg(F.sum("n")).first()[0] == curated_events(spark, sf0001).count()
