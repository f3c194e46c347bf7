"""SQL models over warehouse tables, materialized as views or tables.

A model is a name plus a SELECT.  ``run_model`` plans it with Spark SQL (so Catalyst prunes
columns, pushes filters into the Parquet scans and folds constants) and materializes it:
``view`` registers a temporary view, ``table`` writes an external Parquet table at a path under
the shared root and registers it in the catalog.  Callers order their own models;
:func:`run_dag` orders them by declared dependencies and runs tests after each one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakekit.sources.warehouse import ensure_database, qualified


def run_model(
    spark: SparkSession, name: str, sql: str, materialize: str = "view",
    database: str = "analytics", path: str | None = None,
) -> DataFrame:
    """Plan ``sql`` and materialize it as a temporary view or an external table."""
    result = spark.sql(sql)
    if materialize == "view":
        result.createOrReplaceTempView(name)
        return spark.table(name)
    if materialize != "table":
        raise ValueError(f"materialize must be 'view' or 'table', not {materialize!r}")
    if path is None:
        raise ValueError("a table model needs a storage path")
    ensure_database(spark, database)
    result.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(
        qualified(database, name))
    return spark.table(qualified(database, name))


@dataclass
class Model:
    name: str
    sql: str
    materialize: str = "table"
    depends_on: Sequence[str] = ()
    tests: Callable[[DataFrame], DataFrame] | None = None
    unique_key: Sequence[str] = field(default_factory=tuple)


def dependency_order(models: Sequence[Model]) -> list[Model]:
    """Models sorted so each comes after its dependencies (ties keep declaration order)."""
    by_name = {m.name: m for m in models}
    done: list[Model] = []
    seen: set[str] = set()
    visiting: set[str] = set()

    def visit(m: Model) -> None:
        if m.name in seen:
            return
        if m.name in visiting:
            raise ValueError(f"dependency cycle at {m.name}")
        visiting.add(m.name)
        for dep in m.depends_on:
            if dep in by_name:
                visit(by_name[dep])
        visiting.discard(m.name)
        seen.add(m.name)
        done.append(m)

    for m in models:
        visit(m)
    return done


def run_dag(
    spark: SparkSession, models: Sequence[Model], database: str, root: str, fail_fast: bool = True,
) -> DataFrame:
    """Run ``models`` in dependency order, testing each after it materializes.

    Returns one row per model: position, dependencies, materialization, row count, tests run,
    tests failed and status (``ok``, ``tests_failed`` or ``skipped`` after an upstream failure).
    """
    report = []
    failed_upstream: set[str] = set()
    for position, model in enumerate(dependency_order(models), start=1):
        deps = list(model.depends_on)
        if any(d in failed_upstream for d in deps):
            failed_upstream.add(model.name)
            report.append((model.name, position, deps, model.materialize, None, 0, 0, "skipped"))
            continue
        out = run_model(spark, model.name, model.sql.format(db=database), model.materialize,
                        database, f"{root}/{model.name}")
        rows = out.count()
        tests_run = tests_failed = 0
        if model.tests is not None:
            results = model.tests(out).collect()
            tests_run = len(results)
            tests_failed = sum(1 for r in results if not r.passed)
        status = "ok" if tests_failed == 0 else "tests_failed"
        if tests_failed and fail_fast:
            failed_upstream.add(model.name)
        report.append((model.name, position, deps, model.materialize, rows, tests_run, tests_failed, status))
    return spark.createDataFrame(
        report,
        "model string, position int, depends_on array<string>, materialized string, rows bigint, "
        "tests int, tests_failed int, status string",
    ).orderBy("position")
