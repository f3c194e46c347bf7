"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parent.parent / "lakekit"


def reference_sql(name: str) -> str | None:
    """The reference SQL file of query ``name`` in the library, if it has one."""
    found = sorted(LIBRARY.rglob(f"{name}.sql"))
    return found[0].read_text() if found else None


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """A value in a form both engines agree on (floats to 9 significant digits)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)) and value and isinstance(value[0], dict) and "key" in value[0]:
        return tuple(sorted((e["key"], norm(e["value"])) for e in value))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the Spark result and the SQL result (empty: same)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(tables_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    s = Counter(tuple(norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:limit]
        only_d = list((d - s).elements())[:limit]
        problems.append(f"rows differ: spark {sum(s.values())} rows, sql {sum(d.values())} rows")
        problems += [f"  spark only: {r}" for r in only_s] + [f"  sql only:   {r}" for r in only_d]
    return problems
