"""Every query with reference SQL in the library matches DuckDB over the same tables.

Runs on the smallest scale and on the copy of the tables with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest
from oracle import LIBRARY, differences

import lakekit


def _query_functions() -> dict[str, tuple]:
    found = {}
    for sql in sorted(LIBRARY.rglob("*.sql")):
        package = ".".join(("lakekit", *sql.parent.relative_to(LIBRARY).parts))
        pkg = importlib.import_module(package)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{package}.{info.name}")
            fn = getattr(module, sql.stem, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[sql.stem] = (fn, sql.read_text())
                break
    return found


QUERIES = _query_functions()


def test_every_sql_file_has_a_query():
    stems = {p.stem for p in Path(lakekit.__file__).parent.rglob("*.sql")}
    assert stems == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, scale, name):
    tables = data_root / scale
    if not tables.exists():
        pytest.skip(f"no {scale} tables")
    fn, sql = QUERIES[name]
    problems = differences(fn(spark, str(tables)), str(tables), sql)
    assert not problems, "\n".join(problems)
