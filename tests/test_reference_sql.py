"""Queries compared with their reference SQL, run by DuckDB straight over the message tables."""

import os
import pathlib

import pytest

from compare import assert_same_rows, duck_rows
from plantstar.operators.keys import build_calendar
from plantstar.plans import jobs

SQL_DIR = pathlib.Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = build_calendar(spark) if name == "build_calendar" else getattr(jobs, name)(spark, folder)
    expected = duck_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows([tuple(r) for r in df.collect()], expected)
