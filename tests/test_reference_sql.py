"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

import os
from pathlib import Path

import pytest

from kinodex.plans import catalog, search, targets
from tests.helpers import diff, duck_connection, duck_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "kinodex" / "plans" / "sql"
MODULES = (catalog, targets, search)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    expected = duck_rows(duck_connection(source), (SQL_DIR / f"{name}.sql").read_text())
    got = spark_rows(job(name)(spark, source))
    assert got == expected, diff(got, expected)
