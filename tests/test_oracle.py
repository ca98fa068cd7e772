"""Every query with reference SQL equals DuckDB's answer on the shipped tables."""

import pytest

from shopstream.jobs import QUERIES
from tests.compare import SQL_DIR, diff, duckdb_rows, spark_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    got = spark_rows(QUERIES[name](spark, base))
    want = duckdb_rows(base, name)
    assert got == want, diff(got, want)
