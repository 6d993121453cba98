"""Every job with reference SQL agrees with DuckDB on the same tables.

The odd tables hold NULLs, repeated rows and repeated keys; sf0.001 is the
smallest regular scale.
"""

import duckdb
import pytest

from compare import compare, duckdb_rows, spark_rows
from tessera import jobs
from tessera.reference import reference_sql

TABLES = ["market_index", "listings", "prices", "price_revisions", "filings", "meter_series"]
SQL = reference_sql()


def _con(root):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return _con(f"{data_dir}/odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, odd_con, name):
    root = f"{data_dir}/odd"
    got, cols = spark_rows(getattr(jobs, name)(spark, root))
    want = duckdb_rows(odd_con, SQL[name], cols)
    assert compare(got, want) == []
