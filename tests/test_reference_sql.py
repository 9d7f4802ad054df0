"""Each job with reference SQL gives the same rows as that SQL run in DuckDB."""

import os

import duckdb
import pytest

from cargolens import jobs
from cargolens.oracle import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    d = data_dir(scale)
    for f in os.listdir(d):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{d}/{f}')")
    return con


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, _duck(request.param)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, scale, name):
    label, con = scale
    sql = oracle_queries()[name]
    want = con.execute(sql).fetchall()
    df = getattr(jobs, name)(spark, data_dir(label))
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, f"{name}@{label}")
