"""Every job against the SQL statement of what it returns, on two table folders.

The statements run in DuckDB over the raw tables registered as views; the
jobs run on Spark. sf0.01 is a regular scale; 'odd' holds NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from bestknown.plans import catalog_jobs, comparison_jobs, feed_jobs
from bestknown.plans.sql_statements import STATEMENTS
from bestknown.sources.sheets import SCHEMAS
from tests.helpers import frame_rows, rows_of

JOBS = {n: getattr(catalog_jobs, n, None) or getattr(comparison_jobs, n, None) or getattr(feed_jobs, n, None) for n in STATEMENTS}
CASES = sorted(n for n, fn in JOBS.items() if fn is not None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no table folder {request.param}")
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    got = JOBS[name](spark, folder)
    want = con.execute(STATEMENTS[name]).df()
    assert got.columns == list(want.columns)
    assert rows_of(got) == frame_rows(want)
