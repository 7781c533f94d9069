"""The whole comparison job and the sketch quartiles, on real and odd tables.

Each report that the comparison job writes, read back, must equal the SQL
statement of that report. Sketch quartiles have no exact answer, so each is
checked against the sorted values of its group: it must be one of them, at
a rank near the exact quartile's position.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from bestknown.plans import comparison_jobs, run_jobs
from bestknown.plans.sql_statements import STATEMENTS
from bestknown.sources.sheets import SCHEMAS
from tests.helpers import frame_rows, rows_of

REPORT_STATEMENTS = {
    "best_by_family": "best_by_family_report",
    "distribution": "distribution_report",
    "best_histogram": "best_histogram_report",
    "best_pairs": "best_pairs_report",
    "cumulative": "cumulative_report",
    "tradeoff": "tradeoff_report",
    "timeline": "timeline_report",
}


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


def test_comparison_run_writes_each_report_as_its_statement(spark, tables):
    folder, con = tables
    index = {r.report: (r.path, r.n_rows) for r in run_jobs.comparison_run(spark, folder).collect()}
    assert set(index) == set(REPORT_STATEMENTS)
    for report, statement in REPORT_STATEMENTS.items():
        path, n_rows = index[report]
        want = con.execute(STATEMENTS[statement]).df()
        got = spark.read.parquet(path)
        assert got.columns == list(want.columns), report
        assert rows_of(got) == frame_rows(want), report
        assert n_rows == len(want), report


def test_sketch_quartiles_are_group_values_near_the_exact_rank(spark, tables):
    folder, con = tables
    values = con.execute(
        f"SELECT category, family, list(time_class ORDER BY time_class) AS v "
        f"FROM ({STATEMENTS['clean_categories']}) WHERE time_class IS NOT NULL GROUP BY category, family"
    ).df()
    exact = {(r.category, r.family): np.asarray(r.v, dtype=float) for r in values.itertuples()}
    got = comparison_jobs.approx_box_stats(spark, folder)
    assert got.columns == ["category", "family", "n", "q1", "median", "q3"]
    rows = got.collect()
    assert {(r.category, r.family) for r in rows} == set(exact)
    for r in rows:
        v = exact[(r.category, r.family)]
        n = len(v)
        assert r.n == n
        for p, q in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) > 0, (r.category, r.family, q)
            assert np.min(np.abs(ranks - p * (n - 1))) <= max(1, 0.01 * n), (r.category, r.family, p)
