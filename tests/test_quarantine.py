"""Cells at fault: one case of each kind, and the law that ties them to cleaning."""

from __future__ import annotations

import os

import pytest

from bestknown import presets
from bestknown.operators.quarantine import with_faults
from bestknown.plans import catalog_jobs, run_jobs
from bestknown.sources.sheets import read_algorithms, read_problems
from tests.helpers import raw_algorithms, rows_of


def test_each_kind_of_fault(spark):
    good = dict(family_name="f", year="1990")
    rows = [
        good,
        {**good, "family_name": " nan "},
        {**good, "year": None},
        {**good, "year": "1e20"},
        {**good, "year": "soon", "time_class": " n^2 ", "space_class": "nan"},
        {**good, "looked_at": " 0.001"},
        {**good, "looked_at": "no", "heuristic": "  "},
    ]
    raw = raw_algorithms(spark, [{"row_id": i, **row} for i, row in enumerate(rows)])
    assert rows_of(with_faults(raw, presets.ALGORITHM_FIELDS).selectExpr("row_id", "inline(faults)")) == [
        (1, "family_name", " nan ", True),
        (2, "year", None, True),
        (3, "year", "1e20", True),
        (4, "time_class", " n^2 ", False),
        (4, "year", "soon", True),
        (5, "looked_at", " 0.001", True),
        (6, "looked_at", "no", False),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_set_aside_rows_are_those_that_cleaning_drops(spark, data_root, scratch, folder):
    folder = os.path.join(data_root, folder)
    report = run_jobs.quarantine_report(spark, folder, f"{scratch}/set_aside")
    for name, raw, clean in (
        ("algorithms", read_algorithms(spark, folder), catalog_jobs.clean_algorithms(spark, folder)),
        ("problems", read_problems(spark, folder), catalog_jobs.clean_problems(spark, folder)),
    ):
        missing = raw.join(clean.select("row_id"), "row_id", "left_anti").select(raw.columns)
        aside = spark.read.parquet(f"{scratch}/set_aside/{name}")
        assert rows_of(aside) == rows_of(missing)
        assert rows_of(report.where(f"drops_row AND table_name = '{name}'").select("row_id").distinct()) == rows_of(missing.select("row_id").distinct())
