"""CSV and JSON Lines exports read back exactly, awkward text included."""

from __future__ import annotations

import os

import pytest

from bestknown.operators.cleaning import clean_algorithms
from bestknown.sources import exports
from tests.helpers import raw_algorithms, rows_of

# Made-up cells chosen to break naive CSV handling.
AWKWARD = [
    dict(row_id=1, family_name="Sorting", year="1990", description='a, "quoted" word', remarks="back\\slash"),
    dict(row_id=2, family_name="Sorting", year="1991", description="two\nlines\r\nand more", remarks=None),
    dict(row_id=3, family_name="Zählen", year="1992", description="x" * 20000, authors="Ñandú, Ø."),
    dict(row_id=4, family_name="Sorting", year="1993", time_class="5.5", space_class="1e0", title='"'),
]


def test_csv_round_trip(spark, scratch):
    clean = clean_algorithms(raw_algorithms(spark, AWKWARD))
    exports.write_csv(clean, f"{scratch}/csv")
    back = exports.read_csv(spark, f"{scratch}/csv", clean.schema)
    assert rows_of(back) == rows_of(clean)


def test_json_round_trip_keeps_nulls(spark, scratch):
    clean = clean_algorithms(raw_algorithms(spark, AWKWARD))
    exports.write_json_lines(clean, f"{scratch}/json")
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/json/*.json"))
    assert '"remarks":null' in text and "NaN" not in text
    back = exports.read_json_lines(spark, f"{scratch}/json", clean.schema)
    assert rows_of(back) == rows_of(clean)


def test_long_exports_are_cut_into_files_that_tasks_read_side_by_side(spark, scratch):
    table = spark.range(0, 120_001, numPartitions=1)
    for kind, write, read in (("csv", exports.write_csv, exports.read_csv), ("json", exports.write_json_lines, exports.read_json_lines)):
        write(table, f"{scratch}/{kind}", compression="gzip")
        back = read(spark, f"{scratch}/{kind}", table.schema)
        per_file = [r["count"] for r in back.groupBy("_metadata.file_name").count().collect()]
        assert sorted(per_file) == [20_001, 50_000, 50_000]
        assert back.distinct().count() == 120_001


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_jobs_on_tables(spark, data_root, folder):
    from bestknown.plans import catalog_jobs, run_jobs

    tables = os.path.join(data_root, folder)
    want = rows_of(catalog_jobs.clean_algorithms(spark, tables))
    assert rows_of(run_jobs.csv_export(spark, tables)) == want
    assert rows_of(run_jobs.json_export(spark, tables)) == want
