"""Publishing cleaned tables: first build, reuse without rebuild, whole rebuild."""

from __future__ import annotations

import glob
import gzip
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bestknown.operators import cleaning
from bestknown.plans import run_jobs
from bestknown.sources import exports, publish
from tests.helpers import raw_algorithms, raw_problems, rows_of
from tests.test_records import PRIMARY_ROWS


def size_of(folder: str) -> int:
    return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/part-*", recursive=True))


def test_publish_reuse_and_rebuild(spark, scratch):
    alg = raw_algorithms(spark, PRIMARY_ROWS)
    prob = raw_problems(spark, [
        dict(row_id=1, family_name="integer factoring"), dict(row_id=2, family_name="Sorting", variation="Comparison"),
        dict(row_id=3, family_name="Sorting", variation="Comparison"), dict(row_id=4, family_name=None, variation="X"),
    ])
    first = {r.table_name: (r.n_rows, r.n_problems, r.n_families)
             for r in publish.publish_clean_tables(alg, prob, scratch).collect()}
    assert first == {"algorithms": (13, 4, 3), "problems": (3, 2, 2)}

    fewer = raw_algorithms(spark, PRIMARY_ROWS[:4])
    reused = {r.table_name: r.n_rows for r in publish.publish_clean_tables(fewer, prob, scratch).collect()}
    assert reused == {"algorithms": 13, "problems": 3}
    assert publish.read_published(spark, scratch, "v1", "algorithms").count() == 13

    rebuilt = {r.table_name: r.n_rows for r in publish.publish_clean_tables(fewer, prob, scratch, rebuild=True).collect()}
    assert rebuilt == {"algorithms": 4, "problems": 3}
    published = publish.read_published(spark, scratch, "v1", "algorithms")
    assert sorted(r.row_id for r in published.collect()) == [1, 2, 3, 4]


def test_failed_rebuild_leaves_the_previous_build_in_use(spark, scratch):
    import pytest

    alg = raw_algorithms(spark, PRIMARY_ROWS)
    prob = raw_problems(spark, [dict(row_id=1, family_name="Sorting", variation="Comparison")])
    publish.publish_clean_tables(alg, prob, scratch)
    # A made-up failure: the row id fails to compute while the rebuild writes.
    failing = alg.withColumn(
        "row_id", F.when(F.col("row_id") > 0, F.raise_error(F.lit("lost"))).otherwise(F.col("row_id"))
    )
    with pytest.raises(Exception):
        publish.publish_clean_tables(failing, prob, scratch, rebuild=True)
    assert publish.read_published(spark, scratch, "v1", "algorithms").count() == 13
    again = {r.table_name: r.n_rows for r in publish.publish_clean_tables(alg, prob, scratch).collect()}
    assert again == {"algorithms": 13, "problems": 1}


def test_an_incomplete_summary_is_no_publication(spark, scratch):
    alg = raw_algorithms(spark, PRIMARY_ROWS)
    prob = raw_problems(spark, [dict(row_id=1, family_name="Sorting", variation="Comparison")])
    partial = spark.createDataFrame([("algorithms", 1, 1, 1, "0", 2)], publish.SUMMARY_SCHEMA)
    partial.write.json(f"{scratch}/v1/summaries/0")
    partial.limit(0).write.json(f"{scratch}/v1/summaries/1")
    assert publish.read_summary(spark, scratch, "v1") is None
    assert publish.publish_clean_tables(alg, prob, scratch).count() == 2


def test_the_newest_complete_build_is_found_in_one_pass_over_the_summaries(spark, scratch):
    # Made-up summaries: build 3 lacks a table and build 4 names one of two tables twice.
    found = [("algorithms", "1"), ("problems", "1"), ("algorithms", "2"), ("problems", "2"), ("algorithms", "3"), ("problems", "4"), ("problems", "4")]
    spark.createDataFrame([(t, 1, 1, 1, b, 2) for t, b in found], publish.SUMMARY_SCHEMA).write.json(f"{scratch}/v1/summaries/all")
    spark.sparkContext.setJobGroup(scratch, "find the build")
    assert publish.current_build_dir(spark, scratch, "v1") == publish.build_dir(scratch, "v1", "2")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One for each of two aggregations, and one for the result.
    assert len(jobs) == 3
    assert publish.read_summary(spark, scratch, "v1").count() == 2


def test_published_exports_are_compressed_and_read_back_whole(spark, scratch):
    # Made-up prose, long enough to show in the size of the files.
    rows = [dict(row_id=i, family_name="Sorting", year="1990", description=f'entry {i}, "quoted"\n' * 200) for i in range(50)]
    table = publish.clean_algorithms(raw_algorithms(spark, rows))
    publish.publish_tables({"algorithms": table}, scratch)
    target = publish.current_build_dir(spark, scratch, "v1")
    for kind, read in (("csv", exports.read_csv), ("json", exports.read_json_lines)):
        files = glob.glob(f"{target}/algorithms_{kind}/part-*")
        packed = sum(len(open(f, "rb").read()) for f in files)
        text = sum(len(gzip.open(f).read()) for f in files)
        assert packed * 4 < text
        assert rows_of(read(spark, f"{target}/algorithms_{kind}", table.schema)) == rows_of(table)


def test_published_tables_are_stored_compactly(spark, scratch):
    publish.publish_tables({"algorithms": publish.clean_algorithms(raw_algorithms(spark, PRIMARY_ROWS))}, scratch)
    files = glob.glob(f"{publish.current_build_dir(spark, scratch, 'v1')}/algorithms/part-*")
    groups = [m.row_group(i) for m in map(pq.read_metadata, files) for i in range(m.num_row_groups)]
    assert groups and {g.column(i).compression for g in groups for i in range(g.num_columns)} == {"ZSTD"}


def test_a_publication_takes_less_room_than_plain_csv(spark, small_dir, scratch):
    summary = {r.table_name: r.n_rows for r in run_jobs.publish_clean_tables(spark, small_dir, root=scratch).collect()}
    target = publish.current_build_dir(spark, scratch, "v1")
    for name, n_rows in summary.items():
        table = publish.read_published(spark, scratch, "v1", name)
        assert table.count() == n_rows
        assert exports.read_csv(spark, f"{target}/{name}_csv", table.schema).exceptAll(table).isEmpty()
        assert exports.read_json_lines(spark, f"{target}/{name}_json", table.schema).count() == n_rows
        exports.write_csv(table, f"{scratch}/plain/{name}")
    assert size_of(target) < size_of(f"{scratch}/plain")


def test_two_versions_are_published_whole_and_each_row_is_cleaned_once(spark, scratch, monkeypatch):
    times = {1: "2020-01-01", 2: "2023-12-31 23:59:59", 3: "2024-01-01", 4: "2025-01-01", 5: None, 6: "2020-01-01"}
    # Made-up entries; row 4 comes twice, row 5 lacks its load time and row 6 its family.
    rows = [dict(row_id=i, family_name=None if i == 6 else " sorting", year="1990", time_class=str(9 - i)) for i in (1, 2, 3, 4, 4, 5, 6)]
    loaded = F.create_map(*(F.lit(x) for pair in times.items() for x in pair))[F.col("row_id")].cast("timestamp")
    raw_algorithms(spark, rows).withColumn("loaded_at", loaded).write.parquet(f"{scratch}/tables/quantum_algorithms.parquet")
    clean, taken = cleaning.clean_algorithms, []
    monkeypatch.setattr(cleaning, "clean_algorithms", lambda raw: taken.append(raw) or clean(raw))

    changes = run_jobs.catalogue_changes(spark, f"{scratch}/tables", root=scratch)
    assert [tuple(r) for r in changes.collect()] == [("Sorting", "Sorting", "improved", 4, 7.0, 4.0)]
    assert sorted(r.row_id for raw in taken for r in raw.collect()) == [1, 2, 3, 4, 4, 5, 6]
    whole = clean(spark.read.parquet(f"{scratch}/tables/quantum_algorithms.parquet"))
    for version, kept in (("before", whole.where("row_id < 3")), ("current", whole)):
        assert rows_of(publish.read_published(spark, scratch, version, "algorithms")) == rows_of(kept)
