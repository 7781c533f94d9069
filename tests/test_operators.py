"""Generic operators on small tables built here: headers, unions, frontiers, totals."""

from __future__ import annotations

from bestknown.operators import cleaning, compare, periods, records
from bestknown.operators.ordering import dense_index
from tests.helpers import rows_of


def test_rename_headers_maps_sheet_texts(spark):
    df = spark.createDataFrame([(1, "Sorting", "1990")], "row_id long, `Family Name` string, Year string")
    out = cleaning.rename_headers(df, {"Family Name": "family_name", "Year": "year"})
    assert out.columns == ["row_id", "family_name", "year"]


def test_select_fields_strict_raises_on_missing_header(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, family_name string")
    fields = (("family", "family_name", "text"), ("year", "year", "number"))
    assert cleaning.select_fields(df, fields).columns == ["row_id", "family"]
    try:
        cleaning.select_fields(df, fields, strict=True)
    except ValueError:
        pass
    else:
        raise AssertionError("a missing header must raise in strict mode")


def test_union_categories_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "row_id long, space_class double")
    b = spark.createDataFrame([(2,)], "row_id long")
    assert rows_of(compare.union_categories(a, b)) == [(1, 2.0), (2, None)]


def test_generic_frontier_pools_variations_and_skips_missing_values(spark):
    df = spark.createDataFrame(
        [("q", "F", "a", 1, 2000, None), ("q", "F", "b", 2, 2001, 6.0), ("q", "F", "a", 3, 2001, 6.0),
         ("q", "F", "b", 4, 2003, 5.0), ("q", "F", "a", 5, 2002, 7.0)],
        "category string, family string, variation string, row_id long, year int, time_class double",
    )
    got = [(r.seq, r.row_id, r.time_class) for r in records.record_frontier(df).orderBy("seq").collect()]
    assert got == [(1, 2, 6.0), (2, 4, 5.0)]


def test_series_totals(spark):
    series = spark.createDataFrame([(1, "a", 2, 10.0), (2, "b", 5, 25.0)], "period int, label string, n long, pct double")
    r = periods.series_totals(series, pct="pct").collect()[0]
    assert (r.total, r.peak, r.peak_pct) == (7, 5, 25.0)


def test_record_intervals_use_the_previous_improvement(spark):
    df = spark.createDataFrame(
        [(1, "F", "v", 1990, None), (2, "F", "v", 1995, 5.0), (3, "F", "v", 2001, 6.0), (4, "F", "v", 2004, 4.0)],
        "row_id long, family string, variation string, year int, time_class double",
    )
    got = [(r.row_id, r.previous_year, r.gap_years) for r in records.record_intervals(df).orderBy("row_id").collect()]
    assert got == [(2, 1990, 5), (4, 1995, 9)]


def test_dense_index_matches_sorted_positions_across_partitions(spark):
    # Repeated values, a NULL, names sharing prefixes and mixed case, spread over many partitions.
    names = [f"book-{i % 997:04d}.xlsx" for i in range(5000)] + ["B.xlsx", "a.xlsx", "a.xlsx", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(13)
    # Keep the sorted values in several range partitions so that the offsets matter.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        indexed = dense_index(df, "name", "pos")
        n_parts = indexed.rdd.getNumPartitions()
        got = dict(indexed.collect())
    finally:
        spark.conf.set(key, before)
    assert n_parts > 1
    want = {n: i for i, n in enumerate(sorted({n for n in names if n is not None}))}
    assert got == want
