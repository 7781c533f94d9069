"""First rows and strict records: hand-worked cases and a brute-force comparison."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bestknown.operators import records
from bestknown.operators.cleaning import clean_algorithms
from tests.helpers import raw_algorithms, rows_of

# Sixteen sheet rows covering the edge cases of cleaning and record marking.
PRIMARY_ROWS = [
    dict(row_id=1, family_name="integer  factoring", variation=None, year="1994", time_class="6", looked_at="1"),
    dict(row_id=2, family_name=" Integer Factoring ", variation="", year="2000", time_class="5.5", looked_at="1"),
    dict(row_id=3, family_name="INTEGER FACTORING", variation=None, year="2000", time_class="5", looked_at=None),
    dict(row_id=4, family_name="Integer Factoring", variation="nan", year="2001", time_class="5", looked_at="1"),
    dict(row_id=5, family_name="Integer Factoring", variation=None, year="2005", time_class="1", looked_at="0.001"),
    dict(row_id=6, family_name="sorting", variation="Comparison", year="1990", time_class="unknown", looked_at="1"),
    dict(row_id=7, family_name="Sorting", variation="Comparison", year="1991.9", time_class="4", looked_at="1"),
    dict(row_id=8, family_name="Sorting", variation="Comparison", year="2010", time_class=None, looked_at="1"),
    dict(row_id=9, family_name="Sorting", variation="Integer", year="2011", time_class="3", looked_at="1"),
    dict(row_id=10, family_name="Sorting", variation="Integer", year="2011", time_class="4", looked_at="1"),
    dict(row_id=11, family_name="shortest-path (directed graphs)", variation="APSP", year="1979", time_class="6", looked_at="1"),
    dict(row_id=12, family_name="shortest-path (directed graphs)", variation="APSP", year="1975", time_class="7", looked_at="1"),
    dict(row_id=13, family_name="shortest-path (directed graphs)", variation="APSP", year="2028", time_class="5.5", looked_at="1"),
    dict(row_id=14, family_name="shortest-path (directed graphs)", variation="APSP", year="2031", time_class="5", looked_at="1"),
    dict(row_id=15, family_name="  ", variation="X", year="2000", time_class="1", looked_at="1"),
    dict(row_id=16, family_name="Sorting", variation="Integer", year="1990s", time_class="1", looked_at="1"),
]

# Expected (is_first, is_improvement) per surviving row id.
PRIMARY_FLAGS = {
    1: (True, True), 2: (False, True), 3: (False, True), 4: (False, False),
    6: (True, True), 7: (False, True), 8: (False, False), 9: (True, True),
    10: (False, False), 11: (False, True), 12: (True, True), 13: (False, True), 14: (False, True),
}


def test_primary_cleaning_and_flags(spark):
    clean = clean_algorithms(raw_algorithms(spark, PRIMARY_ROWS))
    marked = records.mark_improvements(clean)
    got = {r.row_id: (r.is_first, r.is_improvement) for r in marked.collect()}
    assert got == PRIMARY_FLAGS
    fams = {r.family for r in clean.select("family").distinct().collect()}
    assert fams == {"Integer Factoring", "Sorting", "Shortest-Path (Directed Graphs)"}
    years = {r.row_id: r.year for r in clean.collect()}
    assert years[7] == 1991


def _brute_force(rows):
    """The rule as a plain row loop: rows are (row_id, key, year, value or None)."""
    out = {}
    best, seen = {}, set()
    for row_id, key, year, value in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        first = key not in seen
        seen.add(key)
        if first:
            improved = True
            if value is not None:
                best[key] = value
        elif value is None:
            improved = False
        elif key not in best or value < best[key]:
            improved = True
            best[key] = value
        else:
            improved = False
        out[row_id] = (first, improved)
    return out


_row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(1990, 1994),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 2.5, 3.0, 4.0])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_row, min_size=1, max_size=30))
def test_marks_match_row_loop(spark, rows):
    keyed = [(i + 1, k, y, v) for i, (k, y, v) in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, k, "v", y, v) for i, k, y, v in keyed],
        "row_id long, family string, variation string, year int, time_class double",
    ).repartition(3)
    got = {r.row_id: (r.is_first, r.is_improvement) for r in records.mark_improvements(df).collect()}
    assert got == _brute_force(keyed)


def test_laws_on_a_real_table(spark, medium_dir):
    from bestknown.plans.catalog_jobs import mark_improvements

    marked = mark_improvements(spark, medium_dir).cache()
    per_key = marked.groupBy("family", "variation").agg(F.sum(F.col("is_first").cast("int")).alias("n"))
    assert per_key.where("n != 1").count() == 0
    events = marked.where("is_improvement and not is_first and time_class is not null")
    by_key = {}
    for r in events.orderBy("year", "row_id").collect():
        by_key.setdefault((r.family, r.variation), []).append(r.time_class)
    assert all(all(a > b for a, b in zip(v, v[1:])) for v in by_key.values())
    minima = {
        (r.family, r.variation): r.m
        for r in marked.groupBy("family", "variation").agg(F.min("time_class").alias("m")).collect()
    }
    for key, values in by_key.items():
        assert values[-1] == minima[key]
    marked.unpersist()


def test_repartitioning_changes_nothing(spark, medium_dir):
    from bestknown.plans.catalog_jobs import clean_algorithms as clean_job

    clean = clean_job(spark, medium_dir)
    a = rows_of(records.improvement_events(clean))
    b = rows_of(records.improvement_events(clean.repartition(17, "row_id")))
    assert a == b




def test_step_vertices_of_three_events(spark):
    frontier = spark.createDataFrame(
        [("quantum", "Integer Factoring", 1, 1994, 6.0), ("quantum", "Integer Factoring", 2, 2000, 5.5),
         ("quantum", "Integer Factoring", 3, 2000, 5.0)],
        "category string, family string, seq int, year int, time_class double",
    )
    got = [(r.vertex, r.x, r.y, r.is_event) for r in records.step_vertices(frontier).orderBy("vertex").collect()]
    assert got == [
        (1, 1993, 6.0, False), (2, 1994, 6.0, True), (3, 2000, 6.0, False), (4, 2000, 5.5, True),
        (5, 2000, 5.5, False), (6, 2000, 5.0, True), (7, 2026, 5.0, False),
    ]


def test_step_vertices_extend_even_before_last_year(spark):
    frontier = spark.createDataFrame(
        [("serial", "Sorting", 1, 2030, 3.0)], "category string, family string, seq int, year int, time_class double"
    )
    got = [(r.vertex, r.x, r.y) for r in records.step_vertices(frontier, extend_to=2026).orderBy("vertex").collect()]
    assert got == [(1, 2029, 3.0), (2, 2030, 3.0), (3, 2026, 3.0)]


def test_current_best_and_progression_summary(spark):
    df = spark.createDataFrame(
        [(1, "F", "v", 2000, None), (2, "F", "v", 2001, 5.0), (3, "F", "v", 2001, 4.0),
         (4, "F", "v", 2002, 4.0), (5, "G", "w", 1999, None)],
        "row_id long, family string, variation string, year int, time_class double",
    )
    best = rows_of(records.current_best(df))
    assert best == [("F", "v", 4.0, 2001, 3, 4)]
    summary = rows_of(records.progression_summary(df))
    assert summary == [("F", "v", 4, 2000, 2, 2001), ("G", "w", 1, 1999, 0, None)]


def test_improvement_magnitude_per_decade_equals_a_row_loop(spark, data_root):
    import os

    from bestknown.plans import catalog_jobs

    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        best, drops = {}, {p: [] for p in range(1, 6)}
        rows = catalog_jobs.clean_algorithms(spark, folder).collect()
        for r in sorted(rows, key=lambda r: (r.year, r.row_id)):
            key, value = (r.family, r.variation), r.time_class
            if value is None or value >= best.get(key, float("inf")):
                continue
            if key in best and r.year <= 2030:
                drops[next(p for p, top in enumerate((1990, 2000, 2010, 2020, 2030), 1) if r.year <= top)].append(best[key] - value)
            best[key] = value
        got = {r.period: (r.n, r.total_drop, r.mean_drop) for r in catalog_jobs.improvement_magnitude_per_decade(spark, folder).collect()}
        assert got == {p: (len(d), sum(d), sum(d) / len(d) if d else None) for p, d in drops.items()}


def test_flags_through_the_filter_of_event_ids(spark):
    """Too many events to copy: the flags stay the same, and rows that are no event are not shuffled."""
    rows = spark.range(-20_000, 20_000).selectExpr(
        "id AS row_id", "string(pmod(id * 7919, 5003)) AS family", "'v' AS variation",
        "int(1980 + pmod(id, 40)) AS year", "IF(id % 9 = 0, NULL, double(pmod(xxhash64(id), 8))) AS time_class",
    )
    copied = records.mark_improvements(rows, unique_rows=True)
    filtered = records.mark_improvements(rows, unique_rows=True, copied_events=0)
    assert filtered.columns == copied.columns
    assert filtered.count() == 40_000
    assert filtered.exceptAll(copied).isEmpty()
    assert filtered.exceptAll(records.mark_improvements(rows)).isEmpty()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = records.mark_improvements(rows, unique_rows=True, copied_events=0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(row_id") == 2  # likely rows and events; all others pass by
