"""Comparison reports over a hand-worked three-category fixture."""

from __future__ import annotations

import pytest

from bestknown.operators.cleaning import clean_categories
from bestknown.plans import comparison
from tests.helpers import raw_algorithms, raw_parallel, raw_serial
from tests.test_records import PRIMARY_ROWS

# Classical rows: (row_id, family, year, time_class, parallel, quantum).
SERIAL_ROWS = [
    (21, "Integer Factoring", "1981", "8", "0", "0"),
    (22, "Integer Factoring", "1993", "7.5", "0", None),
    (23, "Integer Factoring", "1994", "2", "0", "1"),
    (24, "Sorting", "1945", "4", "0", "0"),
    (25, "Sorting", "1950", "1", None, "0"),
    (26, "Sorting", "1960", "1", "1", "0"),
    (27, "Matching", "1965", "7", "0", "0"),
]
PARALLEL_ROWS = [
    (31, "Sorting", "1983", "2"),
    (32, "Integer Relation", "1999", "6"),
    (33, "Big Integer Product", "1990", "3"),
    (34, "Matching", "1987", "2"),
]


@pytest.fixture(scope="module")
def cats(spark):
    # The quantum side is the primary fixture without its sentinel, blank-family and
    # bad-year rows, so both cleaning profiles agree on it.
    quantum = raw_algorithms(spark, [r for r in PRIMARY_ROWS if r["row_id"] not in (5, 15, 16)])
    serial = raw_serial(spark, [
        dict(row_id=i, family_name=f, year=y, time_class=t, parallel=p, quantum=q)
        for i, f, y, t, p, q in SERIAL_ROWS
    ])
    parallel = raw_parallel(spark, [
        dict(row_id=i, family_name=f, year=y, time_class=t) for i, f, y, t in PARALLEL_ROWS
    ])
    return clean_categories(quantum, serial, parallel).cache()


def test_serial_filter(cats):
    kept = {r.row_id for r in cats.where("category = 'serial'").collect()}
    assert kept == {21, 22, 24, 27}


def test_comparison_profile_keeps_inner_space(cats):
    fams = {r.family for r in cats.where("category = 'quantum'").collect()}
    assert "Integer  Factoring" in fams


def test_gaps(cats):
    gaps = {r.family: (r.quantum, r.classical_best, r.gap) for r in comparison.gaps(cats).collect()}
    assert gaps["Sorting"] == (3.0, 2.0, -1.0)
    assert "Matching" not in gaps
    notable = [r.family for r in comparison.notable_advantage(cats).collect()]
    assert all(gaps[f][2] >= 1.5 for f in notable)


def test_cumulative_report(cats):
    rows = {(r.category, r.year): (r.n, r.cumulative) for r in comparison.cumulative_report(cats).collect()}
    assert len(rows) == 3 * 87
    assert rows[("serial", 2026)][1] == 1
    assert rows[("parallel", 2026)][1] == 0


def test_tradeoff_needs_three_rows_with_both_classes(spark):
    rows = [
        dict(row_id=i, family_name="F", year="2000", time_class=str(t), space_class=s)
        for i, t, s in [(1, 5, "3"), (2, 4, "2"), (3, 4, None), (4, 3, "1")]
    ] + [dict(row_id=9, family_name="G", year="2000", time_class="1", space_class="1")]
    cats = clean_categories(raw_algorithms(spark, rows), raw_serial(spark, []), raw_parallel(spark, []))
    got = sorted((r.row_id, r.n) for r in comparison.tradeoff_report(cats).collect())
    assert got == [(1, 3), (2, 3), (4, 3)]


def test_resolve_family_falls_back_to_first_word(spark, cats):
    got = {
        (r.requested, r.category): r.family
        for r in comparison.resolve_family(cats, ["Integer Factoring"]).collect()
    }
    assert got[("Integer Factoring", "parallel")] == "Integer Relation"
    assert got[("Integer Factoring", "serial")] == "Integer Factoring"


def test_select_families_prefers_priority_names(spark):
    rows = [
        dict(row_id=1, family_name="Sorting", year="2000", time_class="5"),
        dict(row_id=2, family_name="Zeta", year="2000", time_class="5"),
        dict(row_id=3, family_name="Zeta", year="2001", time_class="4"),
        dict(row_id=4, family_name="Zeta", year="2002", time_class="3"),
        dict(row_id=5, family_name="Alpha", year="2000", time_class="5"),
        dict(row_id=6, family_name="Alpha", year="2001", time_class="4"),
    ]
    cats = clean_categories(raw_algorithms(spark, rows), raw_serial(spark, []), raw_parallel(spark, []))
    got = [(r.rank, r.family, r.events) for r in comparison.select_families(cats).orderBy("rank").collect()]
    assert got == [(1, "Sorting", 0), (2, "Zeta", 2), (3, "Alpha", 1)]
    none = comparison.select_families(cats, priority=())
    assert [r.family for r in none.orderBy("rank").collect()] == ["Zeta", "Alpha", "Sorting"]


def test_timeline_rows_for_a_given_family(cats):
    lines = comparison.timeline_report(cats, ["Integer Factoring"])
    quantum = [(r.vertex, r.x, r.y, r.label) for r in lines.where("category = 'quantum'").orderBy("vertex").collect()]
    assert len(quantum) % 2 == 1 and quantum[-1][1] == 2026


def test_comparison_profile_drops_only_blank_families(spark):
    from bestknown.operators.cleaning import clean_category

    rows = [
        dict(row_id=1, family_name=" 　\t", year="1990"),
        dict(row_id=2, family_name=None, year="1990"),
        dict(row_id=3, family_name="", year="1990"),
        dict(row_id=4, family_name="nan", year="1990"),
        dict(row_id=5, family_name=" shor's  algorithm ", year="1994.7"),
        dict(row_id=6, family_name="Sorting", year="not a year"),
    ]
    got = clean_category(raw_parallel(spark, rows), "parallel")
    assert [(r.row_id, r.family, r.year) for r in got.orderBy("row_id").collect()] == [
        (4, "Nan", 1990),
        (5, "Shor'S  Algorithm", 1994),
    ]
    assert not got.schema["family"].nullable
