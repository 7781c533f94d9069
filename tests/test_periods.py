"""Period reports over the hand-worked primary fixture, and empty inputs."""

from __future__ import annotations

import pytest

from bestknown.operators.cleaning import clean_algorithms
from bestknown.plans import primary
from tests.helpers import raw_algorithms
from tests.test_records import PRIMARY_ROWS


@pytest.fixture(scope="module")
def clean(spark):
    return clean_algorithms(raw_algorithms(spark, PRIMARY_ROWS)).cache()


def _decades(df):
    return [r.n for r in df.orderBy("period").collect()]


def _nonzero_years(df):
    return {r.period: r.n for r in df.collect() if r.n}


def test_introductions(clean):
    assert _decades(primary.introductions_report(clean, bin_by="decade")) == [2, 1, 0, 1, 0]
    assert _decades(primary.introductions_report(clean, by="family", bin_by="decade")) == [2, 1, 0, 0, 0]
    assert _nonzero_years(primary.introductions_report(clean)) == {1990: 1, 1994: 1, 2011: 1}
    assert _nonzero_years(primary.introductions_report(clean, by="family")) == {1990: 1, 1994: 1}


def test_improvements(clean):
    assert _decades(primary.improvements_report(clean, bin_by="decade")) == [1, 3, 0, 0, 1]
    assert _nonzero_years(primary.improvements_report(clean)) == {1991: 1, 2000: 2}
    with_firsts = primary.improvements_report(clean, bin_by="decade", include_first=True)
    assert _decades(with_firsts) == [3, 4, 0, 1, 1]
    assert _nonzero_years(primary.improvements_report(clean, include_first=True)) == {
        1990: 1, 1991: 1, 1994: 1, 2000: 2, 2011: 1
    }


def test_family_improvements(clean):
    assert _decades(primary.family_improvements_report(clean, bin_by="decade")) == [1, 2, 0, 0, 1]
    shares = primary.family_improvements_report(clean, bin_by="decade", as_fraction=True)
    assert [round(r.pct, 2) for r in shares.orderBy("period").collect()] == [33.33, 66.67, 0, 0, 33.33]
    running = primary.family_improvements_report(clean, bin_by="decade", show_cumulative=True)
    assert [r.cumulative for r in running.orderBy("period").collect()] == [1, 3, 3, 3, 4]


def test_series_are_dense_for_empty_input(spark, clean):
    empty = clean.where("false")
    years = primary.improvements_report(empty)
    assert years.count() == 47 and sum(r.n for r in years.collect()) == 0
    shares = primary.family_improvements_report(empty, bin_by="decade", as_fraction=True).collect()
    assert len(shares) == 5 and all(r.n == 0 and r.pct == 0.0 for r in shares)


def test_unknown_options_raise(clean):
    with pytest.raises(ValueError):
        primary.improvements_report(clean, bin_by="month")
    with pytest.raises(ValueError):
        primary.introductions_report(clean, by="author")


def test_default_run_has_260_rows(clean):
    reports = primary.default_period_reports(clean)
    assert reports.count() == 260
    totals = {r.report: (r.total, r.peak) for r in primary.report_totals(reports).collect()}
    assert totals["improvements_decade"] == (5, 3)
