"""Box statistics, histograms and approximate quartiles."""

from __future__ import annotations

import numpy as np
import pytest

from bestknown.operators import stats


def _box(spark, values):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, time_class double")
    r = stats.box_stats(df, ["g"]).collect()[0]
    return (r.n, r.whisker_lo, r.q1, r.median, r.q3, r.whisker_hi, r.n_outliers)


def test_box_without_outliers(spark):
    assert _box(spark, [5, 5, 5.5, 6]) == (4, 5.0, 5.0, 5.25, 5.625, 6.0, 0)


def test_box_clamps_whisker_to_the_box(spark):
    assert _box(spark, [1, 1, 1, 8]) == (4, 1.0, 1.0, 1.0, 2.75, 2.75, 1)


def test_box_matches_numpy_linear_quartiles(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(2, 19, size=301) / 2.0
    n, lo, q1, med, q3, hi, out = _box(spark, values)
    e1, e2, e3 = np.percentile(values, [25, 50, 75])
    assert (n, q1, med, q3) == (301, e1, e2, e3)
    iqr = e3 - e1
    inside = values[(values >= e1 - 1.5 * iqr) & (values <= e3 + 1.5 * iqr)]
    assert lo == min(inside.min(), e1) and hi == max(inside.max(), e3)
    assert out == int(((values < lo) | (values > hi)).sum())


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.0, 1.49, 1.5, 9.5, 9.6]], "v double")
    got = {r.bin: r.n for r in stats.histogram(df, "v").collect()}
    assert len(got) == 17
    assert (got[1], got[2], got[17]) == (2, 1, 1)
    assert sum(got.values()) == 4


def test_approx_quartiles_are_group_values_near_the_exact_rank(spark):
    rng = np.random.default_rng(3)
    values = np.sort(rng.integers(2, 19, size=2000) / 2.0)
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, time_class double")
    r = stats.approx_quartiles(df, ["g"]).collect()[0]
    n = len(values)
    assert r.n == n
    for p, got in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
        assert got in set(values)
        pos = p * (n - 1)
        ranks = np.nonzero(values == got)[0]
        assert np.min(np.abs(ranks - pos)) <= max(1, 0.01 * n)


@pytest.mark.parametrize("k", [1, 3])
def test_top_studied_ties_by_name(spark, k):
    df = spark.createDataFrame([("b", 5, 1.0), ("a", 5, 1.0), ("c", 9, 1.0)], "family string, n long, std double")
    got = [r.family for r in stats.top_studied(df, k).orderBy("rank").collect()]
    assert got == ["c", "a", "b"][:k]


def _box_by_rule(values):
    """Box statistics by the plain rule: clamp each whisker, then count values beyond it."""
    x = np.asarray(values, dtype=float)
    q1, med, q3 = np.percentile(x, [25, 50, 75])
    iqr = q3 - q1
    low = x[x >= q1 - 1.5 * iqr]
    high = x[x <= q3 + 1.5 * iqr]
    lo = q1 if len(low) == 0 or low.min() > q1 else low.min()
    hi = q3 if len(high) == 0 or high.max() < q3 else high.max()
    return (len(x), lo, q1, med, q3, hi, int(((x < lo) | (x > hi)).sum()))


def test_box_per_group_matches_the_rule_on_odd_groups(spark):
    rng = np.random.default_rng(11)
    groups = {
        "single": [4.0],
        "pair": [1.0, 8.0],
        "flat": [3.0] * 7,
        "tails": [1.0, 1.5] + [5.0] * 40 + [5.5, 6.0, 9.0, 9.5],
        "random": list(rng.integers(2, 19, size=500) / 2.0),
        "skewed": [2.0] * 900 + list(rng.integers(2, 19, size=60) / 2.0),
    }
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("single", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, time_class double").repartition(5)
    got = {
        r.g: (r.n, r.whisker_lo, r.q1, r.median, r.q3, r.whisker_hi, r.n_outliers)
        for r in stats.box_stats(df, ["g"]).collect()
    }
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert got[g] == pytest.approx(_box_by_rule(vs)), g
