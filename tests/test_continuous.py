"""Records and box statistics of metrics with as many values as rows, one group holding most of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from bestknown.operators import records, stats
from bestknown.operators.ordering import value_ranges
from bestknown.operators.skew import join_group_values, split_groups


@pytest.fixture(scope="module")
def laps(spark):
    """Made-up lap times: a hot team whose times keep falling, small teams, one without a name."""
    rng = np.random.default_rng(2)
    n = 60_000
    team = rng.choice(["hot", "a", "b", None], n, p=[0.9, 0.06, 0.03, 0.01])
    year = rng.integers(1980, 2030, n)
    lap = 5000.0 - year + rng.normal(0, 3, n)
    lap[rng.random(n) < 0.1] = np.nan
    return pd.DataFrame({"row_id": np.arange(n), "team": team, "year": year, "lap_time": lap})


def _frame(spark, laps):
    rows = laps.astype(object).where(laps.notna(), None)
    return spark.createDataFrame(rows.values.tolist(), "row_id long, team string, year long, lap_time double").repartition(8)


def test_record_flags_equal_a_row_loop(spark, laps):
    expected, best, seen = {}, {}, set()
    for row_id, team, _, lap in laps.sort_values(["year", "row_id"]).itertuples(index=False):
        team = team if isinstance(team, str) else None
        better = lap == lap and lap < best.get(team, float("inf"))
        expected[row_id] = (team not in seen, team not in seen or better)
        seen.add(team)
        if better:
            best[team] = lap
    marked = records.mark_improvements(_frame(spark, laps), ["team"], "lap_time", unique_rows=True, continuous=True)
    assert {r.row_id: (r.is_first, r.is_improvement) for r in marked.collect()} == expected


def test_box_statistics_equal_a_sort(spark, laps):
    named = laps.dropna()
    got = {r.team: r for r in stats.box_stats(_frame(spark, named), ["team"], "lap_time", continuous=True).collect()}
    assert len(got) == 3
    for team, rows in named.groupby("team"):
        v, r = rows.lap_time.to_numpy(), got[team]
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        fences = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= fences[0]) & (v <= fences[1])]
        assert np.allclose([r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi], [q1, median, q3, inside.min(), inside.max()])
        assert (r.n, r.n_outliers) == (len(v), len(v) - len(inside))


def test_a_hot_group_is_spread_over_ranges(spark, laps):
    sizes = value_ranges(_frame(spark, laps), ["team"], "lap_time").groupBy("_range").count().toPandas()["count"]
    assert len(sizes) >= 8 and sizes.max() < 2 * len(laps) / len(sizes)


def test_only_heavy_groups_are_copied(spark, laps):
    rows = _frame(spark, laps.dropna())
    sizes = rows.groupBy("team").count().withColumnRenamed("count", "n")
    parts = {r.team: r._parts for r in split_groups(sizes, tasks=100).collect()}
    assert parts["hot"] > 80 and sum(parts.values()) <= 100 + len(parts)
    joined = join_group_values(rows, sizes, ["team"], tasks=100)
    assert joined.groupBy("team", "n").count().where("n = count").count() == 3 and joined.count() == rows.count()
