"""The piece index against a comparison of all pairs."""

from __future__ import annotations

import random

from bestknown.operators.closest import closest_listed
from tests.helpers import rows_of


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _texts(rng, n, longest):
    return {"".join(rng.choice("abB é😀") for _ in range(rng.randint(0, longest))) for _ in range(n)}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    wanted = [(g, t) for g in ("x", "y", "none") for t in _texts(rng, 60, 9)]
    listed = [(g, t) for g in ("x", "y") for t in _texts(rng, 40, 9)]
    want = []
    for group, text in wanted:
        options = [(_edits(text.lower(), t.lower()), t.encode(), t) for g, t in listed if g == group]
        edits, _order, suggestion = min(options, default=(None, None, None))
        want.append((group, text, suggestion, edits))
    frames = [spark.createDataFrame(rows, "g string, t string") for rows in (wanted, listed)]
    want = rows_of(spark.createDataFrame(want, "g string, t string, suggestion string, edits int"))
    for max_edits, block in ((2, 1000), (1, 7), (3, 1)):
        assert rows_of(closest_listed(*frames, "g", "t", max_edits, block)) == want


def test_many_close_texts_in_one_group(spark):
    """Twenty thousand texts a side, each with a partner one letter away: 400 million pairs."""
    ids = spark.range(20_000).selectExpr("'g' AS g", "sha1(string(id)) AS t")
    changed = ids.selectExpr("g", "concat(substring(t, 1, 20), 'z', substring(t, 22)) AS t")
    found = closest_listed(changed, ids, "g", "t")
    assert found.where("edits = 1 AND substring(t, 1, 20) = substring(suggestion, 1, 20)").count() == 20_000
