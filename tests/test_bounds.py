"""Growth of complexity expressions, and the questions that rest on it, against exact fractions in plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from bestknown.functions.growth import growth
from bestknown.plans import bounds, catalog_jobs
from tests.helpers import raw_algorithms, raw_problems, rows_of

UNDERSTOOD = {
    "1": (0, 0, 0), "2.5 N": (0, 1, 0), "n^1.5": (0, 1.5, 0), "Sqrt(n)  log n": (0, 0.5, 1),
    "n log^2 n": (0, 1, 2), "log^(1/2) n": (0, 0, 0.5), "n^(1/3) n^(1/3) n^(1/3)": (0, 1, 0),
    "2^n n^2": (1, 2, 0), "2^(n/2) 2^(n/2)": (1, 0, 0), "2^(n/(1/3))": (3, 0, 0), "log n n log n": (0, 1, 2),
}
NOT_UNDERSTOOD = [
    None, "", "poly(n)", "0", "-1", "n^0", "n^(1/0)", "n^(0/3)", "n^-1", "log", "log log n", "n^2log n",
    "log_n", "n*n", "3^n", "2^(n/0)", "sqrt( n )", "n^", "1e5", "n!", "NaN", "2^(n)", "log^ n",
]


def test_growth(spark):
    texts = [*UNDERSTOOD, *NOT_UNDERSTOOD]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", growth("t").alias("g")).collect()
    assert {r.t: r.g and tuple(r.g) for r in rows} == {**UNDERSTOOD, **dict.fromkeys(NOT_UNDERSTOOD)}


def _plain_growth(text):
    """The forms that the test tables hold."""
    total = [Fraction(0)] * 3
    for factor in re.findall(r"log\S* n|\S+", text or "?"):
        if m := re.fullmatch(r"n(?:\^\(?([\d./]+)\)?)?", factor):
            total[1] += Fraction(m[1] or 1)
        elif m := re.fullmatch(r"log(?:\^(\d+))? n", factor):
            total[2] += Fraction(m[1] or 1)
        elif factor in ("2^n", "2^(n/2)"):
            total[0] += Fraction(1, 1 if factor == "2^n" else 2)
        elif factor == "sqrt(n)":
            total[1] += Fraction(1, 2)
        elif factor != "1":
            return None
    return tuple(total)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_loops(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    algorithms = catalog_jobs.clean_algorithms(spark, folder).collect()
    found = defaultdict(lambda: ([], [], []))
    for p in catalog_jobs.clean_problems(spark, folder).collect():
        found[p.family, p.variation][0].append(p.upper_bound)
        found[p.family, p.variation][1].append(p.lower_bound)
    for a in algorithms:
        if (a.family, a.variation) in found:
            found[a.family, a.variation][2].append(a.time_expr)
    want = []
    for key, texts in found.items():
        known = [[(_plain_growth(t), t) for t in some if _plain_growth(t)] for some in texts]
        upper, quantum = (min(some, default=(None, None)) for some in (known[0], known[2]))
        top = max(known[1], default=(None, None))[0]
        lower = top, min((t for g, t in known[1] if g == top), default=None)
        status = "unknown" if None in (upper[0], lower[0]) else "settled" if upper[0] == lower[0] else "open" if upper[0] > lower[0] else "conflict"
        ahead = None if None in (upper[0], quantum[0]) else quantum[0] < upper[0]
        want.append((*key, upper[1], lower[1], quantum[1], status, ahead))
    columns = "family string, variation string, upper string, lower string, quantum string, status string, quantum_ahead boolean"
    assert rows_of(catalog_jobs.open_problems(spark, folder)) == rows_of(spark.createDataFrame(want, columns))

    classes = [_plain_growth(t) for t in ("1", "log n", "n", "n log n", "n^2", "n^3", "n^4", "2^n")]
    want = []
    for a in algorithms:
        g, c = _plain_growth(a.time_expr), a.time_class
        lo = g and max(i for i, k in enumerate(classes, 1) if k <= g)
        hi = g and min((i for i, k in enumerate(classes, 1) if k >= g), default=None)
        filled = c if c is not None else float(lo) if lo and lo == hi else None
        verdict = "unclear" if not g else "missing" if c is None else "agrees" if lo <= c <= (hi or c) else "differs"
        want.append((a.row_id, c, lo, hi, filled, verdict))
    columns = "row_id long, time_class double, class_lo int, class_hi int, filled_class double, verdict string"
    assert rows_of(catalog_jobs.classes_from_expressions(spark, folder)) == rows_of(spark.createDataFrame(want, columns))


def test_growth_beyond_the_last_class(spark):
    rows = [dict(row_id=i, family_name="f", year="2000", time_class=c, time_expr="2^n n") for i, c in enumerate(("8", "7", None))]
    got = bounds.classes_from_expressions(catalog_jobs.cleaning.clean_algorithms(raw_algorithms(spark, rows)))
    assert rows_of(got) == [(0, 8.0, 8, None, 8.0, "agrees"), (1, 7.0, 8, None, 7.0, "differs"), (2, None, 8, None, None, "missing")]
    empty = bounds.open_problems(
        catalog_jobs.cleaning.clean_algorithms(raw_algorithms(spark, [])), catalog_jobs.cleaning.clean_problems(raw_problems(spark, []))
    )
    assert empty.isEmpty()
