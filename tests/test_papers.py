"""Papers merged from catalogue entries, against a plain search through shared identifiers."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from bestknown.operators import cleaning
from bestknown.plans import catalog_jobs, papers
from tests.helpers import raw_algorithms, rows_of


def _papers(rows):
    """Lists of rows connected by an identifier."""
    users = defaultdict(list)
    names = {}
    for r in rows:
        names[r.row_id] = [("doi", r.doi and r.doi.lower()), ("url", r.paper_url), ("title", r.title and r.title.lower())]
        names[r.row_id] = [n for n in names[r.row_id] if n[1] is not None]
        for name in names[r.row_id]:
            users[name].append(r)
    seen = set()
    for r in rows:
        if r.row_id in seen or not names[r.row_id]:
            continue
        seen.add(r.row_id)
        paper = [r]
        for member in paper:
            for name in names[member.row_id]:
                for other in users.pop(name, ()):
                    if other.row_id not in seen:
                        seen.add(other.row_id)
                        paper.append(other)
        yield paper


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_search(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    improved = {r.row_id for r in catalog_jobs.improvement_events(spark, folder).collect()}
    held = {r.best_row_id for r in catalog_jobs.current_best_per_problem(spark, folder).collect()}
    want = []
    for paper in _papers(catalog_jobs.clean_algorithms(spark, folder).collect()):
        ids = {r.row_id for r in paper}
        problems = {(r.family, r.variation) for r in paper}
        want.append((min(ids), len(paper), len(problems), min(r.year for r in paper), len(ids & improved), len(ids & held)))
    columns = "paper_id long, n_rows long, n_problems long, first_year int, n_improvements long, n_held long"
    assert rows_of(catalog_jobs.paper_records(spark, folder)) == rows_of(spark.createDataFrame(want, columns))


def test_long_chains_and_missing_identifiers(spark):
    """Entries made up for the test: 40 linked in a row by turns of DOI and title, and two without identifiers."""
    chain = [dict(row_id=i, family_name=f"f{i}", year="2000", doi=f"D{i // 2}", title=f"t{(i + 1) // 2}") for i in range(40)]
    loose = [dict(row_id=50 + i, family_name="g", year="1999") for i in range(2)]
    got = papers.paper_records(cleaning.clean_algorithms(raw_algorithms(spark, chain + loose)))
    assert [r[:4] for r in rows_of(got)] == [(0, 40, 40, 2000)]
    assert papers.paper_records(cleaning.clean_algorithms(raw_algorithms(spark, loose))).isEmpty()
