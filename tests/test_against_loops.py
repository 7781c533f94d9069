"""Jobs against plain Python loops over the cleaned rows, on a regular and an odd table folder."""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from bestknown.plans import catalog_jobs, comparison_jobs, run_jobs
from bestknown.sources.sheets import read_algorithms
from tests.helpers import rows_of

DECADES = [(1990, "80s"), (2000, "90s"), (2010, "00s"), (2020, "10s"), (2030, "20s")]


class Tables:
    """The cleaned rows of one folder, and the jobs over it."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.algorithms = catalog_jobs.clean_algorithms(spark, folder).collect()
        self.problems = catalog_jobs.clean_problems(spark, folder).collect()
        self.categories = comparison_jobs.clean_categories(spark, folder).collect()
        self.known = {(p.family, p.variation) for p in self.problems}

    def run(self, job):
        return rows_of(job(self.spark, self.folder))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, os.path.join(data_root, request.param))


def expected(rows):
    """Plain tuples in the order and rounding of ``rows_of``."""
    rounded = (tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows)
    return sorted(rounded, key=lambda row: tuple((v is None, str(v)) for v in row))


def problem(row):
    return row.family, row.variation


def improvements(rows, key, metric="time_class"):
    """(row, best before) of every row after its group's first that lowers the best known value."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    for group in groups.values():
        best = None
        for place, row in enumerate(sorted(group, key=lambda r: (r.year, r.row_id))):
            value = row[metric]
            if value is not None and (best is None or value < best):
                if place:
                    yield row, best
                best = value


def decade(year):
    return next((place for place, (last, _label) in enumerate(DECADES, 1) if year <= last), None)


def per_decade(years):
    counts = Counter(map(decade, years))
    return [(place, label, counts[place]) for place, (_last, label) in enumerate(DECADES, 1)]


def least(pairs):
    out = {}
    for key, value in pairs:
        if value is not None:
            out[key] = min(value, out.get(key, value))
    return out


def gaps(tables):
    """family -> (quantum, serial, parallel, classical best, gap) for families with both sides."""
    best = least(((r.category, r.family), r.time_class) for r in tables.categories)
    out = {}
    for family in {family for _category, family in best}:
        quantum, serial, parallel = (best.get((c, family)) for c in ("quantum", "serial", "parallel"))
        classical = min((v for v in (serial, parallel) if v is not None), default=None)
        if quantum is not None and classical is not None:
            out[family] = (quantum, serial, parallel, classical, classical - quantum)
    return out


def notable(tables):
    ranked = sorted((-gap, family) for family, (*_rest, gap) in gaps(tables).items() if gap >= 1.5)
    return [family for _gap, family in ranked[:10]]


def test_best_by_family_report(tables):
    found = gaps(tables)
    top = sorted(found, key=lambda f: (-found[f][4], f))[:20]
    top.sort(key=lambda f: (found[f][0], f))
    want = [(rank, family, *found[family]) for rank, family in enumerate(top, 1)]
    assert tables.run(comparison_jobs.best_by_family_report) == expected(want)


def test_notable_advantage_and_best_pairs(tables):
    found, listed = gaps(tables), notable(tables)
    want = [(rank, f, found[f][3], found[f][0], found[f][4]) for rank, f in enumerate(listed, 1)]
    assert tables.run(comparison_jobs.notable_advantage) == expected(want)
    pairs = [(f, classical, quantum, gap, f in listed) for f, (quantum, _s, _p, classical, gap) in found.items()]
    assert tables.run(comparison_jobs.best_pairs_report) == expected(pairs)


def test_family_stats(tables):
    values = defaultdict(list)
    for r in tables.categories:
        if r.category == "quantum" and r.time_class is not None:
            values[r.family].append(r.time_class)
    want = [(family, len(v), statistics.stdev(v)) for family, v in values.items() if len(v) >= 4]
    assert tables.run(comparison_jobs.family_stats) == expected(want)


def test_keys_of_the_problem_sheet(tables):
    listed = Counter(map(problem, tables.problems))
    assert tables.run(catalog_jobs.problem_keys) == expected((*key, n) for key, n in listed.items())
    known = [r for r in tables.algorithms if problem(r) in tables.known]
    got = catalog_jobs.restrict_to_known(tables.spark, tables.folder).select("row_id").collect()
    assert sorted(r.row_id for r in got) == sorted(r.row_id for r in known)
    problems, families = set(map(problem, tables.algorithms)), {r.family for r in tables.algorithms}
    matched = families & {family for family, _variation in tables.known}
    want = [("problem", len(problems & tables.known), len(problems)), ("family", len(matched), len(families))]
    assert tables.run(catalog_jobs.key_coverage) == expected(want)


def test_known_problems_only(tables):
    known = [r for r in tables.algorithms if problem(r) in tables.known]
    events = [row for row, _best in improvements(known, problem)]
    assert tables.run(catalog_jobs.known_improvements_per_decade) == expected(per_decade(r.year for r in events))
    families = len({r.family for r in known})
    improved = per_decade(year for year in {(decade(r.year), r.family): r.year for r in events}.values())
    want = [(*row, 100.0 * row[2] / max(families, 1)) for row in improved]
    assert tables.run(catalog_jobs.known_family_improvement_share_per_decade) == expected(want)
    introduced = Counter(least((problem(r), r.year) for r in known).values())
    want = [(year, str(year), introduced[year]) for year in range(1980, 2027)]
    assert tables.run(catalog_jobs.known_problems_introduced_per_year) == expected(want)


def test_space_and_classical_improvements(tables):
    space = [row.year for row, _best in improvements(tables.algorithms, problem, "space_class")]
    assert tables.run(catalog_jobs.space_improvements_per_decade) == expected(per_decade(space))
    want = []
    for category in ("serial", "parallel"):
        rows = [r for r in tables.categories if r.category == category]
        want += [(category, *row) for row in per_decade(row.year for row, _best in improvements(rows, problem))]
    assert tables.run(comparison_jobs.classical_improvements_per_decade) == expected(want)


def test_improvement_magnitude_per_decade(tables):
    drops = defaultdict(list)
    for row, best in improvements(tables.algorithms, problem):
        if best is not None:
            drops[decade(row.year)].append(best - row.time_class)
    want = [
        (place, label, len(drops[place]), float(sum(drops[place])), statistics.fmean(drops[place]) if drops[place] else None)
        for place, (_last, label) in enumerate(DECADES, 1)
    ]
    assert tables.run(catalog_jobs.improvement_magnitude_per_decade) == expected(want)


def test_advantage_over_time(tables):
    want = []
    for year in range(1940, 2027):
        known = [r for r in tables.categories if r.year <= year]
        quantum = least((r.family, r.time_class) for r in known if r.category == "quantum")
        classical = least((r.family, r.time_class) for r in known if r.category != "quantum")
        found = [classical[f] - quantum[f] for f in quantum.keys() & classical.keys()]
        ahead, tied = sum(g > 0 for g in found), sum(g == 0 for g in found)
        want.append((year, len(found), ahead, tied, len(found) - ahead - tied, statistics.fmean(found) if found else None))
    assert tables.run(comparison_jobs.advantage_over_time) == expected(want)


def test_tradeoff_frontier(tables):
    families = defaultdict(lambda: defaultdict(list))
    for r in tables.categories:
        if r.category == "quantum" and r.time_class is not None and r.space_class is not None:
            families[r.family][r.time_class, r.space_class].append((r.year, r.row_id))
    want = [
        (family, *pair, len(rows), *min(rows))
        for family, pairs in families.items()
        if sum(map(len, pairs.values())) >= 3
        for pair, rows in pairs.items()
        if not any(other != pair and other[0] <= pair[0] and other[1] <= pair[1] for other in pairs)
    ]
    assert tables.run(comparison_jobs.tradeoff_frontier) == expected(want)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_unlisted_problems(tables):
    listed = defaultdict(set)
    for family, variation in tables.known:
        listed[family].add(variation)
    want = []
    for (family, variation), n in Counter(map(problem, tables.algorithms)).items():
        if (family, variation) not in tables.known:
            options = [(edit_distance(variation.lower(), v.lower()), v) for v in listed.get(family, ())]
            edits, suggestion = min(options, default=(None, None))
            want.append((family, variation, n, family in listed, suggestion, edits))
    assert tables.run(catalog_jobs.unlisted_problems) == expected(want)


def test_domain_progress_per_decade(tables):
    domains = {}
    for p in sorted(tables.problems, key=lambda p: p.row_id):
        if p.domain is not None:
            domains.setdefault(problem(p), p.domain)
    events = Counter((problem(row), decade(row.year)) for row, _best in improvements(tables.algorithms, problem))
    want = []
    for domain in {domains.get(problem(r), "") for r in tables.algorithms}:
        for place, (_last, label) in enumerate(DECADES, 1):
            counts = [n for (key, period), n in events.items() if period == place and domains.get(key, "") == domain]
            want.append((domain, place, label, sum(counts), len(counts)))
    assert tables.run(catalog_jobs.domain_progress_per_decade) == expected(want)


def test_author_records(tables):
    improved = {row.row_id for row, _best in improvements(tables.algorithms, problem)}
    best = {}
    for r in tables.algorithms:
        if r.time_class is not None:
            place = (r.time_class, r.year, r.row_id)
            best[problem(r)] = min(place, best.get(problem(r), place))
    held = {row_id for _value, _year, row_id in best.values()}
    rows = defaultdict(list)
    for r in tables.algorithms:
        for name in {name.strip() for name in (r.authors or "").split(",")} - {""}:
            rows[name].append(r)
    want = [
        (name, len(own), sum(r.row_id in improved for r in own), sum(r.row_id in held for r in own), min(r.year for r in own), max(r.year for r in own))
        for name, own in rows.items()
    ]
    assert tables.run(catalog_jobs.author_records) == expected(want)


def test_catalogue_changes(tables):
    cutoff = datetime(2024, 1, 1)
    stored = "date_format(loaded_at, 'yyyy-MM-dd HH:mm:ss.SSSSSS') as loaded"
    loaded = {r.row_id: r.loaded for r in read_algorithms(tables.spark, tables.folder).selectExpr("row_id", stored).collect()}
    old, new = defaultdict(list), defaultdict(list)
    for r in tables.algorithms:
        (old if loaded[r.row_id] < str(cutoff) else new)[problem(r)].append(r)
    want = []
    for key, added in new.items():
        before = least((0, r.time_class) for r in old.get(key, ())).get(0)
        now = least((0, r.time_class) for r in [*old.get(key, ()), *added]).get(0)
        change = "new" if key not in old else "improved" if now != before else "same"
        want.append((*key, change, len(added), before, now))
    assert tables.run(run_jobs.catalogue_changes) == expected(want)
