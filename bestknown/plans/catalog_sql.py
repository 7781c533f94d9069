"""What each primary-profile job returns, stated as DuckDB SQL.

The statements read the raw tables as views named after them
(quantum_algorithms, problem_catalog) and use plain window definitions,
a different route from the Spark plans, so the tests can compare the two.
The small helpers below only spell out repeated cleaning expressions.
"""

from __future__ import annotations

# One Unicode white-space character, in RE2 syntax.
_WS = r"[\t\n\v\f\r\x{85}\p{Z}]"
_NOT_WS = r"[^\t\n\v\f\r\x{85}\p{Z}]"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(e: str) -> str:
    return f"nullif(nullif({_strip(e)}, ''), 'nan')"


def _num(e: str) -> str:
    t = _strip(e)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') AND NOT isinf({v}) THEN {v} END)"


def _title(e: str) -> str:
    pieces = f"regexp_extract_all({e}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    fix = "lambda x: CASE WHEN regexp_matches(x, '^\\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"array_to_string(list_transform({pieces}, {fix}), '')"


def _family(e: str, collapse: bool = True) -> str:
    s = _strip(e)
    if collapse:
        s = f"regexp_replace({s}, '{_WS}+', ' ', 'g')"
    return f"nullif({_title(s)}, '')"


def _label(name: str | None, fallback: str) -> str:
    picks = [f"nullif({c}, '')" for c in (name, fallback) if c]
    s = _strip(f"coalesce({', '.join(picks)}, '')")
    for suffix in (" Algorithm", " algorithm", "''s Algorithm", "''s algorithm"):
        s = f"regexp_replace({s}, '{suffix}$', '')"
    return f"substring({s}, 1, 28)"


YEAR_AXIS = "SELECT CAST(range AS INTEGER) AS period, CAST(range AS VARCHAR) AS label FROM range(1980, 2027)"
DECADE_AXIS = "SELECT * FROM (VALUES (1, '80s'), (2, '90s'), (3, '00s'), (4, '10s'), (5, '20s')) AS t(period, label)"
DECADE_OF_YEAR = (
    "CASE WHEN year <= 1990 THEN 1 WHEN year <= 2000 THEN 2 WHEN year <= 2010 THEN 3 "
    "WHEN year <= 2020 THEN 4 WHEN year <= 2030 THEN 5 END"
)

_ALG_TEXT = [
    ("variation", "variation"), ("algorithm", "algorithm_name"), ("time_expr", "time_expr"),
    ("time_encoding", "time_encoding"), ("space_expr", "space_expr"), ("model", "model"),
    ("authors", "authors"), ("title", "title"), ("paper_url", "paper_url"), ("doi", "doi"),
    ("description", "description"), ("remarks", "remarks"),
]
_ALG_NUM = ["year", "time_class", "space_class", "looked_at", "approximate", "heuristic", "randomized"]

CLEAN_ALGORITHMS_SQL = f"""
WITH parsed AS (
  SELECT row_id, {_text('family_name')} AS family,
         {', '.join(f"{_text(raw)} AS {name}" for name, raw in _ALG_TEXT)},
         {', '.join(f"{_num(c)} AS {c}" for c in _ALG_NUM)}
  FROM quantum_algorithms
), kept AS (
  SELECT *, TRY_CAST(trunc(year) AS INTEGER) AS year_int FROM parsed
  WHERE NOT coalesce(looked_at = 0.001, false) AND family IS NOT NULL AND year IS NOT NULL
)
SELECT row_id, {_family('family')} AS family,
       coalesce(variation, {_family('family')}) AS variation,
       algorithm, year_int AS year, time_class, time_expr, time_encoding, space_class,
       space_expr, looked_at, approximate, heuristic, randomized, model, authors, title,
       paper_url, doi, description, remarks
FROM kept WHERE year_int IS NOT NULL
"""

_PROB_TEXT = ["alias", "parents", "children", "description", "parameters", "upper_bound", "lower_bound", "domain"]

CLEAN_PROBLEMS_SQL = f"""
WITH parsed AS (
  SELECT row_id, {_num('family_id')} AS family_id, {_text('family_name')} AS family,
         {_text('variation')} AS variation,
         {', '.join(f"{_text(c)} AS {c}" for c in _PROB_TEXT)}
  FROM problem_catalog
)
SELECT row_id, family_id, {_family('family')} AS family,
       coalesce(variation, {_family('family')}) AS variation,
       {', '.join(_PROB_TEXT)}
FROM parsed WHERE family IS NOT NULL
"""

NORMALIZE_FAMILY_SQL = f"""
SELECT DISTINCT family_name AS raw_family, {_family('family_name')} AS family
FROM quantum_algorithms WHERE family_name IS NOT NULL
"""

COERCE_NUMERIC_SQL = f"""
SELECT row_id, time_class AS raw, {_num('time_class')} AS time_class FROM quantum_algorithms
"""

EXCLUDE_SENTINEL_SQL = f"""
WITH o AS (
  SELECT CASE WHEN v IS NULL THEN 'kept_null' WHEN v = 0.001 THEN 'dropped' ELSE 'kept' END AS outcome
  FROM (SELECT {_num('looked_at')} AS v FROM quantum_algorithms)
)
SELECT a.outcome, CAST(count(o.outcome) AS BIGINT) AS n
FROM (VALUES ('dropped'), ('kept'), ('kept_null')) AS a(outcome)
LEFT JOIN o ON o.outcome = a.outcome GROUP BY a.outcome
"""

_A = f"a AS ({CLEAN_ALGORITHMS_SQL})"
_P = f"p AS ({CLEAN_PROBLEMS_SQL})"

RESTRICT_TO_KNOWN_SQL = f"""
WITH {_A}, {_P}
SELECT * FROM a WHERE EXISTS (SELECT 1 FROM p WHERE p.family = a.family AND p.variation = a.variation)
"""

KEY_COVERAGE_SQL = f"""
WITH {_A}, {_P},
ak AS (SELECT DISTINCT family, variation FROM a),
af AS (SELECT DISTINCT family FROM a)
SELECT 'problem' AS level,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.family = ak.family AND p.variation = ak.variation)) AS BIGINT) AS matched,
       CAST(count(*) AS BIGINT) AS total FROM ak
UNION ALL
SELECT 'family', CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.family = af.family)) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM af
"""

DATASET_SUMMARY_SQL = f"""
WITH {_A}, {_P}
SELECT 'algorithms' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (family, variation)) AS BIGINT) AS n_problems,
       CAST(count(DISTINCT family) AS BIGINT) AS n_families FROM a
UNION ALL
SELECT 'problems', CAST(count(*) AS BIGINT), CAST(count(DISTINCT (family, variation)) AS BIGINT),
       CAST(count(DISTINCT family) AS BIGINT) FROM p
"""

PROBLEM_KEYS_SQL = f"""
WITH {_P}
SELECT family, variation, CAST(count(*) AS BIGINT) AS n_listed FROM p GROUP BY family, variation
"""

CLASS_LABEL_SQL = f"""
WITH {_A}
SELECT row_id, time_class,
  CASE time_class WHEN 1 THEN 'O(1)' WHEN 2 THEN 'O(log n)' WHEN 3 THEN 'O(n)'
    WHEN 4 THEN 'O(n log n)' WHEN 5 THEN 'O(n²)' WHEN 6 THEN 'O(n³)' WHEN 7 THEN 'O(n⁴)'
    WHEN 8 THEN 'O(2ⁿ)' ELSE '' END AS label
FROM a
"""

EVENT_LABEL_SQL = f"""
WITH {_A}
SELECT row_id, {_label('algorithm', 'variation')} AS label FROM a
"""

CLASS_HISTOGRAM_SQL = f"""
WITH {_A},
b AS (
  SELECT CASE WHEN time_class = 9.5 THEN 17 ELSE CAST(floor((time_class - 1.0) / 0.5) AS INTEGER) + 1 END AS bin
  FROM a WHERE time_class >= 1.0 AND time_class <= 9.5
),
axis AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 18))
SELECT axis.bin, 1.0 + 0.5 * (axis.bin - 1) AS bin_lo, 1.0 + 0.5 * axis.bin AS bin_hi,
       CAST(count(b.bin) AS BIGINT) AS n
FROM axis LEFT JOIN b ON b.bin = axis.bin GROUP BY axis.bin
"""

FAMILY_FILTER_SQL = f"""
WITH {_A}
SELECT * FROM a WHERE lower(family) = lower('Lattice Walk Search')
"""


def _marked(metric: str) -> str:
    w = "PARTITION BY family, variation ORDER BY year, row_id"
    return f"""
WITH {_A},
m AS (
  SELECT row_id, family, variation, year, {metric},
         row_number() OVER ({w}) = 1 AS is_first,
         min({metric}) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM a
)
SELECT row_id, family, variation, year, {metric}, is_first,
       is_first OR ({metric} IS NOT NULL AND (prior IS NULL OR {metric} < prior)) AS is_improvement
FROM m
"""


MARK_IMPROVEMENTS_SQL = _marked("time_class")
MARK_SPACE_IMPROVEMENTS_SQL = _marked("space_class")

IMPROVEMENT_EVENTS_SQL = f"""
WITH mk AS ({MARK_IMPROVEMENTS_SQL})
SELECT row_id, family, variation, year, time_class FROM mk WHERE is_improvement AND NOT is_first
"""

_EVENTS = f"ev AS ({IMPROVEMENT_EVENTS_SQL})"
_EVENTS_WITH_FIRSTS = f"""ev AS (
  SELECT row_id, family, variation, year, time_class FROM ({MARK_IMPROVEMENTS_SQL}) WHERE is_improvement
)"""

FIRST_YEAR_SQL = f"""
WITH {_A}
SELECT family, variation, min(year) AS first_year FROM a GROUP BY family, variation
"""

FIRST_YEAR_FAMILY_SQL = f"""
WITH {_A}
SELECT family, min(year) AS first_year FROM a GROUP BY family
"""

CURRENT_BEST_PER_PROBLEM_SQL = f"""
WITH {_A},
b AS (SELECT family, variation, min(time_class) AS best_class, CAST(count(*) AS BIGINT) AS n_rows
      FROM a GROUP BY family, variation)
SELECT b.family, b.variation, b.best_class,
       arg_min(a.year, (a.year, a.row_id)) AS best_year,
       arg_min(a.row_id, (a.year, a.row_id)) AS best_row_id, b.n_rows
FROM b JOIN a ON a.family = b.family AND a.variation = b.variation AND a.time_class = b.best_class
GROUP BY b.family, b.variation, b.best_class, b.n_rows
"""

PROBLEM_PROGRESSION_SUMMARY_SQL = f"""
WITH mk AS ({MARK_IMPROVEMENTS_SQL})
SELECT family, variation, CAST(count(*) AS BIGINT) AS n_rows, min(year) AS first_year,
       CAST(count(*) FILTER (WHERE is_improvement AND NOT is_first) AS BIGINT) AS n_improvements,
       max(year) FILTER (WHERE is_improvement AND NOT is_first) AS last_improvement_year
FROM mk GROUP BY family, variation
"""


def _series(source: str, year_expr: str, by: str, count: str = "count(*)",
            cumulative: bool = False, share: bool = False, share_of: str = "a") -> str:
    """Zero-filled series over the year or decade axis from CTEs ``source``.

    With ``share`` the count is also given as a percentage of the distinct
    families of the CTE ``share_of``.
    """
    axis = YEAR_AXIS if by == "year" else DECADE_AXIS
    period = (
        f"CASE WHEN {year_expr} BETWEEN 1980 AND 2026 THEN {year_expr} END"
        if by == "year" else DECADE_OF_YEAR.replace("year", year_expr)
    )
    extra = ""
    if cumulative:
        extra = ", CAST(sum(coalesce(c.n, 0)) OVER (ORDER BY axis.period) AS BIGINT) AS cumulative"
    if share:
        extra = f", coalesce(c.n, 0) / greatest((SELECT count(DISTINCT family) FROM {share_of}), 1) * 100.0 AS pct"
    return f"""
WITH {source},
c AS (SELECT period, CAST({count} AS BIGINT) AS n
      FROM (SELECT *, {period} AS period FROM src) WHERE period IS NOT NULL GROUP BY period),
axis AS ({axis})
SELECT axis.period, axis.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n{extra}
FROM axis LEFT JOIN c ON c.period = axis.period
"""


_FIRSTS = f"{_A}, src AS (SELECT family, variation, min(year) AS first_year FROM a GROUP BY family, variation)"
_FAMILY_FIRSTS = f"{_A}, src AS (SELECT family, min(year) AS first_year FROM a GROUP BY family)"
_KNOWN_FIRSTS = f"""{_A}, {_P},
src AS (SELECT family, variation, min(year) AS first_year FROM a
        WHERE EXISTS (SELECT 1 FROM p WHERE p.family = a.family AND p.variation = a.variation)
        GROUP BY family, variation)"""

PROBLEMS_INTRODUCED_PER_YEAR_SQL = _series(_FIRSTS, "first_year", "year")
PROBLEMS_INTRODUCED_PER_DECADE_SQL = _series(_FIRSTS, "first_year", "decade")
FAMILIES_INTRODUCED_PER_YEAR_SQL = _series(_FAMILY_FIRSTS, "first_year", "year")
FAMILIES_INTRODUCED_PER_DECADE_SQL = _series(_FAMILY_FIRSTS, "first_year", "decade")
KNOWN_PROBLEMS_INTRODUCED_PER_YEAR_SQL = _series(_KNOWN_FIRSTS, "first_year", "year")
CUMULATIVE_PROBLEMS_INTRODUCED_PER_YEAR_SQL = _series(_FIRSTS, "first_year", "year", cumulative=True)

_EV_SRC = f"{_A}, {_EVENTS}, src AS (SELECT * FROM ev)"
_EVF_SRC = f"{_A}, {_EVENTS_WITH_FIRSTS}, src AS (SELECT * FROM ev)"
_KNOWN_EV_SRC = f"""{_A}, {_P},
ak AS (SELECT * FROM a WHERE EXISTS (SELECT 1 FROM p WHERE p.family = a.family AND p.variation = a.variation)),
src AS (
  SELECT * FROM (
    SELECT family, year, time_class,
           row_number() OVER (PARTITION BY family, variation ORDER BY year, row_id) = 1 AS is_first,
           min(time_class) OVER (PARTITION BY family, variation ORDER BY year, row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM ak)
  WHERE NOT is_first AND time_class IS NOT NULL AND (prior IS NULL OR time_class < prior)
)"""
_SPACE_EV_SRC = f"""{_A},
src AS (SELECT * FROM ({MARK_SPACE_IMPROVEMENTS_SQL}) WHERE is_improvement AND NOT is_first)"""

IMPROVEMENTS_PER_YEAR_SQL = _series(_EV_SRC, "year", "year")
IMPROVEMENTS_PER_DECADE_SQL = _series(_EV_SRC, "year", "decade")
IMPROVEMENTS_WITH_FIRSTS_PER_YEAR_SQL = _series(_EVF_SRC, "year", "year")
KNOWN_IMPROVEMENTS_PER_DECADE_SQL = _series(_KNOWN_EV_SRC, "year", "decade")
CUMULATIVE_IMPROVEMENTS_PER_DECADE_SQL = _series(_EV_SRC, "year", "decade", cumulative=True)
SPACE_IMPROVEMENTS_PER_DECADE_SQL = _series(_SPACE_EV_SRC, "year", "decade")
SPACE_IMPROVEMENTS_PER_YEAR_SQL = _series(_SPACE_EV_SRC, "year", "year")

_DISTINCT_FAMILIES = "count(DISTINCT family)"
FAMILIES_IMPROVED_PER_YEAR_SQL = _series(_EV_SRC, "year", "year", _DISTINCT_FAMILIES)
FAMILIES_IMPROVED_PER_DECADE_SQL = _series(_EV_SRC, "year", "decade", _DISTINCT_FAMILIES)
FAMILY_IMPROVEMENT_SHARE_PER_YEAR_SQL = _series(_EV_SRC, "year", "year", _DISTINCT_FAMILIES, share=True)
FAMILY_IMPROVEMENT_SHARE_PER_DECADE_SQL = _series(_EV_SRC, "year", "decade", _DISTINCT_FAMILIES, share=True)
CUMULATIVE_FAMILIES_IMPROVED_PER_YEAR_SQL = _series(
    _EV_SRC, "year", "year", _DISTINCT_FAMILIES, cumulative=True
)
KNOWN_FAMILY_IMPROVEMENT_SHARE_PER_DECADE_SQL = _series(
    _KNOWN_EV_SRC, "year", "decade", _DISTINCT_FAMILIES, share=True, share_of="ak"
)

_DEFAULT_RUN_PARTS = (
    ("problems_year", PROBLEMS_INTRODUCED_PER_YEAR_SQL, False),
    ("problems_decade", PROBLEMS_INTRODUCED_PER_DECADE_SQL, False),
    ("families_year", FAMILIES_INTRODUCED_PER_YEAR_SQL, False),
    ("families_decade", FAMILIES_INTRODUCED_PER_DECADE_SQL, False),
    ("improvements_year", IMPROVEMENTS_PER_YEAR_SQL, False),
    ("improvements_decade", IMPROVEMENTS_PER_DECADE_SQL, False),
    ("families_improved_year", FAMILIES_IMPROVED_PER_YEAR_SQL, False),
    ("families_improved_decade", FAMILIES_IMPROVED_PER_DECADE_SQL, False),
    ("family_share_year", FAMILY_IMPROVEMENT_SHARE_PER_YEAR_SQL, True),
    ("family_share_decade", FAMILY_IMPROVEMENT_SHARE_PER_DECADE_SQL, True),
)

DEFAULT_PERIOD_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, period, label, n, {'pct' if share else 'CAST(NULL AS DOUBLE)'} AS value "
    f"FROM ({sql})"
    for name, sql, share in _DEFAULT_RUN_PARTS
)

REPORT_TOTALS_SQL = f"""
SELECT report, CAST(sum(n) AS BIGINT) AS total, CAST(max(n) AS BIGINT) AS peak, max(value) AS peak_pct
FROM ({DEFAULT_PERIOD_REPORTS_SQL}) GROUP BY report
"""

FAMILY_PROGRESSION_SUMMARY_SQL = f"""
WITH {_A},
m AS (
  SELECT family, year, time_class,
         row_number() OVER (PARTITION BY family ORDER BY year, row_id) = 1 AS is_first,
         min(time_class) OVER (PARTITION BY family ORDER BY year, row_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM a
)
SELECT family, CAST(count(*) AS BIGINT) AS n_rows, min(year) AS first_year,
       CAST(count(*) FILTER (WHERE NOT is_first AND time_class IS NOT NULL
                             AND (prior IS NULL OR time_class < prior)) AS BIGINT) AS n_records,
       max(year) FILTER (WHERE NOT is_first AND time_class IS NOT NULL
                         AND (prior IS NULL OR time_class < prior)) AS last_record_year,
       min(time_class) AS best_class
FROM m GROUP BY family
"""

RECORD_INTERVALS_SQL = f"""
WITH mk AS ({MARK_IMPROVEMENTS_SQL}),
ev AS (
  SELECT *, lag(year) OVER (PARTITION BY family, variation ORDER BY year, row_id) AS previous_year
  FROM mk WHERE is_improvement
)
SELECT row_id, family, variation, year, time_class, previous_year, year - previous_year AS gap_years
FROM ev WHERE NOT is_first
"""
