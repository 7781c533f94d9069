"""What each comparison-profile job returns, stated as DuckDB SQL.

The statements read the raw tables as views named after them
(quantum_algorithms, serial_algorithms, parallel_algorithms) and use plain
window definitions, a different route from the Spark plans.
"""

from __future__ import annotations

from bestknown.plans.catalog_sql import (
    _NOT_WS,
    _WS,
    DECADE_AXIS,
    DECADE_OF_YEAR,
    _family,
    _label,
    _num,
)


def _sheet(table: str, category: str, quantum: bool = False, serial: bool = False) -> str:
    space = (
        f"{_num('space_class')} AS space_class, space_expr"
        if quantum else "CAST(NULL AS DOUBLE) AS space_class, CAST(NULL AS VARCHAR) AS space_expr"
    )
    flags = f", {_num('parallel')} AS parallel, {_num('quantum')} AS quantum" if serial else ""
    keep = " AND parallel = 0 AND quantum IS DISTINCT FROM 1" if serial else ""
    return f"""
SELECT '{category}' AS category, row_id, family, variation, CAST(trunc(year) AS INTEGER) AS year,
       time_class, time_expr, space_class, space_expr
FROM (SELECT row_id, {_family('family_name', collapse=False)} AS family, variation,
             {_num('year')} AS year, {_num('time_class')} AS time_class, time_expr, {space}{flags}
      FROM {table})
WHERE family IS NOT NULL AND year IS NOT NULL AND TRY_CAST(trunc(year) AS INTEGER) IS NOT NULL{keep}
"""


CLEAN_CATEGORIES_SQL = "\nUNION ALL\n".join(
    [
        _sheet("quantum_algorithms", "quantum", quantum=True),
        _sheet("serial_algorithms", "serial", serial=True),
        _sheet("parallel_algorithms", "parallel"),
    ]
)

_C = f"cats AS ({CLEAN_CATEGORIES_SQL})"

SERIAL_FILTER_SQL = f"""
SELECT row_id FROM (
  SELECT row_id, {_family('family_name', collapse=False)} AS family, {_num('year')} AS year,
         {_num('parallel')} AS parallel, {_num('quantum')} AS quantum
  FROM serial_algorithms)
WHERE family IS NOT NULL AND year IS NOT NULL AND TRY_CAST(trunc(year) AS INTEGER) IS NOT NULL
  AND parallel = 0 AND quantum IS DISTINCT FROM 1
"""

CATEGORY_SUMMARY_SQL = f"""
WITH {_C}
SELECT category, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (family, variation)) AS BIGINT) AS n_problems,
       CAST(count(DISTINCT family) AS BIGINT) AS n_families
FROM cats GROUP BY category
"""

BEST_BY_CATEGORY_SQL = f"""
WITH {_C}
SELECT family,
       min(time_class) FILTER (WHERE category = 'quantum') AS quantum,
       min(time_class) FILTER (WHERE category = 'serial') AS serial,
       min(time_class) FILTER (WHERE category = 'parallel') AS parallel
FROM cats WHERE time_class IS NOT NULL GROUP BY family
"""

ADVANTAGE_GAP_SQL = f"""
SELECT family, quantum, serial, parallel, least(serial, parallel) AS classical_best,
       least(serial, parallel) - quantum AS gap
FROM ({BEST_BY_CATEGORY_SQL})
WHERE quantum IS NOT NULL AND least(serial, parallel) IS NOT NULL
"""

_G = f"g AS ({ADVANTAGE_GAP_SQL})"

BEST_BY_FAMILY_REPORT_SQL = f"""
WITH {_G}, top AS (SELECT * FROM g ORDER BY gap DESC, family ASC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY quantum, family) AS INTEGER) AS rank,
       family, quantum, serial, parallel, classical_best, gap
FROM top
"""

NOTABLE_ADVANTAGE_SQL = f"""
WITH {_G}, top AS (SELECT * FROM g WHERE gap >= 1.5 ORDER BY gap DESC, family ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY gap DESC, family ASC) AS INTEGER) AS rank,
       family, classical_best, quantum, gap
FROM top
"""

BEST_PAIRS_REPORT_SQL = f"""
WITH {_G}, notable AS (SELECT family FROM g WHERE gap >= 1.5 ORDER BY gap DESC, family ASC LIMIT 10)
SELECT family, classical_best, quantum, gap, family IN (SELECT family FROM notable) AS is_notable
FROM g
"""

BEST_HISTOGRAM_REPORT_SQL = f"""
WITH {_G},
v AS (SELECT 'quantum' AS side, quantum AS value FROM g
      UNION ALL SELECT 'classical', classical_best FROM g),
b AS (SELECT side, CASE WHEN value = 9.5 THEN 17
                        ELSE CAST(floor((value - 1.0) / 0.5) AS INTEGER) + 1 END AS bin
      FROM v WHERE value >= 1.0 AND value <= 9.5),
axis AS (SELECT s.side, CAST(r.range AS INTEGER) AS bin
         FROM (VALUES ('quantum'), ('classical')) AS s(side), range(1, 18) AS r)
SELECT axis.side, axis.bin, 1.0 + 0.5 * (axis.bin - 1) AS bin_lo, 1.0 + 0.5 * axis.bin AS bin_hi,
       CAST(count(b.bin) AS BIGINT) AS n
FROM axis LEFT JOIN b ON b.side = axis.side AND b.bin = axis.bin
GROUP BY axis.side, axis.bin
"""

FAMILY_STATS_SQL = f"""
WITH {_C}
SELECT family, CAST(count(time_class) AS BIGINT) AS n, stddev_samp(time_class) AS std
FROM cats WHERE category = 'quantum' AND time_class IS NOT NULL
GROUP BY family HAVING count(time_class) >= 4
"""

TOP_STUDIED_FAMILIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, family ASC) AS INTEGER) AS rank, family, n
FROM (SELECT * FROM ({FAMILY_STATS_SQL}) ORDER BY n DESC, family ASC LIMIT 10)
"""


def _box(source: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} = q.{c}" for c in keys)
    return f"""
WITH {source},
q AS (SELECT {k}, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(time_class, 0.25) AS q1, quantile_cont(time_class, 0.5) AS median,
             quantile_cont(time_class, 0.75) AS q3
      FROM vals GROUP BY {k}),
w AS (SELECT {", ".join(f"q.{c}" for c in keys)}, q.n, q.q1, q.median, q.q3,
             least(min(v.time_class) FILTER (WHERE v.time_class >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_lo,
             greatest(max(v.time_class) FILTER (WHERE v.time_class <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_hi
      FROM q JOIN vals v ON {on}
      GROUP BY {", ".join(f"q.{c}" for c in keys)}, q.n, q.q1, q.median, q.q3)
SELECT {", ".join(f"w.{c}" for c in keys)}, w.n, w.whisker_lo, w.q1, w.median, w.q3, w.whisker_hi,
       CAST(count(*) FILTER (WHERE v.time_class < w.whisker_lo OR v.time_class > w.whisker_hi) AS BIGINT) AS n_outliers
FROM w JOIN vals v ON {on.replace('q.', 'w.')}
GROUP BY {", ".join(f"w.{c}" for c in keys)}, w.n, w.whisker_lo, w.q1, w.median, w.q3, w.whisker_hi
"""


FAMILY_BOX_STATS_SQL = _box(
    f"{_C}, vals AS (SELECT category, family, time_class FROM cats WHERE time_class IS NOT NULL)",
    ("category", "family"),
)

DISTRIBUTION_REPORT_SQL = _box(
    f"""{_C},
top AS (SELECT family FROM ({TOP_STUDIED_FAMILIES_SQL})),
vals AS (SELECT family, CASE WHEN category = 'quantum' THEN 'quantum' ELSE 'classical' END AS side,
                time_class
         FROM cats WHERE time_class IS NOT NULL AND family IN (SELECT family FROM top))""",
    ("family", "side"),
)


def _category_events(categories: tuple[str, ...]) -> str:
    w = "PARTITION BY category, family, variation ORDER BY year, row_id"
    listed = ", ".join(f"'{c}'" for c in categories)
    return f"""ev AS (
  SELECT category, year FROM (
    SELECT category, year, time_class,
           row_number() OVER ({w}) = 1 AS is_first,
           min(time_class) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM cats WHERE category IN ({listed}))
  WHERE NOT is_first AND time_class IS NOT NULL AND (prior IS NULL OR time_class < prior)
)"""


CUMULATIVE_REPORT_SQL = f"""
WITH {_C}, {_category_events(("quantum", "serial", "parallel"))},
c AS (SELECT category, year, count(*) AS n FROM ev WHERE year BETWEEN 1940 AND 2026 GROUP BY category, year),
axis AS (SELECT s.category, CAST(r.range AS INTEGER) AS year
         FROM (VALUES ('quantum'), ('serial'), ('parallel')) AS s(category), range(1940, 2027) AS r)
SELECT axis.category, axis.year, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY axis.category ORDER BY axis.year) AS BIGINT) AS cumulative
FROM axis LEFT JOIN c ON c.category = axis.category AND c.year = axis.year
"""

CLASSICAL_IMPROVEMENTS_PER_DECADE_SQL = f"""
WITH {_C}, {_category_events(("serial", "parallel"))},
c AS (SELECT category, {DECADE_OF_YEAR} AS period, count(*) AS n FROM ev GROUP BY ALL),
axis AS (SELECT s.category, d.period, d.label
         FROM (VALUES ('serial'), ('parallel')) AS s(category), ({DECADE_AXIS}) AS d)
SELECT axis.category, axis.period, axis.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM axis LEFT JOIN c ON c.category = axis.category AND c.period = axis.period
"""

MIN_SUPPORT_SQL = f"""
WITH {_C},
r AS (SELECT * FROM cats WHERE category = 'quantum' AND time_class IS NOT NULL AND space_class IS NOT NULL),
s AS (SELECT family, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY family HAVING count(*) >= 3)
SELECT r.row_id, r.family, s.n FROM r JOIN s ON s.family = r.family
"""

TRADEOFF_REPORT_SQL = f"""
WITH {_C},
r AS (SELECT * FROM cats WHERE category = 'quantum' AND time_class IS NOT NULL AND space_class IS NOT NULL),
s AS (SELECT family, CAST(count(*) AS BIGINT) AS n FROM r GROUP BY family HAVING count(*) >= 3)
SELECT r.row_id, r.family, s.n, r.time_class, r.space_class FROM r JOIN s ON s.family = r.family
"""


def _frontier(rows: str) -> str:
    w = "PARTITION BY category, family ORDER BY year, row_id"
    return f"""
SELECT category, family, CAST(row_number() OVER ({w}) AS INTEGER) AS seq, row_id, year, time_class, label
FROM (SELECT *, min(time_class) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
             {_label(None, 'variation')} AS label
      FROM {rows} WHERE time_class IS NOT NULL)
WHERE prior IS NULL OR time_class < prior
"""


RECORD_FRONTIER_SQL = f"WITH {_C}\n{_frontier('cats')}"


def _steps(frontier: str, extend_to: int = 2026) -> str:
    return f"""
WITH fr AS ({frontier}),
e AS (SELECT *, lag(time_class) OVER (PARTITION BY category, family ORDER BY seq) AS prev_y,
             lead(seq) OVER (PARTITION BY category, family ORDER BY seq) IS NULL AS is_last
      FROM fr)
SELECT category, family, CAST(2 * seq - 1 AS INTEGER) AS vertex,
       CASE WHEN seq = 1 THEN year - 1 ELSE year END AS x,
       CASE WHEN seq = 1 THEN time_class ELSE prev_y END AS y, false AS is_event, label
FROM e
UNION ALL
SELECT category, family, CAST(2 * seq AS INTEGER), year, time_class, true, label FROM e
UNION ALL
SELECT category, family, CAST(2 * seq + 1 AS INTEGER), {extend_to}, time_class, false, label FROM e WHERE is_last
"""


STEP_SERIES_SQL = f"""
WITH {_C}
SELECT category, family, vertex, x, y, is_event FROM ({_steps(_frontier('cats'))})
"""

_PRIORITY = (
    "('Integer Factoring', 0), ('Multiplication', 1), ('Sorting', 2), ('Linear System', 3), "
    "('Maximum Cardinality Matching', 4), ('Shortest-Path (Directed Graphs)', 5)"
)

SELECT_FAMILIES_SQL = f"""
WITH {_C},
qf AS (
  SELECT family FROM (
    SELECT family, time_class,
           min(time_class) OVER (PARTITION BY family ORDER BY year, row_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM cats WHERE category = 'quantum' AND time_class IS NOT NULL)
  WHERE prior IS NULL OR time_class < prior
),
cnt AS (SELECT family, CAST(greatest(count(*) - 1, 0) AS BIGINT) AS events FROM qf GROUP BY family),
pr AS (SELECT * FROM (VALUES {_PRIORITY}) AS t(family, prio)),
top AS (SELECT cnt.family, cnt.events, pr.prio FROM cnt LEFT JOIN pr ON pr.family = cnt.family
        ORDER BY pr.prio ASC NULLS LAST, cnt.events DESC, cnt.family ASC LIMIT 6)
SELECT CAST(row_number() OVER (ORDER BY prio ASC NULLS LAST, events DESC, family ASC) AS INTEGER) AS rank,
       family, events
FROM top
"""

RESOLVE_FAMILY_SQL = f"""
WITH {_C},
req AS (SELECT family AS requested, lower(family) AS name,
               lower(regexp_extract(family, '^{_WS}*({_NOT_WS}+)', 1)) AS word
        FROM ({SELECT_FAMILIES_SQL})),
fams AS (SELECT category, family, min(row_id) AS first_row FROM cats GROUP BY category, family),
cand AS (
  SELECT req.requested, fams.category, fams.family, 0 AS rk, fams.first_row
  FROM req JOIN fams ON lower(fams.family) = req.name
  UNION ALL
  SELECT req.requested, fams.category, fams.family, 1, fams.first_row
  FROM req JOIN fams ON req.word <> '' AND contains(lower(fams.family), req.word)
)
SELECT requested, category, arg_min(family, (rk, first_row)) AS family
FROM cand GROUP BY requested, category
"""

TIMELINE_REPORT_SQL = f"""
WITH {_C},
res AS ({RESOLVE_FAMILY_SQL.replace(f"WITH {_C},", "WITH", 1)}),
picked AS (SELECT cats.* FROM cats JOIN (SELECT DISTINCT category, family FROM res) rf
           ON rf.category = cats.category AND rf.family = cats.family),
st AS ({_steps(_frontier('picked'))})
SELECT res.requested, st.category, st.family, st.vertex, st.x, st.y, st.is_event,
       CASE WHEN st.is_event THEN st.label ELSE '' END AS label
FROM st JOIN res ON res.category = st.category AND res.family = st.family
"""

CATEGORY_RECORD_INTERVALS_SQL = f"""
WITH {_C}, fr AS ({_frontier('cats')})
SELECT * FROM (
  SELECT category, family, seq, row_id, year, time_class,
         lag(year) OVER (PARTITION BY category, family ORDER BY seq) AS previous_year,
         year - lag(year) OVER (PARTITION BY category, family ORDER BY seq) AS gap_years
  FROM fr)
WHERE seq > 1
"""
