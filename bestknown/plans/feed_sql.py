"""What the jobs over the live sheet return, stated as DuckDB SQL over ``sheet_feed``."""

from __future__ import annotations

from bestknown.plans.catalog_sql import _family, _num, _text

_ENTRIES = f"""
counting AS (
  SELECT * FROM sheet_feed QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC, delivery_id DESC) = 1
), parsed AS (
  SELECT entry_id, revision, {_text('family_name')} AS raw_family, {_text('variation')} AS variation, {_text('algorithm_name')} AS algorithm,
         TRY_CAST(trunc({_num('year')}) AS INTEGER) AS year, {_num('time_class')} AS time_class, {_num('gate_count')} AS gate_count
  FROM counting WHERE action <> 'withdraw' AND NOT coalesce({_num('looked_at')} = 0.001, false)
), entries AS (
  SELECT entry_id, revision, {_family('raw_family')} AS family, coalesce(variation, {_family('raw_family')}) AS variation, algorithm, year, time_class, gate_count
  FROM parsed WHERE raw_family IS NOT NULL AND year IS NOT NULL
)"""

LIVE_CATALOGUE_SQL = f"""
WITH {_ENTRIES}, ordered AS (
  SELECT *, row_number() OVER w = 1 AS is_first, min(time_class) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM entries WINDOW w AS (PARTITION BY family, variation ORDER BY year, entry_id)
)
SELECT entry_id, revision, family, variation, algorithm, year, time_class, is_first,
       is_first OR coalesce(time_class < coalesce(best, 'infinity'::DOUBLE), false) AS is_improvement
FROM ordered
"""


def _quartile(p: float) -> str:
    """The value at position p(n - 1) of the sorted list ``v``, interpolated from the lower neighbour.

    ``quantile_cont`` weighs both neighbours instead, which can differ in the last digit.
    """
    at = f"({p} * (n - 1))::DOUBLE"
    low, high = f"v[floor({at})::BIGINT + 1]", f"v[ceil({at})::BIGINT + 1]"
    return f"{low} + ({at} - floor({at})) * ({high} - {low})"


GATE_COUNT_PROGRESS_SQL = f"""
WITH {_ENTRIES}, ordered AS (
  SELECT *, row_number() OVER w AS place, min(gate_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM entries WHERE gate_count IS NOT NULL WINDOW w AS (PARTITION BY family ORDER BY year, entry_id)
), families AS (
  SELECT family, count(*) AS n, list(gate_count ORDER BY gate_count) AS v,
         max(gate_count) FILTER (place = 1) AS first_count, min(gate_count) AS best_count,
         count(*) FILTER (gate_count < best) AS n_records, max(year) FILTER (gate_count < best) AS last_record_year
  FROM ordered GROUP BY family
)
SELECT family, n, {_quartile(0.25)} AS q1, {_quartile(0.5)} AS median, {_quartile(0.75)} AS q3,
       first_count, best_count, n_records, last_record_year
FROM families
"""
