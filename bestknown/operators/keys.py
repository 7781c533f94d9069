"""Problem keys: restriction to known problems, coverage and name matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestknown import presets

_FIRST_WORD = r"^\p{IsWhite_Space}*(\P{IsWhite_Space}+)"


def restrict_to_known(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str] = presets.PROBLEM_KEYS
) -> DataFrame:
    """Fact rows whose key occurs in the dimension, each once (a semi-join).

    Matching is exact and case-sensitive; repeated dimension keys add no
    copies. Spark broadcasts the dimension when its measured size allows and
    otherwise shuffles both sides, splitting skewed partitions adaptively.
    """
    return facts.join(dimension.select(*on), list(on), "left_semi").select(*facts.columns)


def distinct_keys(df: DataFrame, keys: Sequence[str] = presets.PROBLEM_KEYS) -> DataFrame:
    """Distinct key tuples."""
    return df.select(*keys).distinct()


def listed_keys(df: DataFrame, keys: Sequence[str] = presets.PROBLEM_KEYS) -> DataFrame:
    """Distinct key tuples with ``n_listed``, the number of rows carrying each."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_listed"))


def key_coverage(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """How many distinct fact keys the dimension knows, at problem and family level.

    Columns: level ('problem' or 'family'), matched, total.
    """
    out = None
    for level, keys in (("problem", presets.PROBLEM_KEYS), ("family", presets.FAMILY_KEYS)):
        fact_keys = distinct_keys(facts, keys)
        known = fact_keys.join(dimension.select(*keys), list(keys), "left_semi")
        row = fact_keys.agg(F.count(F.lit(1)).alias("total")).select(
            F.lit(level).alias("level"),
            known.select(F.count(F.lit(1))).scalar().alias("matched"),
            "total",
        )
        out = row if out is None else out.unionByName(row)
    return out


def family_filter(df: DataFrame, name: str, col: str = "family") -> DataFrame:
    """Rows whose family equals ``name`` ignoring case; no other matching."""
    return df.where(F.lower(F.col(col)) == F.lit(name.lower()))


def family_first_rows(rows: DataFrame) -> DataFrame:
    """(category, family, first_row): each family's least row_id per category."""
    return rows.groupBy("category", "family").agg(F.min("row_id").alias("first_row"))


def resolve_family(
    requests: DataFrame, rows: DataFrame | None = None, families: DataFrame | None = None
) -> DataFrame:
    """Match each requested family name to one family per category.

    For each (requested, category): the family equal to the name ignoring
    case; otherwise, among families containing the name's first word
    (ignoring case, plain text), the family of the matching row with the
    least row_id. No row when nothing matches.

    ``requests`` has one column ``requested``; it is a short list chosen by a
    user or by a top-n selection, so it is broadcast and each family is
    tested against it in one pass over the (category, family) table. Pass
    either the rows or their ``family_first_rows`` table.
    """
    if families is None:
        families = family_first_rows(rows)
    req = F.broadcast(
        requests.select(
            "requested",
            F.lower("requested").alias("_name"),
            F.lower(F.regexp_extract("requested", _FIRST_WORD, 1)).alias("_word"),
        )
    )
    fam_lc = F.lower(F.col("family"))
    exact = families.join(req, fam_lc == F.col("_name")).select(
        "requested", "category", "family", F.lit(0).alias("_rank"), "first_row"
    )
    loose = families.join(
        req, (F.col("_word") != "") & fam_lc.contains(F.col("_word"))
    ).select("requested", "category", "family", F.lit(1).alias("_rank"), "first_row")
    best = exact.unionByName(loose).groupBy("requested", "category").agg(
        F.min(F.struct("_rank", "first_row", "family")).alias("_pick")
    )
    return best.select("requested", "category", F.col("_pick.family").alias("family"))
