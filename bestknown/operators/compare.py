"""Comparing categories: best class per family, advantage gaps and rankings.

All of these start from one aggregation per family (combined map-side), so
the work after it is proportional to the number of families, not rows.
Rankings sort after a limit, so only the top rows are ever ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators.skew import join_group_values
from bestknown.session import checkpoint_root


def best_by_category(
    df: DataFrame,
    categories: Sequence[str] = presets.CATEGORIES,
    metric: str = "time_class",
    key: str = "family",
) -> DataFrame:
    """Least metric of each family in each category, one column per category.

    One row per family with a value in at least one category; NULL where a
    category has none.
    """
    rows = df.where(F.col(metric).isNotNull() & F.col("category").isin(*categories))
    return rows.groupBy(key).pivot("category", list(categories)).agg(F.min(metric))


def advantage_gap(best: DataFrame) -> DataFrame:
    """Best classical class (lesser of serial and parallel) against quantum.

    ``gap = classical_best - quantum``, positive when quantum is better. Only
    families with both a quantum and a classical value are kept.
    """
    classical = F.least("serial", "parallel")
    return (
        best.select(
            "family",
            "quantum",
            "serial",
            "parallel",
            classical.alias("classical_best"),
            (classical - F.col("quantum")).alias("gap"),
        )
        .where(F.col("gap").isNotNull())
    )


def _ranked(df: DataFrame, order, columns) -> DataFrame:
    """Add ``rank`` 1.. in ``order``; only for inputs already cut to a few rows."""
    return df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_gap(
    gaps: DataFrame, k: int = presets.TOP_GAP_FAMILIES
) -> DataFrame:
    """The k largest gaps (negative ones too, ties by family), ranked by quantum then family."""
    top = gaps.orderBy(F.desc("gap"), F.asc("family")).limit(k)
    return _ranked(
        top,
        [F.asc("quantum"), F.asc("family")],
        ["family", "quantum", "serial", "parallel", "classical_best", "gap"],
    )


def notable_advantage(
    gaps: DataFrame,
    threshold: float = presets.NOTABLE_GAP,
    k: int = presets.NOTABLE_FAMILIES,
) -> DataFrame:
    """Up to k families with gap >= threshold, largest first, ties by family."""
    order = [F.desc("gap"), F.asc("family")]
    top = gaps.where(F.col("gap") >= threshold).orderBy(*order).limit(k)
    return _ranked(top, order, ["family", "classical_best", "quantum", "gap"])


def best_pairs(
    gaps: DataFrame,
    threshold: float = presets.NOTABLE_GAP,
    k: int = presets.NOTABLE_FAMILIES,
) -> DataFrame:
    """Every gap row with ``is_notable`` set for the families notable_advantage lists."""
    notable = notable_advantage(gaps, threshold, k).select(
        "family", F.lit(True).alias("is_notable")
    )
    # At most k rows: broadcasting them is bounded by the parameter.
    return gaps.join(F.broadcast(notable), "family", "left").select(
        "family",
        "classical_best",
        "quantum",
        "gap",
        F.coalesce("is_notable", F.lit(False)).alias("is_notable"),
    )


def min_support(
    df: DataFrame,
    k: int = presets.TRADEOFF_MIN_ROWS,
    required: Sequence[str] = ("time_class", "space_class"),
    key: str = "family",
) -> DataFrame:
    """Rows having every ``required`` value, of families with at least k such rows.

    ``n`` is the family's count of such rows. The counts are written to the
    checkpoint folder and joined back so that a family holding most rows is
    split over tasks.
    """
    rows = df.dropna(subset=list(required))
    checkpoint_root(df.sparkSession)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).checkpoint()
    return join_group_values(rows, sizes, [key])


def union_categories(*frames: DataFrame) -> DataFrame:
    """Bag union of category frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
