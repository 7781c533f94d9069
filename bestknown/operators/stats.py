"""Distribution statistics: box plots, histograms, counts and spreads.

Exact quartiles are computed from a (group, value) -> count table that is
aggregated map-side first; its size is groups times distinct values, so a
hot group costs no more memory than a cold one. Whiskers and outliers come
from the same small table in one more aggregation, never from raw rows.

A continuous value may have as many distinct values as rows. With
``continuous=True`` quartiles are picked by rank from ranges of values, so that no
task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators.ordering import other_ranges, value_ranges
from bestknown.operators.skew import join_group_values

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value) -> w over non-NULL values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("w"))
    )


def ranked_quartiles(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact quartiles from a ``value_counts`` table of any size: keys, ``n``, ``n_values`` and ``_q``.

    Every value covers the positions from ``low`` to ``high`` of its group's
    sorted values. A quartile lies between the values at two neighbouring positions,
    which are picked where they are found. Keys must not be NULL.
    """
    ranged = value_ranges(counts, keys, value)
    within = [*keys, "_range"]
    others = other_ranges(ranged, keys, {"n": F.sum("w")}, {"_before": (F.sum("n"), True), "_all": (F.sum("n"), False)})
    own = Window.partitionBy(*within)
    up_to = F.sum("w").over(own.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.join(others, within, "left").select(
        *keys, F.col(value).cast("double").alias("v"), F.coalesce("_all", F.sum("w").over(own)).alias("n"),
        (F.coalesce("_before", F.lit(0)) + up_to - 1).alias("high"), (F.coalesce("_before", F.lit(0)) + up_to - F.col("w")).alias("low"),
    )
    picked, found = [], []
    for i, q in enumerate(QUARTILES):
        position = F.lit(q) * (F.col("n") - 1)
        for side, place in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            picked.append(F.max(F.when((F.col("low") <= place) & (place <= F.col("high")), F.col("v"))).alias(f"{side}_{i}"))
        share = position - F.floor(position)
        found.append(F.col(f"lo_{i}") + share * (F.col(f"hi_{i}") - F.col(f"lo_{i}")))
    per_group = placed.groupBy(*keys).agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("n_values"), *picked)
    return per_group.select(*keys, "n", "n_values", F.array(*found).alias("_q"))


def box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "time_class",
    whisker: float = presets.BOX_WHISKER_IQR,
    continuous: bool = False,
) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Quartiles interpolate linearly at position p(n - 1). The low whisker is
    the least value >= q1 - whisker * IQR, but never above q1; the high
    whisker the greatest value <= q3 + whisker * IQR, never below q3. Values
    beyond the whiskers are outliers, which are exactly the values beyond the
    fences q1 - whisker * IQR and q3 + whisker * IQR (no value lies between
    a fence and its whisker). Columns: keys, n, whisker_lo, q1, median, q3,
    whisker_hi, n_outliers.

    The quartiles are a window aggregate over each group's rows of the
    (group, value) -> count table, so the whiskers and outliers follow in
    one aggregation of that table, with no join back. Set ``continuous`` for
    many values per group (keys must not be NULL then).
    """
    counts = value_counts(df, keys, value)
    if continuous:
        quartiles = ranked_quartiles(counts, keys, value).drop("n").checkpoint()
        framed = join_group_values(counts, quartiles, keys, size="n_values", salt_of=value)
    else:
        quartiles = F.percentile(value, list(QUARTILES), F.col("w")).over(Window.partitionBy(*keys))
        framed = counts.select(*keys, value, "w", quartiles.alias("_q"))
    q1, median, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    lo_fence = q1 - F.lit(whisker) * (q3 - q1)
    hi_fence = q3 + F.lit(whisker) * (q3 - q1)
    v = F.col(value)
    per_group = framed.groupBy(*keys).agg(
        F.sum("w").cast("long").alias("n"),
        F.min(q1).alias("q1"),
        F.min(median).alias("median"),
        F.min(q3).alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("_hi"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("w")).otherwise(0))
        .cast("long")
        .alias("n_outliers"),
    )
    return per_group.select(
        *keys,
        "n",
        F.least("_lo", "q1").alias("whisker_lo"),
        "q1",
        "median",
        "q3",
        F.greatest("_hi", "q3").alias("whisker_hi"),
        "n_outliers",
    )


def approx_quartiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "time_class",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles per group from a mergeable sketch; n is exact.

    Each quartile is a value of the group whose rank is within about
    n / accuracy of the exact quartile's position.
    """
    rows = df.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, list(QUARTILES), accuracy)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        *keys,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def histogram_axis(
    spark: SparkSession,
    low: float = presets.HISTOGRAM_LOW,
    width: float = presets.HISTOGRAM_WIDTH,
    bins: int = presets.HISTOGRAM_BINS,
) -> DataFrame:
    """All bins as (bin, bin_lo, bin_hi); bin i covers [low + w(i-1), low + wi)."""
    return spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(low) + F.lit(width) * (F.col("id") - 1)).alias("bin_lo"),
        (F.lit(low) + F.lit(width) * F.col("id")).alias("bin_hi"),
    )


def histogram(
    df: DataFrame,
    value: str,
    low: float = presets.HISTOGRAM_LOW,
    width: float = presets.HISTOGRAM_WIDTH,
    bins: int = presets.HISTOGRAM_BINS,
    keys: Sequence[str] = (),
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Counts per equal-width bin, every bin present; the top edge is closed.

    Values outside [low, low + bins * width] are dropped. With ``keys`` (one
    column) and ``groups`` the axis is repeated for each listed group value.
    """
    high = low + width * bins
    v = F.col(value)
    bin_no = F.when(v == F.lit(high), F.lit(bins)).otherwise(
        F.floor((v - F.lit(low)) / F.lit(width)).cast("int") + 1
    )
    counts = (
        df.where(v.isNotNull() & (v >= low) & (v <= high))
        .groupBy(*keys, bin_no.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    axis = histogram_axis(df.sparkSession, low, width, bins)
    if keys:
        (key,) = keys
        axis = axis.select(F.explode(F.array(*[F.lit(g) for g in groups])).alias(key), "*")
    return axis.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def family_stats(
    df: DataFrame,
    value: str = "time_class",
    min_values: int = presets.FAMILY_STATS_MIN_VALUES,
    key: str = "family",
) -> DataFrame:
    """Count and sample standard deviation of the values per family, n >= min_values."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("n"), F.stddev_samp(value).alias("std"))
        .where(F.col("n") >= min_values)
    )


def top_studied(
    stats: DataFrame, k: int = presets.TOP_STUDIED_FAMILIES, key: str = "family"
) -> DataFrame:
    """The k families with most values, ties by name, ranked from 1."""
    order = [F.desc("n"), F.asc(key)]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, "n")


def table_summary(df: DataFrame, keys: Sequence[str] = presets.PROBLEM_KEYS, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct key tuples (a NULL part counts as a value) and distinct families, for each ``by``.

    Rows are counted per key tuple, tuples per family, then families, so no row
    is copied for a distinct count.
    """
    family = keys[0]
    problems = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n_rows"))
    families = problems.groupBy(*by, family).agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_problems"))
    return families.groupBy(*by).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_problems")), F.count(family).alias("n_families")
    )
