"""Gap-free period series: yearly windows and decade buckets.

A series has one row per period even when nothing happened in it. The axis
of periods is built from parameters (a year range or a bucket list), so its
size is fixed by the caller and never grows with the data; counts are
aggregated first and then aligned to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestknown import presets

BY_YEAR = "year"
BY_DECADE = "decade"


def bucket_of(year: str | Column, buckets=presets.DECADES) -> Column:
    """1-based position of the first bucket whose upper bound is >= year; NULL if none."""
    year = F.col(year) if isinstance(year, str) else year
    out = None
    for pos, (upper, _label) in enumerate(buckets, start=1):
        out = (F.when if out is None else out.when)(year <= F.lit(upper), F.lit(pos))
    return out


def period_axis(
    spark: SparkSession,
    by: str = BY_YEAR,
    first_year: int = presets.MIN_YEAR,
    last_year: int = presets.CUR_YEAR,
    buckets=presets.DECADES,
    groups: Sequence[str] | None = None,
    group_col: str = "category",
) -> DataFrame:
    """Every period as (period int, label string), optionally for each group value."""
    if by == BY_YEAR:
        axis = spark.range(first_year, last_year + 1).select(
            F.col("id").cast("int").alias("period"),
            F.col("id").cast("string").alias("label"),
        )
    elif by == BY_DECADE:
        axis = spark.createDataFrame(
            [(pos, label) for pos, (_u, label) in enumerate(buckets, start=1)],
            "period int, label string",
        )
    else:
        raise ValueError(f"unknown period kind {by!r}; use 'year' or 'decade'")
    if groups is not None:
        axis = axis.select(
            F.explode(F.array(*[F.lit(g) for g in groups])).alias(group_col), "*"
        )
    return axis


def period_of(
    by: str,
    year_col: str = "year",
    first_year: int = presets.MIN_YEAR,
    last_year: int = presets.CUR_YEAR,
    buckets=presets.DECADES,
) -> Column:
    """The period an event's year falls in, or NULL outside the series."""
    year = F.col(year_col)
    if by == BY_YEAR:
        return F.when(year.between(first_year, last_year), year.cast("int"))
    if by == BY_DECADE:
        return bucket_of(year, buckets)
    raise ValueError(f"unknown period kind {by!r}; use 'year' or 'decade'")


def count_per_period(
    events: DataFrame,
    by: str = BY_YEAR,
    distinct: Sequence[str] | None = None,
    year_col: str = "year",
    first_year: int = presets.MIN_YEAR,
    last_year: int = presets.CUR_YEAR,
    buckets=presets.DECADES,
    groups: Sequence[str] | None = None,
    group_col: str = "category",
) -> DataFrame:
    """Events per period, zero-filled over the whole axis.

    ``distinct`` counts distinct tuples of those columns (rows with a NULL in
    any of them are ignored) instead of rows. With ``groups`` the series is
    computed per value of ``group_col`` and every listed value gets a full axis.
    """
    spark = events.sparkSession
    grouping = [group_col] if groups is not None else []
    n = (
        F.count_distinct(*[F.col(c) for c in distinct])
        if distinct
        else F.count(F.lit(1))
    )
    counts = (
        events.select(*grouping, *(distinct or []), period_of(by, year_col, first_year, last_year, buckets).alias("period"))
        .where(F.col("period").isNotNull())
        .groupBy(*grouping, "period")
        .agg(n.alias("n"))
    )
    axis = period_axis(spark, by, first_year, last_year, buckets, groups, group_col)
    return axis.join(counts, [*grouping, "period"], "left").select(
        *grouping,
        "period",
        "label",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def with_running_total(
    series: DataFrame,
    value: str = "n",
    name: str = "cumulative",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Running sum of ``value`` over the periods in order (per partition)."""
    w = (
        Window.partitionBy(*partition)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumn(name, F.sum(value).over(w).cast("long"))


def with_share(series: DataFrame, total: Column, value: str = "n", name: str = "pct") -> DataFrame:
    """Percentage ``value / max(total, 1) * 100``; ``total`` is a scalar column."""
    return series.withColumn(
        name, F.col(value) / F.greatest(total, F.lit(1)) * F.lit(100.0)
    )


def series_totals(series: DataFrame, value: str = "n", pct: str | None = None) -> DataFrame:
    """Total and peak of a series (and the peak percentage when ``pct`` is given)."""
    aggs = [
        F.sum(value).cast("long").alias("total"),
        F.max(value).cast("long").alias("peak"),
        (F.max(pct) if pct else F.lit(None).cast("double")).alias("peak_pct"),
    ]
    return series.agg(*aggs)
