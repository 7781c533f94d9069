"""Questions about complexity expressions: open problems, and classes that disagree with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.growth import growth, growth_struct

KEYS = list(presets.PROBLEM_KEYS)


def _slowest(text: str) -> Column:
    """The slowest-growing text with its growth; of texts that grow alike, the first."""
    return F.min(F.when(F.col(f"_{text}").isNotNull(), F.struct(F.col(f"_{text}").alias("growth"), F.col(text).alias("text"))))


def _fastest(text: str) -> Column:
    """The fastest-growing text with its growth; of texts that grow alike, the first."""
    g = F.col(f"_{text}")
    falling = F.struct(*((0 - g[name]).alias(name) for name in ("exponential", "power", "logs")))
    return F.min(F.when(g.isNotNull(), F.struct(falling.alias("falling"), F.col(text).alias("text"), g.alias("growth"))))


def open_problems(algorithms: DataFrame, problems: DataFrame) -> DataFrame:
    """Per listed problem its best-known bounds, whether they meet, and whether quantum beats the upper one.

    ``status`` is 'settled' if upper and lower bound grow alike, 'open' if the upper
    one grows faster, 'conflict' if it grows slower and 'unknown' if either is
    missing or not understood. The algorithms are reduced to distinct
    expressions per problem before any is parsed.
    """
    bounds = (
        problems.select(*KEYS, "upper_bound", "lower_bound")
        .withColumns({f"_{c}": growth(c) for c in ("upper_bound", "lower_bound")})
        .groupBy(KEYS)
        .agg(_slowest("upper_bound").alias("upper"), _fastest("lower_bound").alias("lower"))
    )
    quantum = (
        algorithms.select(*KEYS, "time_expr").distinct()
        .withColumn("_time_expr", growth("time_expr"))
        .groupBy(KEYS)
        .agg(_slowest("time_expr").alias("quantum"))
    )
    upper, lower = F.col("upper.growth"), F.col("lower.growth")
    status = (
        F.when(upper.isNull() | lower.isNull(), "unknown").when(upper == lower, "settled").when(upper > lower, "open").otherwise("conflict")
    )
    return bounds.join(quantum, KEYS, "left").select(
        *KEYS,
        F.col("upper.text").alias("upper"),
        F.col("lower.text").alias("lower"),
        F.col("quantum.text").alias("quantum"),
        status.alias("status"),
        (F.col("quantum.growth") < upper).alias("quantum_ahead"),
    )


def classes_from_expressions(algorithms: DataFrame, classes: dict[int, tuple] = presets.CLASS_GROWTH) -> DataFrame:
    """Each row's time class beside the classes between which its expression grows.

    ``class_lo`` and ``class_hi`` are the nearest classes that grow no faster and no
    slower. ``filled_class`` supplies a missing class where both are the same.
    ``verdict`` is 'agrees' or 'differs', 'missing' without a class and 'unclear' without an
    expression that is understood.
    """
    g = F.col("_growth")
    codes = F.array(*(F.struct(growth_struct(*rates).alias("growth"), F.lit(code).alias("code")) for code, rates in classes.items()))
    lo = F.array_max(F.transform(F.filter(codes, lambda c: c["growth"] <= g), lambda c: c["code"]))
    hi = F.array_min(F.transform(F.filter(codes, lambda c: c["growth"] >= g), lambda c: c["code"]))
    known, fits = F.col("time_class"), F.col("time_class") >= F.col("class_lo")
    verdict = (
        F.when(F.col("class_lo").isNull(), "unclear")
        .when(known.isNull(), "missing")
        .when(fits & F.coalesce(known <= F.col("class_hi"), F.lit(True)), "agrees")
        .otherwise("differs")
    )
    exact = F.when(F.col("class_lo") == F.col("class_hi"), F.col("class_lo").cast("double"))
    # Few expressions are distinct, but joining them back would shuffle every row.
    return (
        algorithms.select("row_id", "time_class", growth("time_expr").alias("_growth"))
        .select("row_id", "time_class", F.when(g.isNotNull(), lo).alias("class_lo"), F.when(g.isNotNull(), hi).alias("class_hi"))
        .select("row_id", "time_class", "class_lo", "class_hi", F.coalesce("time_class", exact).alias("filled_class"), verdict.alias("verdict"))
    )
