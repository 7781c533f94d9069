"""Jobs over the quantum, serial and parallel sheets (the comparison profile).

Each job takes a Spark session and the folder holding the raw Parquet
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bestknown.operators import cleaning, compare
from bestknown.plans import comparison
from bestknown.sources.sheets import read_algorithms, read_parallel, read_serial


def clean_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sheets cleaned into one long table tagged by category."""
    return cleaning.clean_categories(
        read_algorithms(spark, tables_dir),
        read_serial(spark, tables_dir),
        read_parallel(spark, tables_dir),
    )


def serial_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids of serial algorithms that are neither parallel nor quantum."""
    candidates = cleaning.serial_candidates(read_serial(spark, tables_dir))
    return cleaning.serial_filter(candidates).select("row_id")


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct problems and distinct families per category."""
    return comparison.category_summary(clean_categories(spark, tables_dir))


def best_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best time class of each family in each category, side by side."""
    return compare.best_by_category(clean_categories(spark, tables_dir))


def advantage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's best quantum class against its best classical class."""
    return comparison.gaps(clean_categories(spark, tables_dir))


def best_by_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty families with the largest quantum advantage gap."""
    return comparison.best_by_family_report(clean_categories(spark, tables_dir))


def notable_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten families where quantum wins by at least one and a half classes."""
    return comparison.notable_advantage(clean_categories(spark, tables_dir))


def best_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best classical and quantum class per family, notable advantages flagged."""
    return comparison.best_pairs_report(clean_categories(spark, tables_dir))


def best_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of best quantum and best classical class over shared families."""
    return comparison.best_histogram_report(clean_categories(spark, tables_dir))


def family_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and spread of quantum time classes for families with four or more."""
    return comparison.family_stats(clean_categories(spark, tables_dir))


def top_studied_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantum families ranked by number of time classes."""
    return comparison.top_studied_families(clean_categories(spark, tables_dir))


def distribution_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of quantum and classical classes of the most studied families."""
    return comparison.distribution_report(clean_categories(spark, tables_dir))


def family_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of time classes for every family in every category."""
    return comparison.family_box_stats(clean_categories(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of time classes for every family in every category."""
    return comparison.approx_box_stats(clean_categories(spark, tables_dir))


def cumulative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of improvements per category and year, 1940-2026."""
    return comparison.cumulative_report(clean_categories(spark, tables_dir))


def classical_improvements_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement events per decade for serial and parallel algorithms."""
    return comparison.classical_improvements_per_decade(clean_categories(spark, tables_dir))


def min_support(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Quantum rows of families with at least k rows having time and space class."""
    cats = clean_categories(spark, tables_dir)
    quantum = cats.where(cats.category == "quantum")
    return compare.min_support(quantum, k).select("row_id", "family", "n")


def tradeoff_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and space class of quantum algorithms of well-supported families."""
    return comparison.tradeoff_report(clean_categories(spark, tables_dir))


def record_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict record events per family and category, variations pooled."""
    return comparison.record_frontier(clean_categories(spark, tables_dir))


def step_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-line vertices of best-known class per family and category."""
    return comparison.step_series(clean_categories(spark, tables_dir))


def select_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families to draw on the timeline."""
    return comparison.select_families(clean_categories(spark, tables_dir))


def resolve_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selected family name matched to one family per category."""
    return comparison.resolve_family(clean_categories(spark, tables_dir))


def timeline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step lines of best-known class over time per category for the selected families."""
    return comparison.timeline_report(clean_categories(spark, tables_dir))


def category_record_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years between successive records per family in each category."""
    return comparison.category_record_intervals(clean_categories(spark, tables_dir))


def tradeoff_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quantum family's unbeaten pairs of time and space class."""
    return comparison.tradeoff_frontier(clean_categories(spark, tables_dir))


def advantage_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families where quantum leads, ties or trails the best classical class, per year 1940-2026."""
    return comparison.advantage_over_time(clean_categories(spark, tables_dir))
