"""Jobs over the algorithm and problem sheets (the primary profile).

Each job takes a Spark session and the folder holding the raw Parquet
tables, and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.labels import class_label as class_label_of
from bestknown.functions.labels import event_label as event_label_of
from bestknown.functions.numbers import parse_number
from bestknown.functions.text import normalize_family as normalize_family_of
from bestknown.operators import cleaning, keys, periods, records, stats
from bestknown.plans import bounds, insights, papers, primary
from bestknown.sources.sheets import read_algorithms, read_problems


def clean_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed algorithm rows with the canonical family key."""
    return cleaning.clean_algorithms(read_algorithms(spark, tables_dir))


def clean_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned problem dimension rows keyed by (family, variation)."""
    return cleaning.clean_problems(read_problems(spark, tables_dir))


def normalize_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw family spelling with its canonical key."""
    raw = read_algorithms(spark, tables_dir).select(F.col("family_name").alias("raw_family"))
    return (
        raw.where(F.col("raw_family").isNotNull())
        .distinct()
        .select("raw_family", normalize_family_of("raw_family").alias("family"))
    )


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw time class cell parsed to a number or NULL."""
    raw = read_algorithms(spark, tables_dir)
    return raw.select(
        "row_id", F.col("time_class").alias("raw"), parse_number("time_class").alias("time_class")
    )


def exclude_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped by the not-looked-at sentinel, and rows kept with and without a flag."""
    looked = parse_number(F.col("looked_at"))
    outcome = (
        F.when(looked.isNull(), "kept_null")
        .when(looked.isin(*presets.EXCLUDED_LOOKED_AT), "dropped")
        .otherwise("kept")
    )
    counts = read_algorithms(spark, tables_dir).groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    axis = spark.createDataFrame([("dropped",), ("kept",), ("kept_null",)], "outcome string")
    return axis.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def restrict_to_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned algorithms whose problem appears in the cleaned problem sheet."""
    return keys.restrict_to_known(
        clean_algorithms(spark, tables_dir), clean_problems(spark, tables_dir)
    )


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct algorithm keys known to the problem sheet, at problem and family level."""
    return keys.key_coverage(
        clean_algorithms(spark, tables_dir), clean_problems(spark, tables_dir)
    )


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct problems and distinct families of both cleaned tables."""
    alg = stats.table_summary(clean_algorithms(spark, tables_dir))
    prob = stats.table_summary(clean_problems(spark, tables_dir))
    return alg.select(F.lit("algorithms").alias("table_name"), "*").unionByName(
        prob.select(F.lit("problems").alias("table_name"), "*")
    )


def problem_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct problem keys of the problem sheet with how often each is listed."""
    return keys.listed_keys(clean_problems(spark, tables_dir))


def class_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned algorithm's time class with its complexity name."""
    return clean_algorithms(spark, tables_dir).select(
        "row_id", "time_class", class_label_of("time_class").alias("label")
    )


def event_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned algorithm's short record-event label."""
    return clean_algorithms(spark, tables_dir).select(
        "row_id", event_label_of("algorithm", "variation").alias("label")
    )


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned time classes in 17 half-class bins, every bin present."""
    return stats.histogram(clean_algorithms(spark, tables_dir), "time_class")


def family_filter(
    spark: SparkSession, tables_dir: str, name: str = presets.DEFAULT_FILTER_FAMILY
) -> DataFrame:
    """One family's cleaned rows, matched by name ignoring case."""
    return keys.family_filter(clean_algorithms(spark, tables_dir), name)


def mark_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned algorithm flagged as first and as a strict time-class record."""
    alg = clean_algorithms(spark, tables_dir).select(
        "row_id", "family", "variation", "year", "time_class"
    )
    return records.mark_improvements(alg, unique_rows=True).select(
        "row_id", "family", "variation", "year", "time_class", "is_first", "is_improvement"
    )


def mark_space_improvements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned algorithm flagged as first and as a strict space-class record."""
    alg = clean_algorithms(spark, tables_dir).select(
        "row_id", "family", "variation", "year", "space_class"
    )
    return records.mark_improvements(alg, metric="space_class", unique_rows=True).select(
        "row_id", "family", "variation", "year", "space_class", "is_first", "is_improvement"
    )


def improvement_events(
    spark: SparkSession, tables_dir: str, include_first: bool = False
) -> DataFrame:
    """Strict improvements of best-known time class, firsts left out by default."""
    events = records.improvement_events(
        clean_algorithms(spark, tables_dir), include_first=include_first
    )
    return events.select("row_id", "family", "variation", "year", "time_class")


def first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year each problem first appears."""
    return records.first_year(clean_algorithms(spark, tables_dir))


def first_year_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year each family first appears."""
    return records.first_year(clean_algorithms(spark, tables_dir), presets.FAMILY_KEYS)


def current_best_per_problem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each problem's best time class, the year it was first reached and its row count."""
    return records.current_best(clean_algorithms(spark, tables_dir))


def problem_progression_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each problem's rows, first year, improvements and last improvement year."""
    return records.progression_summary(clean_algorithms(spark, tables_dir))


def space_improvements_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict space-class improvements per decade."""
    return primary.improvements_report(
        clean_algorithms(spark, tables_dir), bin_by=periods.BY_DECADE, metric="space_class"
    )


def space_improvements_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict space-class improvements per year, 1980-2026."""
    return primary.improvements_report(clean_algorithms(spark, tables_dir), metric="space_class")


def problems_introduced_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems first tackled per year, 1980-2026."""
    return primary.introductions_report(clean_algorithms(spark, tables_dir))


def problems_introduced_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems first tackled per decade."""
    return primary.introductions_report(clean_algorithms(spark, tables_dir), bin_by="decade")


def families_introduced_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families first tackled per year, 1980-2026."""
    return primary.introductions_report(clean_algorithms(spark, tables_dir), by="family")


def families_introduced_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families first tackled per decade."""
    return primary.introductions_report(
        clean_algorithms(spark, tables_dir), by="family", bin_by="decade"
    )


def known_problems_introduced_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems first tackled per year, among problems listed in the problem sheet."""
    return primary.introductions_report(
        clean_algorithms(spark, tables_dir),
        clean_problems(spark, tables_dir),
        restrict_to_problems=True,
    )


def cumulative_problems_introduced_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems first tackled per year with a running total."""
    return primary.introductions_report(clean_algorithms(spark, tables_dir), show_cumulative=True)


def improvements_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict time-class improvement events per year, 1980-2026."""
    return primary.improvements_report(clean_algorithms(spark, tables_dir))


def improvements_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict time-class improvement events per decade."""
    return primary.improvements_report(clean_algorithms(spark, tables_dir), bin_by="decade")


def improvements_with_firsts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement events per year, first entries included."""
    return primary.improvements_report(clean_algorithms(spark, tables_dir), include_first=True)


def known_improvements_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement events per decade over problems listed in the problem sheet."""
    return primary.improvements_report(
        clean_algorithms(spark, tables_dir),
        clean_problems(spark, tables_dir),
        bin_by="decade",
        restrict_to_problems=True,
    )


def cumulative_improvements_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement events per decade with a running total."""
    return primary.improvements_report(
        clean_algorithms(spark, tables_dir), bin_by="decade", show_cumulative=True
    )


def families_improved_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families with a strict improvement per year, 1980-2026."""
    return primary.family_improvements_report(clean_algorithms(spark, tables_dir))


def families_improved_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families with a strict improvement per decade."""
    return primary.family_improvements_report(clean_algorithms(spark, tables_dir), bin_by="decade")


def family_improvement_share_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all families with a strict improvement per year."""
    return primary.family_improvements_report(clean_algorithms(spark, tables_dir), as_fraction=True)


def family_improvement_share_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all families with a strict improvement per decade."""
    return primary.family_improvements_report(
        clean_algorithms(spark, tables_dir), bin_by="decade", as_fraction=True
    )


def known_family_improvement_share_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of families with a strict improvement per decade, problems in the problem sheet only.

    Both the improving families and the families they are a share of are
    taken from the problems the problem sheet lists.
    """
    return primary.family_improvements_report(
        clean_algorithms(spark, tables_dir),
        clean_problems(spark, tables_dir),
        bin_by="decade",
        as_fraction=True,
        restrict_to_problems=True,
    )


def cumulative_families_improved_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families with a strict improvement per year, with a running total."""
    return primary.family_improvements_report(
        clean_algorithms(spark, tables_dir), show_cumulative=True
    )


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and peak of each of the ten default period reports."""
    return primary.report_totals(
        primary.default_period_reports(clean_algorithms(spark, tables_dir))
    )


def family_progression_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's history with variations pooled: rows, first year, records, best class.

    Records are judged per family over all its variations (the first row of
    the family is not counted); ``best_class`` is the least time class.
    """
    summary = records.progression_summary(
        clean_algorithms(spark, tables_dir), keys=presets.FAMILY_KEYS, best_name="best_class"
    )
    return summary.select(
        "family",
        "n_rows",
        "first_year",
        F.col("n_improvements").alias("n_records"),
        F.col("last_improvement_year").alias("last_record_year"),
        "best_class",
    )


def record_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years each problem waited between successive improvements of its time class."""
    return records.record_intervals(clean_algorithms(spark, tables_dir)).select(
        "row_id", "family", "variation", "year", "time_class", "previous_year", "gap_years"
    )


def improvement_magnitude_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much strict improvements lower the best-known time class, in total and on average per decade."""
    drops = records.record_drops(clean_algorithms(spark, tables_dir), presets.PROBLEM_KEYS, "time_class")
    sums = drops.groupBy(periods.period_of("decade").alias("period")).agg(
        F.count("*").alias("n"), F.sum("drop").alias("total_drop"), F.avg("drop").alias("mean_drop")
    )
    return periods.period_axis(spark, "decade").join(sums, "period", "left").select(
        "period", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("total_drop", F.lit(0.0)).alias("total_drop"), "mean_drop"
    )


def unlisted_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems that the problem sheet lacks, with the closest variation it lists for the family."""
    return insights.unlisted_problems(clean_algorithms(spark, tables_dir), clean_problems(spark, tables_dir))


def domain_progress_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvements and improved problems per problem domain and decade."""
    return insights.domain_progress(clean_algorithms(spark, tables_dir), clean_problems(spark, tables_dir))


def author_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors with their algorithms, improvements and best-known results still held."""
    return insights.author_records(clean_algorithms(spark, tables_dir))


def open_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed problems are settled or open, and where quantum algorithms beat the upper bound."""
    return bounds.open_problems(clean_algorithms(spark, tables_dir), clean_problems(spark, tables_dir))


def classes_from_expressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time class checked against its complexity expression, and supplied where it is missing."""
    return bounds.classes_from_expressions(clean_algorithms(spark, tables_dir))


def paper_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, merged from entries that share an identifier, with their improvements and best-known results still held."""
    return papers.paper_records(clean_algorithms(spark, tables_dir))
