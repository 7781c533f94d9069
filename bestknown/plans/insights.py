"""Questions that join several views of the catalogue: problems, domains, authors.

All take cleaned tables. Each reduces the algorithm rows to one row per
problem and value before anything is ordered or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.functions.text import strip_ws
from bestknown.operators import periods, records
from bestknown.operators.closest import closest_listed

KEYS = list(presets.PROBLEM_KEYS)


def unlisted_problems(algorithms: DataFrame, problems: DataFrame) -> DataFrame:
    """Problems that the problem sheet lacks, each with the closest variation listed for its family.

    ``edits`` counts the single-character changes between the two variations,
    case ignored; ties go to the variation that sorts first. Both it and
    ``suggestion`` are NULL when the family is not listed.
    """
    listed = problems.select(KEYS).distinct()
    unlisted = algorithms.groupBy(KEYS).agg(F.count("*").alias("n_rows")).join(listed, KEYS, "left_anti")
    return closest_listed(unlisted, listed, "family", "variation").select(
        *KEYS, "n_rows", F.col("edits").isNotNull().alias("family_listed"), "suggestion", "edits"
    )


def domain_progress(algorithms: DataFrame, problems: DataFrame, buckets=presets.DECADES) -> DataFrame:
    """Improvements and improved problems per domain and decade, every decade present.

    A problem's domain is that of its first row in the problem sheet that has
    one, or '' without any.
    """
    domains = problems.where("domain is not null").groupBy(KEYS).agg(F.min(F.struct("row_id", "domain")).alias("listed"))
    # Every problem has exactly one first row among its events, so no problem is missing here.
    events = records.progression_events(algorithms)
    period = periods.bucket_of("year", buckets)
    n_in = {place: F.count_if(~F.col("is_first") & (period == place)) for place in range(1, len(buckets) + 1)}
    per_problem = events.groupBy(KEYS).agg(*(n.alias(f"n_{place}") for place, n in n_in.items()))
    per_domain = (
        per_problem.join(domains, KEYS, "left")
        .groupBy(F.coalesce("listed.domain", F.lit("")).alias("domain"))
        .agg(
            F.array(
                *(
                    F.struct(
                        F.lit(place).alias("period"),
                        F.lit(label).alias("label"),
                        F.sum(f"n_{place}").alias("n_events"),
                        F.count_if(F.col(f"n_{place}") > 0).alias("n_problems"),
                    )
                    for place, (_last_year, label) in enumerate(buckets, start=1)
                )
            ).alias("periods")
        )
    )
    return per_domain.select("domain", F.inline("periods"))


def author_records(algorithms: DataFrame) -> DataFrame:
    """Per author: algorithms, improvements made, best-known results still held, first and last year.

    Names are separated by commas; every co-author gets full credit.
    Improvements are judged over all rows, also those without authors.
    """
    best = F.min("time_class").over(Window.partitionBy(KEYS))
    credits = (
        records.progression_events(algorithms)
        .select(
            "row_id",
            (~F.col("is_first")).cast("int").alias("improved"),
            # The earliest row with a problem's least value is always a record.
            F.coalesce(F.col("is_record") & (F.col("time_class") == best), F.lit(False)).cast("int").alias("held"),
        )
        .where("improved + held > 0")
    )
    names = F.array_distinct(F.transform(F.split("authors", ","), strip_ws))
    return (
        algorithms.where("authors is not null")
        .select("row_id", "year", "authors")
        .join(credits, "row_id", "left")
        .select("year", "improved", "held", F.explode(names).alias("author"))
        .where("author != ''")
        .groupBy("author")
        .agg(
            F.count("*").alias("n_algorithms"),
            F.coalesce(F.sum("improved"), F.lit(0)).cast("long").alias("n_improvements"),
            F.coalesce(F.sum("held"), F.lit(0)).cast("long").alias("n_held"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Problems that gained rows between two versions of the algorithms, and whether their best class fell.

    The new version must hold every row of the old one. ``change`` is 'new',
    'improved' (a lower class, or the first known one) or 'same'.
    """

    def state(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(KEYS).agg(F.count("*").alias(f"{name}_rows"), F.min("time_class").alias(f"{name}_best"))

    improved = F.col("new_best").isNotNull() & (F.col("old_best").isNull() | (F.col("new_best") < F.col("old_best")))
    change = F.when(F.col("old_rows").isNull(), "new").when(improved, "improved").otherwise("same")
    n_added = F.col("new_rows") - F.coalesce("old_rows", F.lit(0))
    return (
        state(new, "new")
        .join(state(old, "old"), KEYS, "left")
        .select(*KEYS, change.alias("change"), n_added.alias("n_added"), "old_best", "new_best")
        .where("n_added > 0")
    )
