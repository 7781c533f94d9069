"""Papers behind the catalogue: entries merged by shared identifiers, and what each paper achieved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown import presets
from bestknown.operators import records
from bestknown.operators.components import component_labels
from bestknown.session import checkpoint_root

KEYS = list(presets.PROBLEM_KEYS)
IDENTIFIERS = ["doi", "paper_url", "title"]


def _node(entry: str) -> Column:
    """Entry ids in random order (no two alike), which component search needs on long chains."""
    return F.xxhash64(entry)


def merged_entries(entries: DataFrame, identifiers: list[str], id_col: str) -> DataFrame:
    """Each distinct combination of identifiers, with the ``component`` it belongs to.

    Combinations belong together if they share a value of the same identifier, also
    over others in between; NULL equals nothing. Entries that share a value are linked
    to the least of them, so a common value costs as many links as it has combinations.
    """
    checkpoint_root(entries.sparkSession)
    distinct = entries.groupBy(identifiers).agg(F.min(id_col).alias("_entry")).checkpoint()
    values = F.array(*(F.struct(F.lit(name).alias("_kind"), F.col(name).alias("_value")) for name in identifiers))
    used = distinct.select("_entry", F.inline(values)).where("_value IS NOT NULL")
    hubs = used.groupBy("_kind", "_value").agg(F.min("_entry").alias("_hub"))
    links = used.join(hubs, ["_kind", "_value"]).where("_entry <> _hub")
    labels = component_labels(links.select(_node("_entry").alias("a"), _node("_hub").alias("b")))
    node = _node("_entry")
    return distinct.join(labels, node == labels.node, "left").select(*identifiers, F.coalesce("label", node).alias("component"))


def paper_records(algorithms: DataFrame) -> DataFrame:
    """Per paper: entries, problems, first year, improvements made and best-known results still held.

    Entries stem from one paper if they share a DOI, link or title, or if a
    chain of such entries connects them; case matters in links only. ``paper_id`` is the
    least row id of its entries. Entries without any of the three are left out,
    but count when improvements and best results are judged.
    """
    checkpoint_root(algorithms.sparkSession)
    improved = records.improvement_events(algorithms).select("row_id", F.lit(1).alias("improved"), F.lit(0).alias("held"))
    held = records.current_best(algorithms).select(F.col("best_row_id").alias("row_id"), F.lit(0).alias("improved"), F.lit(1).alias("held"))
    credits = improved.union(held).groupBy("row_id").agg(F.sum("improved").alias("improved"), F.sum("held").alias("held"))
    entries = (
        algorithms.select("row_id", "year", *KEYS, F.lower("doi").alias("doi"), "paper_url", F.lower("title").alias("title"))
        .where(F.coalesce(*IDENTIFIERS).isNotNull())
        .join(credits, "row_id", "left")
        .groupBy(*IDENTIFIERS, *KEYS)
        .agg(
            F.min("row_id").alias("row_id"),
            F.count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.sum("improved").alias("improved"),
            F.sum("held").alias("held"),
        )
        .checkpoint()
    )
    merged = merged_entries(entries, IDENTIFIERS, "row_id").withColumnsRenamed({name: f"_{name}" for name in IDENTIFIERS})
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in IDENTIFIERS]

    def totals(*counts: Column) -> list[Column]:
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "improved", "held")]
        return [F.min("row_id").alias("row_id"), F.min("first_year").alias("first_year"), *sums, *counts]

    # Problems are counted by grouping twice; a distinct count would copy every row.
    per_problem = entries.join(merged, same).groupBy("component", *KEYS).agg(*totals())
    return per_problem.groupBy("component").agg(*totals(F.count("*").alias("n_problems"))).select(
        F.col("row_id").alias("paper_id"),
        "n_rows",
        "n_problems",
        "first_year",
        F.col("improved").alias("n_improvements"),
        F.col("held").alias("n_held"),
    )
