"""Connected components of a large graph of 64-bit node hashes.

Every step points each node to its smallest neighbour and contracts the edges
accordingly. As node ids are hashes, their order is random and the graph
shrinks by a constant share a step, also for long chains. Each step is cut
from its lineage with ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestknown.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``edges`` (columns ``a`` and ``b``); one label a component."""
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while not both.isEmpty():
        parents = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("parent")).checkpoint()
        moved = labels.join(parents, labels.label == parents.a, "left")
        labels = moved.select("node", F.coalesce("parent", "label").alias("label")).checkpoint()
        to = parents.select(F.col("a").alias("b"), F.col("parent").alias("to_b"))
        both = both.join(parents, "a").join(to, "b").select(F.col("parent").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct().checkpoint()
    return labels
