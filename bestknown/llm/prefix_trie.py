"""Trie of shared conversation prefixes, counted by ROLLUP.

Every distinct beginning of a conversation, down to no turn at all, is a node.
Conversations that begin alike share nodes, so the trie tells how much text of
a conversation corpus can be computed once and reused.

1. A turn's id is a 128-bit digest of its place, role and text. Each
   conversation becomes rows of ``BLOCK_TURNS`` turn ids side by side. A row is
   keyed by its prior node: the combined ids of all turns in earlier rows.
2. One ROLLUP over the turn-id columns counts all prefixes of all rows at once;
   ``grouping_id`` tells how many columns a result row has kept. A conversation
   of any length needs no further pass.
3. Sums over subtrees take a second ROLLUP. A node's own value is credited to its
   smallest member, and that member's credit is summed over every prefix it
   has. Of the smallest member itself only the part below the node counts, a
   running sum along its own nodes.

Text is digested where it is read and never shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestknown.operators.skew import join_group_values
from bestknown.session import work_dir

BLOCK_TURNS = 8
NODE = ["node_a", "node_b"]


def _halves(digest: Column) -> list[Column]:
    """The two 64-bit halves of an MD5 digest in hex."""
    return [F.conv(F.substring(digest, start, 16), 16, -10).cast("long") for start in (1, 17)]


def _xor(columns: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a.bitwiseXOR(b), columns)


def conversation_blocks(turns: DataFrame, turnless: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation and block of turns: ``conv_id``, ``block``, ``prior_a``, ``prior_b``, ``turn_1`` and so on.

    ``turn_i`` is a struct of the id's halves and the text's length, NULL after the last turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    slim = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", content.alias("content"), F.char_length(text).alias("n"))
    own = Window.partitionBy("conv_id")
    place = F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "content"))
    placed = slim.select("conv_id", "n", "content", (place - 1).alias("place"))
    a, b = _halves(F.md5(F.concat_ws(":", "place", "content")))
    ids = placed.select(
        "conv_id", "n", a.alias("a"), b.alias("b"), F.floor(F.col("place") / block_turns).cast("int").alias("block"), (F.col("place") % block_turns).alias("slot")
    )
    in_slot = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}_{i + 1}") for i in range(block_turns) for c in ("a", "b", "n")]
    rows = ids.groupBy("conv_id", "block").agg(*in_slot, F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
    before = own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = [F.coalesce(F.bit_xor(f"all_{h}").over(before), F.lit(0)).cast("long").alias(f"prior_{h}") for h in "ab"]
    turn = lambda i: F.when(F.col(f"a_{i}").isNotNull(), F.struct(*(F.col(f"{c}_{i}").alias(c) for c in ("a", "b", "n"))))
    out = rows.select("conv_id", "block", *prior, *(turn(i).alias(f"turn_{i}") for i in range(1, block_turns + 1)))
    if turnless is not None:
        empty = turnless.select(F.col("conv_id").cast("long"), F.lit(0).alias("block"), *(F.lit(0).cast("long").alias(f"prior_{h}") for h in "ab"))
        out = out.unionByName(empty, allowMissingColumns=True)
    return out


def _rolled_up(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` of every prefix, with its node, its parent's node, ``depth`` and ``last_chars``."""
    turns = [c for c in blocks.columns if c.startswith("turn_")]
    width = len(turns)
    totals = blocks.sparkSession.sql(
        f"select block, prior_a, prior_b, {', '.join(turns)}, grouping_id() as rolled, {measures} "
        f"from {{blocks}} group by block, prior_a, prior_b, rollup({', '.join(turns)})",
        blocks=blocks,
    )
    kept = F.lit(width) - F.bit_count("rolled")
    present = functools.reduce(lambda x, y: x + y, [F.col(t).isNotNull().cast("int") for t in turns])
    last = F.get(F.array(*turns), F.col("kept") - 1)
    node = {h: _xor([F.col(f"prior_{h}"), *(F.coalesce(F.col(f"{t}.{h}"), F.lit(0)) for t in turns)]) for h in "ab"}
    # A row that kept columns beyond its conversation's end repeats a shorter one; a later
    # block's row without columns repeats the last node of the block before.
    whole = totals.withColumn("kept", kept).where((present == F.col("kept")) & ((F.col("kept") > 0) | (F.col("block") == 0)))
    return whole.withColumns({"last": last, "node_a": node["a"], "node_b": node["b"]}).select(
        *NODE,
        *(F.when(F.col("kept") > 0, F.col(f"node_{h}").bitwiseXOR(F.col(f"last.{h}"))).alias(f"parent_{h}") for h in "ab"),
        (F.col("block") * width + F.col("kept")).cast("long").alias("depth"),
        F.coalesce("last.n", F.lit(0)).cast("long").alias("last_chars"),
        *(c for c in totals.columns if c not in {*blocks.columns, "rolled"} or c == "conv_id"),
    )


def trie(turns: DataFrame, turnless: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, NULL first, equal ones by a digest of their content. NULL roles
    and texts count as empty. Rows without a ``conv_id`` belong to no conversation
    and are left out. ``turnless`` may list ``conv_id`` of conversations
    without any turn. Without conversations there are no nodes. Other columns are ignored.

    Nodes: ``node_a`` and ``node_b`` (its id), ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_chars``, the characters of the subtree that repeat an earlier
    conversation's. Ends: ``conv_id``, ``node_a``, ``node_b``.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "prefix_trie")
    conversation_blocks(turns, turnless, block_turns).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    _rolled_up(blocks, "min(conv_id) as conv_id, count(*) as n_convs").write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")

    children = prefixes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(F.count("*").alias("n_children"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = {"saved": (F.col("n_convs") - 1) * F.col("last_chars"), "leaves": (F.col("n_children") == 0).cast("long")}
    nodes = prefixes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = nodes.select("*", *(F.sum(v).over(below).alias(f"{k}_below") for k, v in own.items()))
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    # What each smallest member is credited with, summed over all its prefixes.
    credits = nodes.groupBy("conv_id").agg(*(F.max(f"{k}_below").alias(k) for k in own))
    credited = _rolled_up(blocks.join(credits, "conv_id"), "sum(saved) as all_saved, sum(leaves) as all_leaves").select(*NODE, "all_saved", "all_leaves")
    whole = nodes.join(credited, NODE).join(credits, "conv_id")
    subtree = lambda k: (F.col(f"all_{k}") - F.col(k) + F.col(f"{k}_below")).cast("long")
    summed = whole.select(*NODE, "parent_a", "parent_b", "conv_id", "depth", "n_convs", "n_children", subtree("leaves").alias("n_leaves"), subtree("saved").alias("saved_chars"))

    parents = nodes.where("n_children > 0").select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below_root = join_group_values(summed.where("depth > 0"), parents.withColumnRenamed("n_children", "_children"), ["parent_a", "parent_b"], size="_children", salt_of="node_a")
    out = [*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    root = summed.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below_root.select(*out).union(root.select(*out)), _ends(blocks)


def _ends(blocks: DataFrame) -> DataFrame:
    """The node of each conversation's last turn, from its last block."""
    turns = [c for c in blocks.columns if c.startswith("turn_")]
    end = [_xor([F.col(f"prior_{h}"), *(F.coalesce(F.col(f"{t}.{h}"), F.lit(0)) for t in turns)]).alias(f"node_{h}") for h in "ab"]
    last = blocks.select("conv_id", "block", *end).groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "block").alias("end"))
    return last.select("conv_id", "end.*")
