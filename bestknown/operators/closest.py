"""The closest listed text for each wanted text, by single-character edits.

Comparing every text with every listed one of its group takes time in proportion
to their product. Close pairs are found without that: cut a listed text into one
piece more than the edits allowed, and at least one piece must reappear unchanged in the
other text, at most that many places further left or right. Both sides are therefore
joined on pieces. Only texts without a close partner are compared with their
whole group, in blocks that spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Edits and place travel as one number, so that the least of many is found by hashing, not sorting.
_PLACES = 2**32


def _pieces(length: Column, max_edits: int) -> list[tuple[Column, Column]]:
    """(start, size) of the pieces of a text, all about equally long."""
    cuts = [F.floor(length * i / (max_edits + 1)).cast("int") for i in range(max_edits + 2)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def _listed_pieces(choices: DataFrame, group: str, max_edits: int) -> DataFrame:
    length = F.char_length("_listed")
    pieces = [
        F.struct(length.alias("_length"), F.lit(i).alias("_number"), F.substring("_listed", start + 1, size).alias("_piece"))
        for i, (start, size) in enumerate(_pieces(length, max_edits))
    ]
    return choices.select(group, "_place", "_listed", F.inline(F.array(*pieces)))


def _wanted_pieces(wanted: DataFrame, group: str, text: str, max_edits: int) -> DataFrame:
    """Every piece that a listed text within reach could share with the wanted one."""
    length = F.char_length("_wanted")
    lengths = F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)
    shifted = [
        F.when(
            (start + shift >= 0) & (start + shift + size <= length),
            F.struct(F.lit(i).alias("_number"), F.substring("_wanted", start + shift + 1, size).alias("_piece")),
        )
        for i, (start, size) in enumerate(_pieces(F.col("_length"), max_edits))
        for shift in range(-max_edits, max_edits + 1)
    ]
    return (
        wanted.select(group, text, F.lower(text).alias("_wanted"))
        .select("*", F.explode(lengths).alias("_length"))
        .select(group, text, "_wanted", "_length", F.inline(F.array_distinct(F.array_compact(F.array(*shifted)))))
    )


def closest_listed(wanted: DataFrame, listed: DataFrame, group: str, text: str, max_edits: int = 2, block: int = 1000) -> DataFrame:
    """Add ``suggestion``, the closest ``text`` listed for the same ``group``, and ``edits``.

    Case is ignored; ties go to the text that sorts first. Both new columns are NULL
    where nothing is listed for the group. Rows of ``wanted`` must differ in
    (group, text). ``max_edits`` is the reach of the piece index and ``block`` the
    number of listed texts that one comparison block holds; neither changes the result.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(text))
    choices = listed.select(group, text).distinct().select(group, F.col(text).alias("suggestion"), F.lower(text).alias("_listed"), place.alias("_place"))

    def least(edits: Column) -> Column:
        return F.min(edits.cast("long") * _PLACES + F.col("_place"))

    edits = F.levenshtein("_wanted", "_listed", max_edits)
    near = (
        _wanted_pieces(wanted, group, text, max_edits)
        .join(_listed_pieces(choices, group, max_edits), [group, "_length", "_number", "_piece"])
        .where(edits >= 0)
        .groupBy(group, text)
        .agg(least(edits).alias("_near"))
    )
    blocks = choices.groupBy(group).agg(F.floor(F.max("_place") / block).alias("_last_block"))
    open_blocks = F.when(F.col("_near").isNull(), F.sequence(F.lit(0).cast("long"), "_last_block"))
    far = (
        wanted.select(group, text)
        .join(near, [group, text], "left")
        .join(blocks, group, "left")
        .select(group, text, F.lower(text).alias("_wanted"), "_near", F.explode_outer(open_blocks).alias("_block"))
        .join(choices.select(group, "_listed", "_place", F.floor(F.col("_place") / block).alias("_block")), [group, "_block"], "left")
        .groupBy(group, text)
        .agg(F.coalesce(F.min("_near"), least(F.levenshtein("_wanted", "_listed"))).alias("_best"))
    )
    found = far.select(group, text, (F.col("_best") % _PLACES).cast("int").alias("_place"), F.floor(F.col("_best") / _PLACES).cast("int").alias("edits"))
    named = found.join(choices.select(group, "_place", "suggestion"), [group, "_place"], "left")
    return wanted.join(named.select(group, text, "suggestion", "edits"), [group, text], "left")
