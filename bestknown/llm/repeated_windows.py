"""Removal of word passages that occur more than once in a corpus.

A window is ``WIDTH`` consecutive words of one text. Every word covered by a
window that also starts anywhere else is removed, the first occurrence too.

1. A count-min sketch of the whole corpus is built. To keep it small, a
   window stands in it by its anchor, the lowest hash of its inner word
   groups: equal windows have equal anchors at different places, so the count
   of a window is never underestimated, and only one word in about fourteen is
   an anchor.
2. Windows estimated to occur again are grouped exactly by their hash.
   Windows repeated within one block of texts are settled there, so even a
   passage found in a third of all texts sends one row per block.
3. The repeated places, as word ranges, are joined back to the texts. Texts are
   known by a hash of their content, so NULL or repeated ids don't matter, and
   equal texts share their ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.count_sketch import bits_for, maybe_repeated, repeated_cells, text_bytes
from bestknown.llm.text_arrays import Block, blocks, windows

WIDTH = 35
ANCHOR_WORDS = 8
BYTES_PER_ANCHOR = 80

DIGEST = "n_words long, n_removed long, kept_sha256 string"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every window of a block, and the hashes of all word groups."""
    inner = min(ANCHOR_WORDS, width)
    groups = windows(block.words, inner)
    if len(block.words) < width:
        return np.zeros(0, np.int64), groups[:0], groups
    anchors = _sliding_min(groups, width - inner + 1)
    doc = block.doc_of_word()
    whole = np.flatnonzero(doc[: len(anchors)] == doc[width - 1 :])
    return whole, anchors[whole], groups


def _anchor_hashes(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The hash at every place that is the anchor of some window."""
    for block in blocks(texts):
        starts, anchors, groups = _windows(block, width)
        if not len(starts):
            continue
        # The highest anchor among the windows over a place equals its own hash if it is the anchor of one.
        span = width - min(ANCHOR_WORDS, width) + 1
        lowest = np.zeros(len(groups) + span - 1, np.uint64)
        lowest[starts + span - 1] = anchors
        highest = ~_sliding_min(~lowest, span)
        yield groups[(highest == groups) & (groups != 0)]


_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _ranges(keys: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per text key with its repeated windows, overlapping ones joined to ranges."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + width)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(keys))[: len(first)] - 1
    row = np.flatnonzero(np.append(True, np.diff(keys[first]) != 0)) if len(first) else first
    offsets = pa.array(np.append(row, len(first)), pa.int32())
    ranges = pa.StructArray.from_arrays([pa.array(starts[first], pa.int32()), pa.array(starts[last] + width, pa.int32())], ["start", "end"])
    n = len(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[first][row], pa.int64()), pa.ListArray.from_arrays(offsets, ranges)], ["key", "ranges"]
    )


# Either ranges of a text, or the texts, first words and hashes of windows to be grouped.
_ROWS = "part int, key long, ranges array<struct<start: int, end: int>>, keys binary, starts binary, hashes binary"
_NAMES = ["part", "key", "ranges", "keys", "starts", "hashes"]


def _candidates(block: Block, keys: np.ndarray, cells: np.ndarray, width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Ranges of the windows repeated within the block, and rows for grouping the others across blocks.

    The rows for grouping hold one place of each window; a text key of 0 marks
    a window whose places are all settled already.
    """
    starts, anchors, _ = _windows(block, width)
    open_ = maybe_repeated(cells, anchors)
    starts, anchors = starts[open_], anchors[open_]
    if not len(starts):
        return
    hashes = windows(block.words, width)[starts]
    doc = block.doc_of_word()[starts]
    places, owners = (starts - block.doc_words[doc]).astype(np.int32), keys[doc]
    _, first, group, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    settled = counts[group] > 1
    if settled.any():
        found = _ranges(owners[settled], places[settled], width)
        part = pa.array((found["key"].to_numpy() % parts).astype(np.int32))
        yield pa.RecordBatch.from_arrays([part, *found.columns, *[pa.nulls(len(found), pa.binary())] * 3], _NAMES)
    sent = np.sort(first)
    # Windows with one anchor stay together, so that their places join to ranges again.
    part = (anchors[sent] % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    sent, part = sent[order], part[order]
    owners = np.where(settled, 0, owners)
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)), len(part))
    blob = lambda values: pa.array([values[sent[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    n = len(cuts) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]]), pa.nulls(n, pa.int64()), pa.nulls(n, _RANGES), blob(owners), blob(places), blob(hashes)], _NAMES
    )


class _Grouping:
    """Windows met so far in one task: a hash, one place, and whether that place is settled."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.hashes, self.keys, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def add(self, hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """Take in places; returns the ranges of those found to be repeated."""
        hashes, keys, starts = (np.concatenate(x) for x in ((self.hashes, hashes), (self.keys, keys), (self.starts, starts)))
        order = np.argsort(hashes, kind="stable")
        hashes, keys, starts = hashes[order], keys[order], starts[order]
        same = hashes[1:] == hashes[:-1]
        repeated = np.append(same, False) | np.append(False, same) if len(hashes) else np.zeros(0, bool)
        new = (repeated | (keys == 0)) & (keys != 0)
        out = _ranges(keys[new], starts[new], self.width)
        keys = np.where(repeated, 0, keys)
        first = np.append(True, ~same) if len(hashes) else repeated
        self.hashes, self.keys, self.starts = hashes[first], keys[first], starts[first]
        return out


def _grouped(batches: Iterator[pa.RecordBatch], width: int, at_once: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Pass ranges on and group places exactly by window hash.

    Memory follows the distinct windows of the task, not how often they occur.
    """
    state, held, size = _Grouping(width), [], 0

    def flush() -> pa.RecordBatch:
        raw = [b"".join(c) for c in zip(*held)]
        return state.add(np.frombuffer(raw[2], np.uint64), np.frombuffer(raw[0], np.int64), np.frombuffer(raw[1], np.int32))

    for batch in batches:
        known = batch.column("ranges").is_valid()
        yield batch.filter(known).select(["key", "ranges"])
        for row in zip(*(c.to_pylist() for c in batch.filter(pc.invert(known)).select(_NAMES[3:]).columns)):
            held.append(row)
            size += len(row[0]) // 8
            if size >= at_once:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def text_key(text: Column) -> Column:
    """A text's content as a number other than 0."""
    key = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.when(key == 0, F.lit(1).cast("long")).otherwise(key)


def repeated_ranges(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """``key`` (see ``text_key``) and ``ranges`` of words to remove, for texts that have any.

    Ranges have a first word and an exclusive end, and may overlap.
    """
    spark = docs.sparkSession
    content = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    bits = bits_for(text_bytes(content) / BYTES_PER_ANCHOR)
    cells = spark.sparkContext.broadcast(repeated_cells(content, lambda texts: _anchor_hashes(texts, width), bits))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(1).to_numpy(), 0
            for block in blocks(t.as_py() for t in batch.column(0)):
                n = len(block.doc_words) - 1
                yield from _candidates(block, keys[done : done + n], cells.value, width, parts)
                done += n

    found = content.select("text", text_key(F.col("text")).alias("key")).mapInArrow(candidates, _ROWS)
    grouped = found.repartition("part").mapInArrow(lambda batches: _grouped(batches, width), "key long, ranges array<struct<start: int, end: int>>")
    return grouped.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("ranges"))).alias("ranges"))


def with_ranges(docs: DataFrame, text: str = "text", into: str = "repeated", width: int = WIDTH) -> DataFrame:
    """Add ``into``, the word ranges to remove from each row's text; NULL where nothing is repeated.

    NULL and empty texts have no words. Other columns stay as they are; an
    existing column named ``into`` is replaced.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"), text_key(F.col(text).cast("string")).alias("key"))
    return own.join(repeated_ranges(docs, text, width), "key", "left").select("row.*", F.col("ranges").alias(into))


def _kept(n_words: int, ranges: list[dict] | None) -> np.ndarray:
    change = np.zeros(n_words + 1, np.int32)
    for r in ranges or ():
        change[r["start"]] += 1
        change[r["end"]] -= 1
    return np.cumsum(change[:-1]) == 0


def digest(text: Column, ranges: Column) -> Column:
    """Struct of ``DIGEST``: number of words, of removed words, and a digest of the kept ones joined by spaces."""

    def rows(texts: pa.Array, found: pa.Array) -> pa.Array:
        n_words, removed, digests = [], [], []
        for t, r in zip(texts, found):
            words = (t.as_py() or "").encode().split()
            n_words.append(len(words))
            if r.is_valid:
                words = [w for w, k in zip(words, _kept(len(words), r.as_py()).tolist()) if k]
            removed.append(n_words[-1] - len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["n_words", "n_removed", "kept_sha256"])

    return batch_column(rows, DIGEST, text, ranges)


def without_ranges(text: Column, ranges: Column) -> Column:
    """Texts without the words of ``ranges`` and the white space after them; NULL stays NULL."""

    def cut(text: str, found: list[dict]) -> str:
        block = next(blocks([text]))
        kept = np.repeat(_kept(len(block.words), found), np.diff(np.append(block.starts, len(block.data))))
        kept = np.append(np.ones(block.starts[0], bool), kept)
        return block.data[kept].tobytes().decode("utf-8").removesuffix(" ")

    def rows(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), r.as_py()) if t.is_valid and r.is_valid else t.as_py() for t, r in zip(texts, found)], pa.string())

    return batch_column(rows, "string", text, ranges)
