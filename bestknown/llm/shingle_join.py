"""N-gram Jaccard join by PartEnum signatures.

A document's set holds its distinct shingles of five words, A-Z lower-cased; a
shorter text counts as one shingle. Two documents link when the Jaccard
similarity of their sets is at least 0.8. The join is exact:

1. Sets fall into bands by size. Linked sets of one band differ in at most a
   known number of shingles, ``k``. The shingle domain is dealt into groups,
   enough for one of them to hold at most one difference, and each group into
   ``PARTS`` parts. The signatures of a group cover all its parts but one, so
   one signature of that group leaves the difference out and is shared.
   A document needs only the signatures of its first ``k / 2 + 1`` groups with
   shingles in two parts or more.
2. A count-min sketch drops signatures that no other document can have.
3. Documents that share a signature are compared exactly, without all pairs; see
   ``star_links``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.count_sketch import bits_for, maybe_repeated, repeated_cells, text_bytes
from bestknown.llm.star_links import Rule, bin_counts, component_ids, set_ids, shingle_sets, starts_of
from bestknown.llm.text_arrays import blocks, chain, mix
from bestknown.session import work_dir

RULE = Rule(words=5, percent=80)
PARTS = 2
# Linked sets with r and s shingles differ in at most (r + s) / 9 of them, and s <= 1.25 r.
BAND_TOPS = 4 * 2 ** np.arange(40)
LEAST_SIZE = 4
BYTES_PER_SIGNATURE = 20

_U = np.uint64


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def signatures(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of the sets, and the text of each.

    A set belongs to its own band, and to the next one if a linked set can lie there.
    """
    own_band = np.searchsorted(BAND_TOPS, sizes)
    found, owners = [], []
    spread = mix(hashes ^ _U(0x5BF03635))
    value = mix(hashes + _U(0x7F4A7C15))
    for band, member in ((own_band, sizes >= LEAST_SIZE), (own_band + 1, (sizes >= LEAST_SIZE) & (5 * sizes > 4 * BAND_TOPS[own_band]))):
        top = BAND_TOPS[band]
        most_apart = (sizes + np.minimum(top, 5 * sizes // 4)) // 9
        n_groups = 2 * top // 9 // 2 + 1
        needed = most_apart // 2 + 1
        mine = member[owner]
        doc = owner[mine]
        group = ((spread[mine] >> _U(32)) % n_groups[doc].astype(np.uint64)).astype(np.int64)
        part = (spread[mine] & _U(0xFFFF)).astype(np.int64) % PARTS
        key = ((doc << 32) + group) * PARTS + part
        order = np.argsort(key, kind="stable")
        first = starts_of(key[order])
        key, part_sum = key[order][first], _sums(value[mine][order], first)
        # From parts to groups: the total, and each part to leave out.
        of_group = key // PARTS
        first = starts_of(of_group)
        n_parts = np.diff(np.append(first, len(of_group)))
        of_part = np.zeros((len(first), PARTS), np.uint64)
        of_part[np.repeat(np.arange(len(first)), n_parts), key % PARTS] = part_sum
        total, doc, group = _sums(part_sum, first), of_group[first] >> 32, of_group[first] & 0xFFFFFFFF
        # Groups up to the last one needed; a set with too few good groups needs all, the empty ones too.
        good = n_parts > 1
        before = np.cumsum(good) - good
        first = starts_of(doc)
        before -= np.repeat(before[first], np.diff(np.append(first, len(doc))))
        enough = np.bincount(doc[good], minlength=len(sizes)) >= needed
        sent = before < needed[doc]
        tag = mix((group.astype(np.uint64) << _U(8)) + band[doc].astype(np.uint64))
        for out in range(PARTS):
            rest = total - of_part[:, out]
            chosen = sent & ((n_parts - (of_part[:, out] != 0) > 0))
            found.append(chain(rest, tag + _U(out))[chosen])
            owners.append(doc[chosen])
        poor = np.flatnonzero(member & ~enough)
        if len(poor):
            _add_empty(found, owners, poor, n_groups, band, doc, group, of_part)
    return np.concatenate(found), np.concatenate(owners)


def _add_empty(found, owners, poor, n_groups, band, doc, group, of_part) -> None:
    """Signatures over parts without any shingle, for small sets with too few good groups."""
    parts = {(d, g): row for d, g, row in zip(doc.tolist(), group.tolist(), (of_part != 0).tolist())} if len(poor) else {}
    hashes, texts = [], []
    for d in poor.tolist():
        for g in range(int(n_groups[d])):
            filled = parts.get((d, g), [False] * PARTS)
            for out in range(PARTS):
                if not any(f for p, f in enumerate(filled) if p != out):
                    hashes.append((g << 8) + int(band[d]) + (out << 40))
                    texts.append(d)
    found.append(mix(mix(np.array(hashes, np.uint64)) + _U(1)))
    owners.append(np.array(texts, np.int64))


def _all_signatures(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    for block in blocks(texts, fold_case=True):
        yield signatures(*shingle_sets(block, RULE.words))[0]


def _described(text: Column, cells) -> Column:
    """Struct of the set's size, its id (NULL if empty), its bin counts and the signatures that may be shared."""

    def rows(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks((t.as_py() for t in texts), fold_case=True):
            sets = shingle_sets(block, RULE.words)
            n, ids = len(sets[2]), set_ids(*sets).view(np.int64)
            found, owner = signatures(*sets)
            keep = maybe_repeated(cells.value, found)
            found, owner = found[keep], owner[keep]
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
            shared = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[np.argsort(owner, kind="stable")].view(np.int64)))
            counts = pa.array([c.tobytes() for c in bin_counts(sets[0], sets[1], n)], pa.binary())
            parts.append(pa.StructArray.from_arrays([pa.array(sets[2]), pa.array(ids, mask=ids == 0), counts, shared], ["n_shingles", "set_id", "counts", "buckets"]))
        return pa.concat_arrays(parts)

    return batch_column(rows, "n_shingles long, set_id long, counts binary, buckets array<long>", text)


def components(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links, for every row.

    Texts without words (NULL, empty, white space) have no shingles and link
    with nothing. Rows without a doc_id link with nothing either, and their
    component is NULL. Repeated rows stay.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    bits = bits_for(text_bytes(texts) / BYTES_PER_SIGNATURE)
    cells = spark.sparkContext.broadcast(repeated_cells(texts, _all_signatures, bits))
    path = work_dir(spark, "shingle_join")
    texts.select("doc_id", _described(F.col("text"), cells).alias("s")).select("doc_id", "s.*").write.parquet(f"{path}/sets")
    return component_ids(texts, spark.read.parquet(f"{path}/sets"), RULE, path)
