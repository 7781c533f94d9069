"""Exact links between texts that share a bucket, without comparing all pairs.

A rule says when two shingle sets link: their Jaccard similarity in percent.
Texts come with bucket hashes, chosen so that linked texts share a bucket.

1. Each bucket points its texts to one hub, the text with the most shared
   buckets, so a bucket of n texts gives n - 1 candidate edges.
2. A hub is compared with its members, which are read one after another. In a
   group of near copies that settles nearly everything, in time proportional to
   its size. Members of large hubs are dealt over tasks. First the numbers of
   shingles per hash bin are compared: their summed differences never exceed the
   true difference, so most texts that merely share a passage are ruled out.
   Only for the others are the texts sent and compared exactly.
3. Two members may still link with each other but not with their hub. As one
   minus the similarity is a metric, a member settled close to the hub can't link
   with one far from it. The others meet in blocks of bounded size, where again the
   bins rule out pairs before texts are compared. Only a tree of links leaves the task.
4. Links are joined to components.

Texts with equal sets count as one until the end, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestknown.llm.count_sketch import only_with
from bestknown.llm.text_arrays import Block, blocks, chain, mix, windows
from bestknown.operators.components import component_labels
from bestknown.operators.skew import join_group_values, split_groups

BINS = 256
# Most texts and shingles of a block; a longer text is alone in its share of them.
BLOCK_TEXTS = 700
BLOCK_SHINGLES = 1_000_000


class Rule(NamedTuple):
    """Sets of ``words``-word shingles link from ``percent`` % Jaccard similarity on."""

    words: int
    percent: int

    def links(self, common, sizes_a, sizes_b):
        return 100 * common >= self.percent * (sizes_a + sizes_b - common)

    def most_apart(self, sizes_a, sizes_b):
        """How many shingles two linked sets may hold that the other lacks."""
        return (100 - self.percent) * (sizes_a + sizes_b) // (100 + self.percent)


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in a sorted array."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, the text of each, and the set sizes; sorted by text, then shingle.

    A text with fewer words is one shingle; a text without words has none.
    """
    n_words = np.diff(block.doc_words)
    shingles = windows(block.words, words)
    doc = block.doc_of_word()
    whole = np.flatnonzero(doc[: len(shingles)] == doc[words - 1 :])
    hashes, owner = shingles[whole], doc[whole]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    if len(short):
        alone = n_words[short].astype(np.uint64)
        for i in range(words - 1):
            more = n_words[short] > i
            alone[more] = chain(alone[more], block.words[block.doc_words[short[more]] + i])
        hashes, owner = np.append(hashes, alone), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], owner[first], np.bincount(owner[first], minlength=len(n_words))


def set_ids(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set, 0 for empty ones."""
    out = np.zeros(len(sizes), np.uint64)
    if len(hashes):
        out[sizes > 0] = mix(np.add.reduceat(mix(hashes), starts_of(owner)) + sizes[sizes > 0].astype(np.uint64))
    return out


def bin_counts(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text the number of its shingles in each bin of the hash range, 255 at most."""
    bins = (mix(hashes) >> np.uint64(56)).astype(np.int64)
    return np.minimum(np.bincount(owner * BINS + bins, minlength=n_texts * BINS), 255).astype(np.uint8).reshape(-1, BINS)


def reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest position reachable from each of ``n`` positions by links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def maybe_linked(counts: np.ndarray, sizes: np.ndarray, settled: np.ndarray, rule: Rule) -> np.ndarray:
    """Groups, as the lowest position of each text's, that hold every pair that may link.

    Two ``settled`` texts need no comparison.
    """
    order = np.argsort(sizes, kind="stable")
    counts, sizes, settled = counts[order].astype(np.int16), sizes[order], settled[order]
    found_a, found_b = [], []
    for i in range(len(order) - 1):
        # Linked sets have similar sizes.
        end = np.searchsorted(sizes, 100 * sizes[i] // rule.percent, "right")
        apart = np.abs(counts[i + 1 : end] - counts[i]).sum(1)
        near = np.flatnonzero((apart <= rule.most_apart(sizes[i], sizes[i + 1 : end])) & ~(settled[i] & settled[i + 1 : end]))
        found_a.append(np.full(len(near), i))
        found_b.append(near + i + 1)
    join = lambda parts: order[np.concatenate(parts)] if parts else order[:0]
    return reachable(len(order), join(found_a), join(found_b))


def linked(sets: list[np.ndarray], rule: Rule, cells: int = 4_000_000) -> np.ndarray:
    """Component of each set under the rule, as the lowest position in it, by counts of common shingles."""
    sizes = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    first = starts_of(hashes[order])
    times = np.diff(np.append(first, len(hashes)))
    shared = np.repeat(times > 1, times)
    feature, owner = np.repeat(np.cumsum(times > 1) - 1, times)[shared], owner[order][shared]
    n_features = int(feature[-1]) + 1 if len(feature) else 0
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(cells // len(sets), 1)
    for start in range(0, n_features, width):
        a, b = np.searchsorted(feature, (start, start + width))
        has = np.zeros((len(sets), min(width, n_features - start)), np.float32)
        has[owner[a:b], feature[a:b] - start] = 1
        common += has @ has.T
    a, b = np.nonzero(rule.links(common.astype(np.int64), sizes[:, None], sizes))
    return reachable(len(sets), a, b)


def _sets_of(texts, rule: Rule) -> Iterator[tuple[int, np.ndarray]]:
    """Id and shingles of each text, in order."""
    for block in blocks(texts, fold_case=True):
        hashes, owner, sizes = shingle_sets(block, rule.words)
        ends = np.cumsum(sizes)
        for own, n, end in zip(set_ids(hashes, owner, sizes).view(np.int64).tolist(), sizes.tolist(), ends.tolist()):
            yield own, hashes[end - n : end]


def _screened(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Whether each member may link with its hub, and how far apart they are at least; the hub itself comes first."""
    hub, hub_size, hub_counts = None, 0, None
    for batch in batches:
        hubs, members, ids, sizes = (batch[c].to_numpy(zero_copy_only=False) for c in ("hub", "member", "set_id", "n_shingles"))
        counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
        cuts = np.append(np.flatnonzero(~members), len(hubs))
        parts = [(hub, hub_size, hub_counts, 0, int(cuts[0]))]
        parts += [(hubs[a], sizes[a], counts[a], int(a) + 1, int(b)) for a, b in zip(cuts, cuts[1:])]
        found = []
        for hub, hub_size, hub_counts, a, b in parts:
            if a < b:
                apart = np.abs(counts[a:b] - hub_counts).sum(1)
                found.append((slice(a, b), apart <= rule.most_apart(hub_size, sizes[a:b]), 2 * apart / (hub_size + sizes[a:b] + apart)))
        if found:
            join = lambda column: pa.array(np.concatenate([column[own] for own, _, _ in found]))
            near, apart = (pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [join(hubs), join(batch["hub_doc"].to_numpy()), join(ids), join(batch["doc_id"].to_numpy()), near, apart], ["hub", "hub_doc", "set_id", "doc_id", "near", "apart"]
            )


def _with_hub(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Compare each hub's set with those of its members; a hub's own text comes before them."""
    hub, held = None, None
    for batch in batches:
        hubs, members, texts = (batch[c].to_pylist() for c in ("hub", "set_id", "text"))
        out = []
        for h, member, (own, found) in zip(hubs, members, _sets_of(texts, rule)):
            if own != member:
                continue  # another text under the same doc_id
            if member == h:
                hub, held = h, found
            elif hub == h:
                at = np.minimum(np.searchsorted(held, found), len(held) - 1)
                common = int((held[at] == found).sum())
                out.append((h, member, bool(rule.links(common, len(held), len(found))), 1 - common / (len(held) + len(found) - common)))
        columns = list(zip(*out)) or [[]] * 4
        types = pa.int64(), pa.int64(), pa.bool_(), pa.float64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["hub", "set_id", "linked", "apart"])


def _by_group(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[tuple]]:
    """The other columns of consecutive rows with equal first ``n_keys`` columns, for groups of two rows or more."""
    group, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:n_keys] != group:
                if len(rows) > 1:
                    yield rows
                group, rows = row[:n_keys], []
            rows.append(row[n_keys:])
    if len(rows) > 1:
        yield rows


def _meetings(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Split the members of each block pair into groups that may link; single ones go.

    A group is named by a hash of the ids in it, so equal groups of several hubs are compared once.
    """
    for rows in _by_group(batches, 3):
        doc_ids, ids, sizes, settled, counts = zip(*rows)
        label = maybe_linked(np.frombuffer(b"".join(counts), np.uint8).reshape(-1, BINS), np.array(sizes), np.array(settled), rule)
        ids, names = np.array(ids, np.int64), np.zeros(len(label), np.uint64)
        np.add.at(names, label, mix(ids.view(np.uint64)))
        chosen = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(doc_ids, np.int64)[chosen]), pa.array(ids[chosen]), pa.array(names.view(np.int64)[label[chosen]])], ["doc_id", "set_id", "meeting"]
        )


def _at_meeting(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each group exactly and join those that link to a tree."""
    for rows in _by_group(batches, 1):
        ids, texts = zip(*rows)
        known = {own: found for member, (own, found) in zip(ids, _sets_of(texts, rule)) if own == member}
        if len(known) > 1:
            label, own = linked(list(known.values()), rule), np.array(list(known), np.int64)
            joined = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[label[joined]])], ["a", "b"])


def _stars(sets: DataFrame, path: str) -> DataFrame:
    """The hubs of each set: ``doc_id`` of one text with it, ``set_id``, ``hub`` and the hub's ``hub_doc``."""
    one_each = sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "buckets")).alias("s"))
    shared = one_each.select(F.struct(F.size("s.buckets").alias("weight"), "set_id", "s.doc_id").alias("member"), F.explode("s.buckets").alias("bucket"))
    shared.groupBy("bucket").agg(F.count("*").alias("n"), F.max("member").alias("hub")).where("n > 1").write.parquet(f"{path}/buckets")
    buckets = sets.sparkSession.read.parquet(f"{path}/buckets")
    met = join_group_values(shared.withColumn("salt", F.col("member.set_id")), buckets, ["bucket"], salt_of="salt")
    return met.select("member.doc_id", "member.set_id", F.col("hub.set_id").alias("hub"), F.col("hub.doc_id").alias("hub_doc")).where("set_id <> hub").distinct()


def _to_hubs(stars: DataFrame, content: DataFrame) -> DataFrame:
    """Members and hubs with their ``content`` (by ``doc_id``), in order: each part of a hub begins with the hub's own."""
    per_hub = split_groups(stars.groupBy("hub", "hub_doc").agg(F.count("*").alias("n")))
    parts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    hubs = per_hub.select("hub", "hub_doc", parts.alias("part"), F.lit(False).alias("member"), F.col("hub").alias("set_id"), F.col("hub_doc").alias("doc_id"))
    heavy = F.broadcast(per_hub.where("_parts > 1").select("hub", "_parts"))
    part = F.coalesce(F.pmod(F.xxhash64("set_id"), F.col("_parts")).cast("int"), F.lit(0))
    members = stars.join(heavy, "hub", "left").select("hub", "hub_doc", part.alias("part"), F.lit(True).alias("member"), "set_id", "doc_id")
    sent = hubs.union(members)
    found = sent.join(only_with(content, "doc_id", sent), "doc_id")
    return found.repartition("hub", "part").sortWithinPartitions("hub", "part", "member")


def _unsettled(compared: DataFrame, rule: Rule) -> DataFrame:
    """Members that may still link with another member of their hub: ``hub``, ``set_id``, ``settled``."""
    far = compared.where("not linked").groupBy("hub").agg(F.min("apart").alias("least_far"), F.count("*").alias("n"))
    reach = 1 - rule.percent / 100 + 1e-9
    return join_group_values(compared, far, ["hub"], salt_of="set_id").where(~F.col("linked") | (F.col("apart") >= F.col("least_far") - reach)).select(
        "hub", "set_id", F.col("linked").alias("settled")
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal the members of each hub into blocks and send each to all pairs with its own block."""
    share = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    per_hub = members.groupBy("hub").agg(F.ceil(share).cast("int").alias("n_blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return join_group_values(members, per_hub, ["hub"], salt_of="set_id").select("hub", F.explode(pairs).alias("pair"), "doc_id", "set_id", "n_shingles", "settled", "counts")


def component_ids(texts: DataFrame, sets: DataFrame, rule: Rule, path: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links, for every row of ``sets``.

    ``texts`` has ``doc_id`` and ``text``; ``sets`` has ``doc_id``, ``n_shingles``,
    ``set_id`` (NULL for an empty set), ``counts`` of ``bin_counts`` and ``buckets``.
    ``path`` is a shared folder for the tables between the steps. Empty sets and
    rows without a doc_id link with nothing.
    """
    spark = texts.sparkSession
    _stars(sets, path).write.parquet(f"{path}/stars")
    described = sets.where("set_id is not null and doc_id is not null").select("doc_id", "set_id", "n_shingles", "counts")
    stars, own_set = spark.read.parquet(f"{path}/stars"), described.withColumnRenamed("set_id", "own_set")
    at_hubs = _to_hubs(stars, own_set).where("own_set = set_id").select("hub", "hub_doc", "member", "set_id", "doc_id", "n_shingles", "counts")
    at_hubs.mapInArrow(partial(_screened, rule=rule), "hub long, hub_doc long, set_id long, doc_id long, near boolean, apart double").write.parquet(f"{path}/screened")
    screened = spark.read.parquet(f"{path}/screened")
    near = _to_hubs(screened.where("near"), texts).select("hub", "set_id", "text")
    near.mapInArrow(partial(_with_hub, rule=rule), "hub long, set_id long, linked boolean, apart double").write.parquet(f"{path}/compared")
    far = screened.where("not near").select("hub", "set_id", F.lit(False).alias("linked"), "apart")
    compared = spark.read.parquet(f"{path}/compared").union(far)

    left = _unsettled(compared, rule)
    one_each = described.join(left.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])
    left.join(one_each, "set_id").write.parquet(f"{path}/unsettled")
    pairs = _block_pairs(spark.read.parquet(f"{path}/unsettled")).select("hub", "pair.low", "pair.high", "doc_id", "set_id", "n_shingles", "settled", "counts")
    meetings = pairs.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high").mapInArrow(partial(_meetings, rule=rule), "doc_id long, set_id long, meeting long")
    meetings.distinct().write.parquet(f"{path}/meetings")
    meetings = spark.read.parquet(f"{path}/meetings")
    met = meetings.join(only_with(texts, "doc_id", meetings), "doc_id").select("meeting", "set_id", "text")
    among = met.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(partial(_at_meeting, rule=rule), "a long, b long")

    labels = component_labels(compared.where("linked").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).union(among))
    known = sets.where("set_id is not null and doc_id is not null").select("doc_id", "n_shingles", "set_id")
    lowest = known.groupBy("set_id").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
    labelled = lowest.join(labels, lowest.set_id == labels.node, "left").select("set_id", "lowest", "n", F.coalesce("label", "set_id").alias("label"))
    of_label = labelled.groupBy("label").agg(F.min("lowest").alias("component_id"))
    labelled.join(of_label, "label").select("set_id", "component_id", "n").write.parquet(f"{path}/components")
    of_set = spark.read.parquet(f"{path}/components")
    found = join_group_values(known, of_set, ["set_id"], salt_of="doc_id").select("doc_id", "n_shingles", "component_id")
    return found.union(sets.where("set_id is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
