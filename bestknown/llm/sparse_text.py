"""Hashed word n-gram features of texts, and a bounded sample of labelled texts.

A word counts as itself (A-Z lower-cased) and as its shape: classes of its
first two and its last character, its length class, and whether it repeats one
of the two words before it. Single words, word pairs, shapes and shape pairs
are hashed into ``2**bits`` features. Feature values are counts divided by the
number of words to the power ``damping``: 1 gives shares of the text, which
suit properties of a text as a whole; 0 gives plain counts, which suit a few
telling words in a long text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.text_arrays import Block, blocks, chain, mix

BITS = 18


def _character_classes() -> np.ndarray:
    """Class per byte: 1 upper case, 2 lower case or not ASCII, 3 digit, otherwise the byte itself."""
    out = np.arange(256, dtype=np.uint64)
    out[65:91], out[97:123], out[128:], out[48:58] = 1, 2, 2, 3
    return out


_CLASSES = _character_classes()


@dataclass
class Features:
    """Features of some texts end to end; text ``i`` has ``offsets[i]:offsets[i + 1]``, with repeats."""

    indices: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray


def _shapes(block: Block) -> np.ndarray:
    first, second, last = block.starts, np.minimum(block.starts + 1, block.ends - 1), block.ends - 1
    repeats = np.zeros(len(block.words), np.uint64)
    for back in (1, 2):
        repeats[back:] |= (block.words[back:] == block.words[:-back]).astype(np.uint64)
    length = np.minimum(np.log2(block.ends - block.starts).astype(np.uint64), np.uint64(6))
    shape = _CLASSES[block.data[first]]
    for part in (_CLASSES[block.data[second]], _CLASSES[block.data[last]], length, repeats):
        shape = shape * np.uint64(257) + part
    return mix(shape + np.uint64(1))


def features(texts: Iterable[str | None], bits: int = BITS, terms_only: bool = False) -> Iterator[Features]:
    """Features of consecutive texts, block by block.

    With ``terms_only`` they are single words of letters alone, so that
    punctuation around a telling word doesn't hide it.
    """
    for block in blocks(texts, fold_case=True, letters_only=terms_only):
        if terms_only:
            yield Features((block.words >> np.uint64(64 - bits)).astype(np.int32), block.doc_words, np.diff(block.doc_words))
            continue
        words, shapes = block.words, _shapes(block)
        doc = block.doc_of_word()
        # A pair ends at its second word; the first word of a text has none.
        paired = np.flatnonzero(doc[1:] == doc[:-1]) + 1
        pairs = [chain(h[paired - 1], h[paired]) for h in (words, shapes)]
        hashes = np.concatenate([words, shapes, *pairs])
        owner = np.concatenate([doc, doc, doc[paired], doc[paired]])
        order = np.argsort(owner, kind="stable")
        n_docs = len(block.doc_words) - 1
        yield Features(
            (hashes >> np.uint64(64 - bits)).astype(np.int32)[order],
            np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n_docs)))),
            np.diff(block.doc_words),
        )


def sparse_dots(texts: Iterable[str | None], weights: np.ndarray, damping: float, terms_only: bool = False) -> np.ndarray:
    """Weighted sum of each text's features; a text without words has 0."""
    out = []
    for f in features(texts, len(weights).bit_length() - 1, terms_only):
        total = np.concatenate(([0.0], np.cumsum(weights[f.indices], dtype=np.float64)))
        out.append((total[f.offsets[1:]] - total[f.offsets[:-1]]) / np.maximum(f.n_words, 1) ** damping)
    return np.concatenate(out) if out else np.zeros(0)


def sparse_vector(text: Column, damping: float, terms_only: bool = False, bits: int = BITS) -> Column:
    """Struct of ``indices`` and ``values`` arrays, each feature once."""

    def rows(texts: pa.Array) -> pa.Array:
        indices, values = [], []
        for f in features((t.as_py() for t in texts), bits, terms_only):
            for i, n in enumerate(f.n_words.tolist()):
                own, counts = np.unique(f.indices[f.offsets[i] : f.offsets[i + 1]], return_counts=True)
                indices.append(own)
                values.append((counts / max(n, 1) ** damping).astype(np.float32))
        return pa.StructArray.from_arrays([pa.array(indices, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["indices", "values"])

    return batch_column(rows, "indices array<int>, values array<float>", text)


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, damping: float, terms_only: bool = False) -> DataFrame:
    """``label`` and the sparse vector of at most ``most`` labelled texts.

    The sample takes the labelled ids with the lowest hashes, so it doesn't
    depend on order or partitioning. Only ids, of that bounded number, are
    broadcast; vectors are computed where the texts are.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("_text"))
    chosen = texts.join(F.broadcast(ids), "doc_id")
    return chosen.select("doc_id", "_label", sparse_vector(F.col("_text"), damping, terms_only).alias("_x")).select(
        "doc_id", F.col("_label").alias("label"), "_x.indices", "_x.values"
    )


def trained_in_one_task(rows: DataFrame, train) -> np.ndarray:
    """Run ``train(labels, indices, values) -> float64 array`` over a bounded sample in one executor task.

    Only the sample moves there; it is made where the texts are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is None or not len(table):
            examples = [], [], []
        else:
            table = table.sort_by("doc_id")
            examples = (
                table["label"].to_pylist(),
                [v.values.to_numpy() for v in table["indices"]],
                [v.values.to_numpy() for v in table["values"]],
            )
        yield pa.RecordBatch.from_arrays([pa.array([train(*examples).astype("<f8").tobytes()], pa.binary())], ["model"])

    return np.frombuffer(rows.repartition(1).mapInArrow(run, "model binary").first()["model"], "<f8")
