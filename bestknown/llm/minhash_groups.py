"""Near copies by MinHash: one-permutation hashing, banded buckets, star-shaped candidates.

One hash of each three-word shingle serves all bins: its top bits choose the bin,
and a bin keeps its lowest hash. Empty bins take the value of another bin, looked
up in an order of their own that is the same for all texts, so texts agree there
as often as in filled bins (optimal densification). ``BAND_BINS`` bins form
a band, and each band puts the text into one bucket.

Texts of at least 85 % similarity share no bucket with a probability below one
in a million. Those that share one are compared exactly on their full sets; see
``star_links`` for how that avoids all pairs and keeps every link.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.star_links import Rule, bin_counts, component_ids, set_ids, shingle_sets, starts_of
from bestknown.llm.text_arrays import blocks, mix
from bestknown.session import work_dir

RULE = Rule(words=3, percent=85)
BANDS, BAND_BINS = 48, 8
N_BINS = BANDS * BAND_BINS
SHARED_TRIES = 12


@lru_cache(maxsize=1)
def _donor_order() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for a value; itself first."""
    order = np.random.default_rng(85).permuted(np.tile(np.arange(N_BINS), (N_BINS, 1)), axis=1)
    rest = order[order != np.arange(N_BINS)[:, None]].reshape(N_BINS, -1)
    return np.hstack([np.arange(N_BINS)[:, None], rest])


def bin_minima(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """The lowest hash in each bin per text, empty bins filled from others; 0 for texts without shingles."""
    spread = mix(hashes ^ np.uint64(0x94D049BB133111EB)) | np.uint64(1)
    place = owner * N_BINS + ((spread >> np.uint64(40)) * np.uint64(N_BINS) >> np.uint64(24)).astype(np.int64)
    order = np.lexsort((spread, place))
    first = order[starts_of(place[order])]
    out = np.zeros((n_texts, N_BINS), np.uint64)
    out.ravel()[place[first]] = spread[first]
    filled, donors = out != 0, _donor_order()
    text, empty = np.nonzero(~filled & filled.any(1)[:, None])
    source = np.zeros(len(text), np.int64)
    open_ = np.arange(len(text))
    for tries in range(1, SHARED_TRIES):
        at = donors[empty[open_], tries]
        source[open_] = at
        open_ = open_[~filled[text[open_], at]]
    # What is left belongs to texts with few filled bins.
    rank = np.argsort(donors, axis=1)
    cuts = starts_of(text[open_])
    for rows in np.split(open_, cuts[1:]) if len(open_) else []:
        own = np.flatnonzero(filled[text[rows[0]]])
        source[rows] = own[rank[np.ix_(empty[rows], own)].argmin(1)]
    out[text, empty] = out[text, source]
    return out


def band_buckets(minima: np.ndarray) -> np.ndarray:
    """The bucket of each text and band."""
    bands = minima.reshape(len(minima), BANDS, BAND_BINS)
    bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_BINS):
        bucket = mix(bucket * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, i])
    return bucket


def _described(text: Column) -> Column:
    """Struct of the set's size, its id (NULL if empty), its bin counts and its buckets."""

    def rows(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks((t.as_py() for t in texts), fold_case=True):
            hashes, owner, sizes = shingle_sets(block, RULE.words)
            buckets = band_buckets(bin_minima(hashes, owner, len(sizes))).view(np.int64)
            ids = set_ids(hashes, owner, sizes).view(np.int64)
            offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))).astype(np.int32)
            counts = bin_counts(hashes, owner, len(sizes))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes), pa.array(ids, mask=ids == 0), pa.array([c.tobytes() for c in counts], pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets[sizes > 0].ravel()))],
                ["n_shingles", "set_id", "counts", "buckets"],
            ))
        return pa.concat_arrays(parts)

    return batch_column(rows, "n_shingles long, set_id long, counts binary, buckets array<long>", text)


def near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable by links) and ``kept`` for every row.

    ``kept`` marks the document that stands for its group. Texts without words
    (NULL, empty, white space) have no shingles and link with nothing. Rows without a
    doc_id link with nothing either; their component is NULL and they are kept.
    Repeated rows stay. Other columns are ignored.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "minhash_groups")
    texts = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    texts.select("doc_id", _described(F.col("text")).alias("s")).select("doc_id", "s.*").write.parquet(f"{path}/sets")
    found = component_ids(texts, spark.read.parquet(f"{path}/sets"), RULE, path)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
