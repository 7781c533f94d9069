"""A count-min sketch of hashes over a whole corpus, to find candidates for repetition.

Every task sketches what it reads; the partial sketches are merged cell by
cell. A merged cell never counts less than any hash that falls into it, so a
hash that occurs twice is always estimated at two or more. Counters stop at
two, as only repetition matters, and a finished sketch keeps one bit per cell:
whether it was reached at least twice.

The sketch has ``2**bits`` cells, chosen by the amount of text and at most
``MOST_BITS`` (64 MB as bits), so its broadcast size is bounded. A fuller
sketch lets more single hashes pass, which costs time but no results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.text_arrays import mix
from bestknown.session import ship_package

LEAST_BITS, MOST_BITS = 22, 29
SHARD_BITS = 22
FLUSH_HASHES = 1_000_000
CELLS_PER_HASH = 12


def bits_for(hashes: float) -> int:
    """Sketch size for an expected number of hashes."""
    return int(np.clip(np.ceil(np.log2(max(hashes, 1) * CELLS_PER_HASH)), LEAST_BITS, MOST_BITS))


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Total size of a text column."""
    return docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def _partial(hashes: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """One task's counts as rows: shard, its cells reached once, its cells reached more often."""
    cells, counts = np.unique(np.concatenate(hashes) >> np.uint64(64 - bits), return_counts=True)
    shard = (cells >> np.uint64(SHARD_BITS)).astype(np.int64)
    within = (cells & np.uint64((1 << SHARD_BITS) - 1)).astype("<u4")
    cuts = np.searchsorted(shard, np.arange((1 << (bits - SHARD_BITS)) + 1))
    used = [k for k in range(len(cuts) - 1) if cuts[k] < cuts[k + 1]]
    part = lambda many: [within[cuts[k] : cuts[k + 1]][(counts[cuts[k] : cuts[k + 1]] > 1) == many].tobytes() for k in used]
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(part(False), pa.binary()), pa.array(part(True), pa.binary())], ["shard", "once", "more"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the rows of one shard after another; holds two flags per cell of a shard."""
    size, current, seen, again = 1 << SHARD_BITS, None, None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())], ["shard", "bits"])
    for batch in batches:
        for shard, once, more in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != current:
                if current is not None:
                    yield done()
                current, seen, again = shard, np.zeros(size, bool), np.zeros(size, bool)
            own = np.frombuffer(once, "<u4")
            again[own] |= seen[own]
            seen[own] = True
            own = np.frombuffer(more, "<u4")
            again[own] = seen[own] = True
    if current is not None:
        yield done()


def repeated_cells(docs: DataFrame, hashes_of: Callable[[Iterable], Iterator[np.ndarray]], bits: int, column: str = "text") -> np.ndarray:
    """Bits of the cells that the hashes of ``column`` reach at least twice."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(v.as_py() for v in batch.column(0)):
                held.append(hashes)
                size += len(hashes)
                if size >= FLUSH_HASHES:
                    yield from _partial(held, bits)
                    held, size = [], 0
        if size:
            yield from _partial(held, bits)

    partial = docs.select(column).mapInArrow(sketch, "shard int, once binary, more binary")
    shards = partial.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merged, "shard int, bits binary")
    out = np.zeros((1 << (bits - SHARD_BITS), (1 << SHARD_BITS) // 8), np.uint8)
    for row in shards.toLocalIterator():  # one row per shard, 64 MB in all at most
        out[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def maybe_repeated(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is estimated to occur at least twice."""
    bits = len(cells).bit_length() + 2
    at = hashes >> np.uint64(64 - bits)
    return (cells[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _number_hashes(numbers: Iterable[int]) -> np.ndarray:
    return mix(np.fromiter(numbers, np.int64).view(np.uint64))


def only_with(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows whose long ``column`` may occur in ``wanted``; none that does is lost.

    It spares a following join the shuffle of most other rows.
    """
    bits = bits_for(wanted.count())
    # Each number counts twice, so that its cell is set.
    twice = lambda numbers: iter([np.repeat(_number_hashes(n for n in numbers if n is not None), 2)])
    cells = rows.sparkSession.sparkContext.broadcast(repeated_cells(wanted, twice, bits, column))

    def found(numbers: pa.Array) -> pa.Array:
        return pa.array(maybe_repeated(cells.value, _number_hashes(n or 0 for n in numbers.to_pylist())))

    return rows.where(F.col(column).isNotNull() & batch_column(found, "boolean", F.col(column)))
