"""Hierarchical packing of token sequences for several context sizes.

Context sizes are the powers of two from ``SHORTEST`` up to the longest
window, each a tier. Whole windows are cut from a document first; what remains
goes to the smallest tier that holds it in one piece. Tiers are packed from
long to short, each at its own size: a sequence starts with the longest waiting
remainder and takes the longest ones that still fit, which for all but the
lowest tier come from shorter tiers. A last gap is filled with a piece cut from
the shortest remainder, so sequences are full. Only when a packer runs out of
remainders are the last ones cut at powers of two into shorter sequences, which
need no padding either.

Every task packs the documents it reads, so nothing is shuffled and a lost
task is simply packed again. A packer holds at most ``HELD_TOKENS`` tokens of
remainders. ``step_group`` numbers groups of sequences of one length with the
same number of tokens, so that training steps drawn from one group are
balanced; only the last group of a length in a task may be smaller.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestknown.llm.columns import read_local_file
from bestknown.llm.token_counts import byte_characters
from bestknown.session import ship_package

WINDOW = 2048
SHORTEST = 256
END_ID = 1
STEP_TOKENS = 64 * WINDOW
HELD_TOKENS = 4_000_000
LOCAL_BITS = 36
# tiktoken's split rule runs out of stack on about a million characters of white space in a row.
LONGEST_SPACES = 100_000
_SPACES = re.compile(r"\s++")

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step_group long"
)


@lru_cache(maxsize=2)
def _encoding(file: bytes):
    """The tokenizer file's vocabulary in tiktoken, which gives the same ids several times faster."""
    import tiktoken

    spec = json.loads(file)
    to_byte = {c: b for b, c in byte_characters().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte_level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(file: bytes):
    """The same tokenizer in its own library, for texts that tiktoken's split rule can't take."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(file.decode())


def _token_ids(text: str, file: bytes) -> np.ndarray:
    if len(text) > LONGEST_SPACES and any(m.end() - m.start() > LONGEST_SPACES for m in _SPACES.finditer(text)):
        return np.array(_tokenizer(file).encode(text, add_special_tokens=False).ids, np.uint32)
    return _encoding(file).encode_to_numpy(text, allowed_special="all")


class Packer:
    """Packs the documents of one task; ``rows`` collects finished pieces as tuples of ``PIECES``."""

    def __init__(self, task: int, window: int = WINDOW, step_tokens: int = STEP_TOKENS, held_tokens: int = HELD_TOKENS) -> None:
        if window & (window - 1):
            raise ValueError("the window must be a power of two")
        self.window, self.step_tokens, self.held_tokens = window, step_tokens, held_tokens
        self.next_sequence = task << LOCAL_BITS
        self.first_group = task << LOCAL_BITS
        self.by_length: dict[int, int] = {}
        # Remainders by length, with the lengths in use in ascending order.
        self.waiting: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut whole windows from a document and keep the remainder for packing."""
        ids = np.ascontiguousarray(ids, "<u4")
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._emit([(doc_id, start, len(ids), ids[start : start + self.window])])
        if whole < len(ids):
            self._keep((doc_id, whole, len(ids), ids[whole:]))
        while self.held > self.held_tokens:
            self._pack_one(self._highest_tier())

    def finish(self) -> None:
        while self.held and self.held >= (size := self._highest_tier()):
            self._pack_one(size)
        # Less than one sequence is left: power-of-two lengths take it all.
        rest = self.held
        for size in (1 << b for b in reversed(range(self.window.bit_length()))):
            if rest & size:
                self._pack_one(size)

    def _highest_tier(self) -> int:
        """The smallest context size that holds the longest remainder."""
        return max(min(SHORTEST, self.window), 1 << (self.lengths[-1] - 1).bit_length())

    def _keep(self, piece: tuple) -> None:
        n = len(piece[3])
        if n not in self.waiting:
            self.waiting[n] = []
            insort(self.lengths, n)
        self.waiting[n].append(piece)
        self.held += n

    def _take(self, most: int) -> tuple | None:
        """The longest remainder of at most ``most`` tokens."""
        at = bisect_right(self.lengths, most)
        if not at:
            return None
        n = self.lengths[at - 1]
        piece = self.waiting[n].pop()
        if not self.waiting[n]:
            del self.waiting[n], self.lengths[at - 1]
        self.held -= n
        return piece

    def _pack_one(self, size: int) -> None:
        """Fill one sequence; at least ``size`` tokens are waiting."""
        gap, pieces = size, []
        while gap:
            piece = self._take(gap)
            if piece is None:
                # All are longer than the gap: cut the shortest, which belongs to the lowest tier.
                doc_id, start, total, ids = self._take(self.lengths[0])
                piece = doc_id, start, total, ids[:gap]
                self._keep((doc_id, start + gap, total, ids[gap:]))
            pieces.append(piece)
            gap -= len(piece[3])
        self._emit(pieces)

    def _emit(self, pieces: list[tuple]) -> None:
        length = sum(len(p[3]) for p in pieces)
        tier = length.bit_length() - 1
        number = self.by_length.get(tier, 0)
        self.by_length[tier] = number + 1
        group = self.first_group + (number * length // self.step_tokens << 5) + tier
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, self.next_sequence, offset, length, group))
            offset += len(ids)
        self.next_sequence += 1

    def drain(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences; one row per piece, columns ``PIECES``.

    A document's tokens are its ids by the byte-level tokenizer file and then
    ``end_id``; NULL and empty texts have only that one. Each token lies in
    exactly one piece. Repeated rows are packed like different documents, a
    NULL ``doc_id`` is kept, and other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    file = read_local_file(tokenizer_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId(), window, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.append(_token_ids(text.as_py() or "", file), np.uint32(end_id)))
            yield _batch(packer.drain())
        packer.finish()
        yield _batch(packer.drain())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
