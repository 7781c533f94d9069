"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A paragraph is a line; blank lines end a section. Within a paragraph, phrases
of about eight words are cut where a word's hash says so, so the same passage
gives the same phrases wherever it stands; in the first ``FINE_WORDS`` words
every second word ends a phrase, and the first ``SINGLE_WORDS`` stand alone,
which keeps short texts comparable. A paragraph's
digest covers its bytes up to the next paragraph, and a node's digest those
below it. So the root covers every byte of the text: equal texts have equal
roots, different ones different roots.

A fingerprint is written as the root (32 hex digits), a colon, and 6
characters per phrase: its code of 5 letters, digits, ``+`` or ``_``, then
``-`` within a paragraph, ``.`` at a paragraph's and ``/`` at a section's end.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from bestknown.llm.columns import batch_column
from bestknown.llm.text_arrays import Block, blocks, sequence_hashes

SINGLE_WORDS = 4
FINE_WORDS = 32
PHRASE_WORDS = 8
ROOT_CHARS = 32
CODE_CHARS = 5
LEAF_CHARS = CODE_CHARS + 1

_DIGITS = np.frombuffer((string.digits + string.ascii_letters + "+_").encode(), np.uint8)


def _digest(parts: bytes) -> bytes:
    return hashlib.blake2b(parts, digest_size=ROOT_CHARS // 2).digest()


def _phrase_ends(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Index of the last word of each phrase, and the mark that follows it."""
    n = len(block.words)
    lines = np.concatenate(([0], np.cumsum(block.data == 10)))
    following = np.append(block.starts[1:], len(block.data))
    breaks = lines[following] - lines[block.ends]
    last = np.zeros(n, bool)
    last[block.doc_words[1:][np.diff(block.doc_words) > 0] - 1] = True
    place = np.arange(n) - np.repeat(block.doc_words[:-1], np.diff(block.doc_words))
    cut = last | (breaks > 0) | (block.words % np.uint64(PHRASE_WORDS) == 0) | ((place < FINE_WORDS) & (place % 2 == 1)) | (place < SINGLE_WORDS)
    ends = np.flatnonzero(cut)
    marks = np.where(last[ends] | (breaks[ends] > 1), ord("/"), np.where(breaks[ends] == 1, ord("."), ord("-")))
    return ends, marks.astype(np.uint8)


def fingerprints(texts: Iterable[str | None]) -> list[str]:
    """Fingerprints of texts; NULL counts as the empty text."""
    out = []
    for block in blocks(texts):
        ends, marks = _phrase_ends(block)
        first_words = np.append(0, ends + 1)[:-1]
        codes = sequence_hashes(block.words, first_words, ends + 1)
        leaves = np.empty((len(ends), LEAF_CHARS), np.uint8)
        for k in range(CODE_CHARS):
            leaves[:, k] = _DIGITS[(codes >> np.uint64(58 - 6 * k)).astype(np.int64) & 63]
        leaves[:, CODE_CHARS] = marks
        of_doc = np.searchsorted(ends, block.doc_words)
        written, raw = leaves.tobytes().decode("ascii"), block.data.tobytes()
        # A paragraph reaches to the first word of the next one.
        inner = np.flatnonzero(marks != ord("-"))
        next_word = np.append(block.starts, len(raw))[ends[inner] + 1]
        of_paragraph = np.searchsorted(inner, of_doc)
        for i, (a, b) in enumerate(zip(of_doc[:-1].tolist(), of_doc[1:].tolist())):
            first, last = of_paragraph[i], of_paragraph[i + 1]
            start, end = int(block.doc_bytes[i]), int(block.doc_bytes[i + 1]) - 1
            root = _root(raw, [start, *next_word[first : last - 1].tolist(), end], marks[inner[first:last]] == ord("/")) if a < b else _digest(raw[start:end])
            out.append(f"{root.hex()}:{written[LEAF_CHARS * a : LEAF_CHARS * b]}")
    return out


def _root(raw: bytes, cuts: list[int], ends_section: np.ndarray) -> bytes:
    """Root over the paragraphs between neighbouring ``cuts``, some of which end a section."""
    sections, paragraphs = [], []
    for start, end, closes in zip(cuts, cuts[1:], ends_section.tolist()):
        paragraphs.append(_digest(raw[start:end]))
        if closes:
            sections.append(_digest(b"".join(paragraphs)))
            paragraphs = []
    return _digest(b"".join(sections))


def _codes(fingerprint: str) -> set[str]:
    return {fingerprint[i : i + CODE_CHARS] for i in range(ROOT_CHARS + 1, len(fingerprint), LEAF_CHARS)}


def likeness(left: str, right: str) -> float:
    """Share of phrases that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    if left[:ROOT_CHARS] == right[:ROOT_CHARS]:
        return 1.0
    a, b = _codes(left), _codes(right)
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


def changed_paragraphs(left: str, right: str) -> list[tuple[int, int]]:
    """(section, paragraph) numbers of ``left``, from 0, whose branch has no equal in ``right``."""
    if left[:ROOT_CHARS] == right[:ROOT_CHARS]:
        return []

    def paragraphs(fingerprint: str) -> list[tuple[int, int, str]]:
        out, section, paragraph, own = [], 0, 0, ""
        for i in range(ROOT_CHARS + 1, len(fingerprint), LEAF_CHARS):
            own += fingerprint[i : i + CODE_CHARS]
            mark = fingerprint[i + CODE_CHARS]
            if mark != "-":
                out.append((section, paragraph, own))
                section, paragraph, own = (section + 1, 0, "") if mark == "/" else (section, paragraph + 1, "")
        return out

    there = {p for _, _, p in paragraphs(right)}
    return [(s, p) for s, p, own in paragraphs(left) if own not in there]


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text."""
    return batch_column(lambda texts: pa.array(fingerprints(t.as_py() for t in texts), pa.string()), "string", text)


def likeness_of(left: Column, right: Column) -> Column:
    """``likeness`` of two fingerprint columns; NULL if either is."""

    def rows(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return batch_column(rows, "double", left, right)
