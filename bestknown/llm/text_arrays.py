"""Words and byte ranges of many texts as flat numpy arrays.

Texts of an Arrow batch are laid end to end in one byte array and hashed
together, so no Python code runs per word. A word's hash sums a random value for
each of its bytes and their places in the word. A word is a run of bytes other than
space and ``\\t`` to ``\\r``; UTF-8 never uses these bytes inside a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1_000_000


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case`` A-Z take those of a-z."""
    values = np.random.default_rng(20_231).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two parts, order-sensitive."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


@dataclass
class Block:
    """Some consecutive texts: their bytes, and their words with hashes.

    ``doc_words[i]:doc_words[i + 1]`` are the words of text ``i``;
    ``doc_bytes`` likewise for bytes, with one separator after each text.
    """

    data: np.ndarray
    doc_bytes: np.ndarray
    doc_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.doc_words) - 1), np.diff(self.doc_words))


@lru_cache(maxsize=2)
def _word_bytes(letters_only: bool) -> np.ndarray:
    """Whether each byte belongs to words; letters are A-Z, a-z and every byte of other characters."""
    byte = np.arange(256)
    if letters_only:
        return ((byte | 32) >= 97) & ((byte | 32) <= 122) | (byte >= 128)
    return (byte != 32) & ((byte < 9) | (byte > 13))


def _block(encoded: list[bytes], fold_case: bool, letters_only: bool) -> Block:
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    doc_bytes = np.concatenate(([0], np.cumsum(lengths + 1)))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _word_bytes(letters_only)[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    words = sequence_hashes(_byte_values(fold_case)[data], starts, ends)
    return Block(data, doc_bytes, np.searchsorted(starts, doc_bytes), starts, ends, words)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each sequence ``values[start:end]``; every value is first mixed with its place in the sequence.

    Sequences are in ascending order and don't overlap.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    total = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(mix(values[starts[0] :] + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), out=total[1:])
    return mix(total[ends - starts[0]] - total[starts - starts[0]] + (ends - starts).astype(np.uint64))


def blocks(texts: Iterable[str | None], fold_case: bool = False, letters_only: bool = False) -> Iterator[Block]:
    """Hash texts in blocks of about ``BLOCK_BYTES``; a longer text is a block of its own.

    NULL counts as the empty text. With ``letters_only`` everything but letters
    separates words.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BLOCK_BYTES:
            yield _block(held, fold_case, letters_only)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _block(held, fold_case, letters_only)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the last ``width - 1`` entries are cut off.

    Windows run across text boundaries; callers drop those.
    """
    if len(words) < width:
        return words[:0]
    out, at, part, size = None, 0, words, 1
    count = len(words) - width + 1
    while size <= width:
        if width & size:
            piece = part[at : at + count]
            out = piece if out is None else chain(out, piece)
            at += size
        size *= 2
        if size <= width:
            part = chain(part[: len(part) - size // 2], part[size // 2 :])
    return out if width > 1 else words
