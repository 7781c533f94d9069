"""Byte-pair merges of many words at once, on flat arrays.

All words lie end to end in one symbol array. Each round looks up the rank of
every neighbouring pair, takes the minimum per word, merges every leftmost
non-overlapping pair of that rank in all words together, and drops the merged
symbols. Words without a mergeable pair leave the working arrays. The result
equals merging one pair at a time, because a trained vocabulary gives a piece
a later rank than the pieces it is made of.

Long words are first cut between symbols that no piece of the vocabulary holds side
by side. No merge can reach across such a place, and a word of a million random
letters becomes many short ones.

Pieces that share one rank (runs of spaces in some vocabularies) do depend on
the order, so from ``tied_from`` on only the leftmost pair of a word merges in
a round.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NO_RANK = np.iinfo(np.int64).max
LONG_WORD = 200


class MergeTable:
    """Ranks and results of mergeable symbol pairs, as sorted arrays."""

    def __init__(self, pairs: Iterable[tuple[int, int, int, int]], n_symbols: int, tied_from: int = NO_RANK) -> None:
        """``pairs``: (left symbol, right symbol, rank, merged symbol)."""
        table = np.array(sorted(pairs), np.int64).reshape(-1, 4)
        self.n_symbols = n_symbols
        self.keys = np.append(table[:, 0] * n_symbols + table[:, 1], NO_RANK)
        self.ranks = np.append(table[:, 2], NO_RANK)
        self.merged = np.append(table[:, 3], 0)
        self.tied_from = tied_from
        self.neighbours = self._neighbours(table)

    def _neighbours(self, table: np.ndarray) -> np.ndarray:
        """Sorted keys of the base symbols that meet where two symbols merge."""
        first, last = np.arange(self.n_symbols), np.arange(self.n_symbols)
        left, right, merged = table[:, 0], table[:, 1], table[:, 3]
        # Each pass resolves one more level of pieces made of pieces.
        while (first[merged] != first[left]).any() or (last[merged] != last[right]).any():
            first[merged], last[merged] = first[left], last[right]
        return np.unique(last[left] * self.n_symbols + first[right])

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether some piece holds the base symbols side by side."""
        key = left * self.n_symbols + right
        return np.isin(key, self.neighbours)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair; pairs that don't merge get the last index, whose rank is NO_RANK."""
        key = left * self.n_symbols + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)


def _leftmost(hits: np.ndarray) -> np.ndarray:
    """Positions to merge: in a run of overlapping hits every second one, from the left."""
    at = np.flatnonzero(hits)
    order = np.arange(len(at))
    run_start = np.ones(len(at), bool)
    run_start[1:] = np.diff(at) != 1
    return at[(order - np.maximum.accumulate(np.where(run_start, order, 0))) % 2 == 0]


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge until no pair remains; returns the symbols in word order and the new lengths.

    Every word has at least one symbol.
    """
    if len(lengths) and lengths.max() > LONG_WORD:
        new = np.ones(len(symbols), bool)
        new[1:] = ~table.meet(symbols[:-1].astype(np.int64), symbols[1:].astype(np.int64))
        first = np.cumsum(lengths) - lengths
        new[first] = True
        parts = np.flatnonzero(new)
        symbols, part_lengths = _merge_parts(symbols, np.diff(np.append(parts, len(symbols))), table)
        return symbols, np.add.reduceat(part_lengths, np.searchsorted(parts, first))
    return _merge_parts(symbols, lengths, table)


def _merge_parts(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    done_symbols, done_words = [], []
    word = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int64)
    while len(symbols):
        pair = np.full(len(symbols), len(table.keys) - 1)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pair[inside] = table.find(symbols[inside], symbols[inside + 1])
        rank = table.ranks[pair]
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(rank, first)
        sizes = np.diff(np.append(first, len(word)))
        best_here = np.repeat(best, sizes)
        open_ = best_here != NO_RANK
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, pair, rank, best_here = (a[open_] for a in (symbols, word, pair, rank, best_here))
            if not len(symbols):
                break
        at = _leftmost(rank == best_here)
        if table.tied_from != NO_RANK:
            new_word = np.ones(len(at), bool)
            new_word[1:] = word[at[1:]] != word[at[:-1]]
            at = at[new_word | (rank[at] < table.tied_from)]
        symbols[at] = table.merged[pair[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word = symbols[keep], word[keep]
    if not done_words:
        return symbols, lengths[:0]
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], np.bincount(word, minlength=len(lengths))
