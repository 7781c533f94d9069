"""Stretches of a text that repeat themselves at once, such as a loop of a stuck generator.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that holds its period twice or more, is ``LEAST_WORDS`` long or longer,
and can't be extended.

The search is a sparse dynamic programme over diagonals. A diagonal is a lag
between equal words, and its match length tells for how many words they have
been equal. An earlier occurrence of a word starts a diagonal only if the words
before both differ; where the match ends, a diagonal of sufficient length gives a
run. Up to a lag of 15 the lengths grow word by word. For lags from 16, 32, 64 ...
on they grow by groups of as many words, since a shorter match can't give a run
there. So few diagonals ever start, and a text that repeats one word a million
times still costs time in proportion to its length, times the number of group sizes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bestknown.llm.columns import batch_column
from bestknown.llm.text_arrays import blocks, chain, mix

LEAST_WORDS = 12
FIRST_GROUP = 16

RUNS = "array<struct<start long, length long, period long>>"


class _Runs:
    """Runs found so far in one word array, by ascending period."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.reach = np.zeros(len(words), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> None:
        """Keep the runs whose period is their smallest: no earlier one from the same start holds its period twice."""
        own = self.reach[starts] < starts + 2 * periods
        starts, ends, periods = starts[own], ends[own], periods[own]
        np.maximum.at(self.reach, starts, ends)
        self.found.append((starts, ends - starts, periods))

    def end_of(self, start: int, period: int) -> int:
        """Where the words stop repeating with ``period``."""
        words, at, step = self.words, start + 2 * period, 64
        while at < len(words):
            other = np.flatnonzero(words[at : at + step] != words[at - period : at - period + len(words[at : at + step])])
            if len(other):
                return at + int(other[0])
            at, step = at + step, 2 * step
        return len(words)


def _short_lags(runs: _Runs) -> None:
    for lag in range(1, min(FIRST_GROUP, len(runs.words))):
        same = np.zeros(len(runs.words) - lag + 2, np.int8)
        same[1:-1] = runs.words[lag:] == runs.words[:-lag]
        edges = np.diff(same)
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = stops - starts >= max(lag, LEAST_WORDS - lag)
        runs.add(starts[long], stops[long] + lag, np.full(int(long.sum()), lag))


def _diagonal_starts(places: np.ndarray, groups: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal groups, ``size`` to ``2 * size - 1`` words apart, with different words before them.

    ``places`` are sorted by group, then place. Neighbouring entries with the same
    word before them are passed or taken as a whole.
    """
    span = np.int64(places.max()) + 1 + 2 * size
    key = groups * span + places
    new = np.append(True, (groups[1:] != groups[:-1]) | (before[1:] != before[:-1]))
    alike_from = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.arange(len(places))
    at = np.searchsorted(key, key - size, "right") - 1
    last = np.searchsorted(key, np.maximum(key - 2 * size + 1, groups * span))
    earlier_found, later_found = [], []
    while True:
        going = at >= last
        later, at, last = later[going], at[going], last[going]
        if not len(later):
            break
        low = np.maximum(alike_from[at], last)
        other = before[at] != before[later]
        n = (at - low + 1)[other]
        offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        earlier_found.append(places[np.repeat(low[other], n) + offsets])
        later_found.append(places[np.repeat(later[other], n)])
        at = low - 1
    join = lambda parts: np.concatenate(parts) if parts else places[:0]
    return join(earlier_found), join(later_found)


def _long_lags(runs: _Runs) -> None:
    words, size, hashes = runs.words, 1, mix(runs.words)
    places = np.arange(len(words))
    while 2 * size <= len(words):
        if size >= FIRST_GROUP:
            places = places[places < len(hashes)]
            order = np.argsort(hashes[places], kind="stable")
            in_order = hashes[places][order]
            new = np.append(True, in_order[1:] != in_order[:-1])
            shared = ~(new & np.append(new[1:], True))
            if not shared.any():
                return
            groups, by_group = (np.cumsum(new) - 1)[shared], places[order][shared]
            earlier, later = _diagonal_starts(by_group, groups, words[by_group - 1], size)
            lag = later - earlier
            # Two overlapping groups cover the whole period.
            second = later + lag - size
            inside = second < len(hashes)
            earlier, lag, second = earlier[inside], lag[inside], second[inside]
            whole = hashes[second] == hashes[second - lag]
            earlier, lag = earlier[whole], lag[whole]
            own = runs.reach[earlier] < earlier + 2 * lag
            earlier, lag = earlier[own], lag[own]
            runs.add(earlier, np.array([runs.end_of(s, q) for s, q in zip(earlier.tolist(), lag.tolist())], np.int64), lag)
            places = np.sort(by_group)
        hashes = chain(hashes[: len(hashes) - size], hashes[size:])
        size *= 2


def runs_of(words: np.ndarray, doc_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, and the text of each; sorted by text, start and period.

    ``words`` are word hashes, ``doc_words[i]:doc_words[i + 1]`` those of text ``i``.
    """
    # A mark of its own before each text and after the last keeps runs inside.
    n_texts = len(doc_words) - 1
    marks = mix(np.arange(1, n_texts + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    runs = _Runs(np.insert(words, doc_words, marks))
    _short_lags(runs)
    _long_lags(runs)
    starts, lengths, periods = (np.concatenate(parts) for parts in zip(*runs.found)) if runs.found else (np.zeros(0, np.int64),) * 3
    text = np.searchsorted(doc_words + np.arange(n_texts + 1), starts, "right") - 1
    starts = starts - doc_words[text] - text - 1
    order = np.lexsort((periods, starts, text))
    return starts[order], lengths[order], periods[order], text[order]


def _collapsed(raw: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> str:
    """The words outside all repetitions, joined by one space."""
    words = raw.split()
    if len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words).decode()


def periodic_runs(text: Column) -> Column:
    """Struct of ``n_words``, ``runs`` (start, length, period; by start, then period) and ``collapsed``.

    ``collapsed`` holds the text's words without those that repeat a run's first
    period, joined by one space. Runs may overlap. Words are runs of characters other
    than space and ``\\t`` to ``\\r``, numbered from 0. NULL, empty and blank texts
    have no words and no runs.
    """

    def rows(texts: pa.Array) -> pa.Array:
        n_words, counts, found, collapsed = [], [], [], []
        for block in blocks(t.as_py() for t in texts):
            *columns, owner = runs_of(block.words, block.doc_words)
            n = len(block.doc_words) - 1
            cuts = np.searchsorted(owner, np.arange(n + 1))
            n_words.append(np.diff(block.doc_words))
            counts.append(np.diff(cuts))
            found.append(columns)
            raw = block.data.tobytes()
            for i in range(n):
                own = slice(cuts[i], cuts[i + 1])
                collapsed.append(_collapsed(raw[block.doc_bytes[i] : block.doc_bytes[i + 1]], *(c[own] for c in columns)))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        items = pa.StructArray.from_arrays([pa.array(join(c).astype(np.int64)) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(join(counts))).astype(np.int32)), items)
        return pa.StructArray.from_arrays([pa.array(join(n_words), pa.int64()), runs, pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])

    return batch_column(rows, f"n_words long, runs {RUNS}, collapsed string", F.coalesce(text.cast("string"), F.lit("")))
