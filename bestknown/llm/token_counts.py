"""Token counts of a lower-casing BPE tokenizer by rank-synchronous merging.

Only counts are needed, so no ids are built: the distinct pre-tokens of a
batch are held as ragged arrays, merged together rank by rank
(``merge_rounds``), and the surviving symbols are counted. Counts equal those
of the tokenizers library for the file's own normaliser and split rule:
NFC, lower case, letters together, digits one by one, other characters
together, white space dropped. Special strings inside a text count as one
token each, as is that library's default.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from bestknown.llm.columns import batch_column, read_local_file
from bestknown.llm.merge_rounds import MergeTable, merge_words
from bestknown.llm.piece_codec import in_slices

PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
CACHED_WORDS = 1_000_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class TokenCounter:
    """Counts for one tokenizer file, with a bounded cache of counted words."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["end_of_word_suffix"] != WORD_END or split["pattern"]["Regex"] != PRE_TOKENS:
            raise ValueError("only tokenizers with word ends and this module's split rule are supported")
        vocab = model["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.table = MergeTable(((vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)), len(vocab))
        chars = byte_characters()
        self.inner = np.array([vocab[chars[b]] for b in range(256)])
        self.last = np.array([vocab[chars[b] + WORD_END] for b in range(256)])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.words = regex.compile(PRE_TOKENS)
        self.cache: dict[str, int] = {}

    def _merge(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        self.cache.update(zip(words, merge_words(symbols, lengths, self.table)[1].tolist()))

    def _pre_tokens(self, text: str) -> list[str]:
        if not text.isascii():
            # One character at a time, as the library lowers them: no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words.findall(text.lower())

    def count(self, texts: list[str]) -> list[int]:
        specials = [len(self.special.findall(t)) if "<|" in t else 0 for t in texts]
        cut = [
            self._pre_tokens(t) if not n else [w for part in self.special.split(t) for w in self._pre_tokens(part)]
            for t, n in zip(texts, specials)
        ]
        new = list({w for words in cut for w in words if w not in self.cache})
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list({w for words in cut for w in words})
        if new:
            self._merge(new)
        get = self.cache.__getitem__
        return [n + sum(map(get, words)) for n, words in zip(specials, cut)]


@lru_cache(maxsize=2)
def counter(file: bytes) -> TokenCounter:
    return TokenCounter(file)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens (long) of each text; NULL and empty texts have none."""
    file = read_local_file(tokenizer_path)

    def rows(texts: pa.Array) -> pa.Array:
        own = counter(file)
        parts = in_slices([t or "" for t in texts.to_pylist()])
        return pa.array([n for part in parts for n in own.count(part)], pa.int64())

    return batch_column(rows, "long", text)
