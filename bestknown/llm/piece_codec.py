"""SentencePiece BPE encoding and decoding as vectorised merge rounds.

A text is cut where no vocabulary piece can reach across (before a run of
spaces), every distinct chunk of a batch is merged once together with all
others (``merge_rounds``), and the texts are put together from the chunks.
Characters outside the vocabulary become byte pieces. Ids and decoded texts
equal those of the sentencepiece library for models without a character map
that keep white space, add a leading space and fall back to bytes; other
models are refused.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from bestknown.llm.columns import batch_column, read_local_file
from bestknown.llm.merge_rounds import MergeTable, merge_words

SPACE = "▁"
LONGEST_SPACE_PIECE = 16
CHUNKS = re.compile(f"{SPACE}{{16}}(?={SPACE}{{16}})|{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_CHUNKS = 500_000
BATCH_CHARS = 4_000_000

RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    """One model's pieces, merge table and a bounded cache of merged chunks."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, type(proto.pieces[0])
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or not norm.escape_whitespaces):
            raise ValueError("only BPE models with byte fallback that keep the text as it is are supported")
        pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or max(len(p) for p in pieces if not p.strip(SPACE)) > LONGEST_SPACE_PIECE:
            raise ValueError("a piece reaches across words")
        self.byte_ids = np.zeros(256, np.int64)
        self.surface: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                self.surface.append(bytes([int(p.piece[1:-1], 16)]))
            else:
                self.surface.append(p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"")
        # Symbols: piece ids, then one for each code point that is no piece of its own.
        self.n_pieces = len(proto.pieces)
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.n_pieces
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        symbol = lambda part: pieces.get(part, int(self.of_char[ord(part)]) if len(part) == 1 else None)
        ranks = {i: int(-proto.pieces[i].score) for i in pieces.values()}
        tied = min((r for r, n in zip(*np.unique(list(ranks.values()), return_counts=True)) if n > 1), default=np.iinfo(np.int64).max)
        pairs = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, ranks[i], i))
        self.table = MergeTable(pairs, self.n_pieces + 0x110000, int(tied))
        self.cache: dict[str, tuple[int, str, bytes]] = {}

    def _merge(self, chunks: list[str]) -> None:
        """Add chunks to the cache: number of ids, the ids joined by commas, decoded bytes."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        symbols, lengths = merge_words(self.of_char[points], np.fromiter(map(len, chunks), np.int64, len(chunks)), self.table)
        ids, at = symbols.tolist(), 0
        for chunk, n in zip(chunks, lengths.tolist()):
            own = ids[at : at + n]
            at += n
            if max(own) >= self.n_pieces:
                own = [j for i in own for j in ([i] if i < self.n_pieces else self.byte_ids[list(chr(i - self.n_pieces).encode())].tolist())]
            self.cache[chunk] = len(own), ",".join(map(str, own)), b"".join([self.surface[i] for i in own])

    def encode(self, texts: list[str]) -> list[list[tuple[int, str, bytes]]]:
        """The merged chunks of each text, in order."""
        cut = [CHUNKS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(dict.fromkeys(c for chunks in cut for c in chunks if c not in self.cache))
        if len(self.cache) + len(new) > CACHED_CHUNKS:
            self.cache.clear()
            new = list({c for chunks in cut for c in chunks})
        if new:
            self._merge(new)
        return [[self.cache[c] for c in chunks] for chunks in cut]

    def ids(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self.encode([text])[0] for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the leading space that encoding adds is taken off."""
        return _without_prefix(b"".join(self.surface[i] for i in ids)).decode("utf-8", "replace")


def _without_prefix(raw: bytes) -> bytes:
    return raw[1:] if raw[:1] == b" " else raw


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def in_slices(texts: list[str], chars: int = BATCH_CHARS):
    """Consecutive texts of about ``chars`` characters; a longer text comes alone."""
    held, size = [], 0
    for t in texts:
        if held and size + len(t) > chars:
            yield held
            held, size = [], 0
        held.append(t)
        size += len(t)
    if held:
        yield held


def encoded(text: Column, model_path: str) -> Column:
    """Struct of ``RESULT`` for a text column: ids by the model, then decoded again.

    NULL counts as the empty text, which has no ids.
    """
    model = read_local_file(model_path)

    def rows(texts: pa.Array) -> pa.Array:
        own = codec(model)
        out = []
        for part in in_slices([t or "" for t in texts.to_pylist()]):
            for chunks in own.encode(part):
                decoded = _without_prefix(b"".join([c[2] for c in chunks]))
                out.append((
                    sum([c[0] for c in chunks]),
                    hashlib.sha256(",".join([c[1] for c in chunks]).encode()).hexdigest(),
                    hashlib.sha256(decoded).hexdigest(),
                ))
        n, ids, decoded = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    return batch_column(rows, RESULT, text)
