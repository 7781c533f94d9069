"""Operators on single texts, against the tokenizer libraries and brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bestknown.llm import line_rules, merkle, packing, personal_data, piece_codec, text_arrays, token_counts

# Made-up texts: odd white space, unknown characters, special strings, long runs.
ODD = [
    None, "", " ", "  a", "a  ", "\n\n x\t\x0b", "    " * 9 + "hello" + " " * 50 + "\n" + " " * 33, " " * 15, "▁▁a", "日本語 テスト\t\x00 ok",
    "é́ İSTANBUL ΣΑΣ ß ǅ <|endoftext|> don't <|startoftext|><|ENDOFTEXT|> 1234½", "aaaa" * 500, "a\x1cb\x85c\xa0e　f", "😀😀 👨‍👩‍👧 x<0x0A>", "<s> </s> <unk>",
]


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("doc_id % 5 = 0")
    return ODD + [r.text for r in docs.select("text").collect()]


@pytest.fixture(scope="module")
def table(spark, texts):
    """The texts with their position, and columns whose names clash with results."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, rules string")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def _by_id(df):
    return [r for _, r in sorted((r["doc_id"], r) for r in df.collect())]


def test_piece_ids_and_decoded_texts_equal_the_library(table, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row, text in zip(_by_id(table.select("doc_id", piece_codec.encoded(F.col("text"), path).alias("e")).select("doc_id", "e.*")), texts):
        ids = library.encode(text or "")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))


def test_piece_ids_round_trip(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = piece_codec.codec(f.read())
    for text in texts[1:40]:
        if text:
            assert codec.decode(codec.ids(text)) == text.replace("▁", " ")


def test_token_counts_equal_the_library(table, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n for r in _by_id(table.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")))] == expected


def test_packing_holds_every_token_once_without_padding(table, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(table.repartition(3), path).collect()
    ids = [np.array([*e.ids, packing.END_ID], "<u4") for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    at, used = Counter(), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.start, p.doc_tokens, p.ids_crc32) == (at[p.doc_id], len(ids[p.doc_id]), zlib.crc32(own.tobytes()))
        at[p.doc_id] += p.length
    assert all(at[i] == len(own) for i, own in enumerate(ids))
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert all(n <= packing.WINDOW and n & (n - 1) == 0 for n in used.values())


def test_packing_gives_short_documents_short_contexts():
    packer = packing.Packer(0, step_tokens=4096)
    for i, n in enumerate([1536] * 4 + [512] * 40 + [200, 56] * 40):
        packer.add(i, np.zeros(n, "<u4"))
    packer.finish()
    names = [c.split()[0] for c in packing.PIECES.split(", ")]
    pieces = [dict(zip(names, row)) for row in packer.drain()]
    assert all(p["length"] == p["doc_tokens"] for p in pieces)
    sequences = {p["sequence_id"]: (p["sequence_length"], p["step_group"]) for p in pieces}
    assert Counter(n for n, _ in sequences.values()) == {2048: 4, 512: 36, 256: 40}
    assert Counter((n, n * k) for (n, _), k in Counter(sequences.values()).items()) == {(2048, 4096): 2, (512, 4096): 4, (512, 2048): 1, (256, 4096): 2, (256, 2048): 1}


def test_packing_an_empty_table(table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(table.limit(0), path).collect() == []


def test_line_rules_measure_like_a_row_loop(table, texts):
    word = re.compile("[^\x20\x09-\x0d]+")
    judged = line_rules.judge(table)
    assert judged.columns == ["doc_id", "text", "n_tokens", "rules"]
    for row, text in zip(_by_id(judged.select("doc_id", "rules.*")), texts):
        text = text or ""
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        )
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.base_failed and row.kept)


def test_line_rules_remove_page_furniture(spark):
    # Made-up page text.
    prose = " ".join(f"Sentence{i} says{i} plain{i} things{i} here{i}." for i in range(12))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, f"{menu}\n{prose}\nAll rights reserved."), (2, f"{menu}\n" * 20 + prose), (3, " ".join(f"WORD{i}!!" for i in range(80)))]
    found = {r.doc_id: r.rules for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).where("rules.kept or true").collect()}
    assert found[1].kept and found[1].clean_text == prose
    assert not found[2].kept and not found[3].kept


def test_boilerplate_phrases_are_whole_words(spark):
    # Made-up lines.
    clean = [
        "The recipe makes twelve cookies.", "He wrote the first version in JavaScript in ten days.", "You can read more in the appendix.", "Home is where they sign in the evening.",
        "She started a blog in 2015.", "The catalog in the hall lists them.", "He praised the design in his talk.", "They design upholstery and sign upon delivery.",
    ]
    furniture = ["Log in", "Log into your account", "Sign in or sign up!", "We use cookies.", "Unsubscribe", "For subscribers: our newsletters", "[Read more]", "Please enable JavaScript"]
    furniture += ["Home", "Alle Rechte vorbehalten.", "Impressum | Datenschutz", "Kontakt", "© 2024 Tous droits réservés", "Lire la suite", "À propos", "Política de privacidad", "Iniciar sesión", "Inicio"]
    lines = spark.createDataFrame([(line,) for line in clean + furniture], "line string")
    assert [r.line for r in lines.where(~line_rules.line_fails(F.col("line"))).collect()] == clean


def test_personal_data_equals_plain_patterns(table, texts):
    # Made-up addresses and numbers.
    odd = ["a@b@c.d.e f@g..h a@b.c@d.e", "1.2.3.4.5.6.7.8 001.2.3.4 256.1.1.1", "+1 2 3456789 .-+1(((2 +49 (30) 901820", "4111 1111 1111 1111 4111-1111-1111-1112", "@" * 5000 + "a" * 5000]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for text in odd + [t for t in texts if t]:
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                        "card": 13 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                    expected.append((kind, m.start(), m.end()))
        assert personal_data.certain_spans(text) == expected


def test_weaker_kinds_need_checksums_or_context():
    # Made-up numbers; the account is the published example of its format.
    kinds = lambda text: [k for k, _, _ in personal_data.find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["account"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("phone: 212-555-0147") == ["local_phone"] and kinds("part 212-555-0147") == []
    assert personal_data.mask("write to a.b@example.com, ssn 078-05-1120") == "write to <email>, ssn <identity>"


def test_accounts_end_before_the_words_that_follow():
    # Published examples of their formats (the last with a made-up country); the words around them are made up.
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466", "GB82 WEST 1234 5698 7654 32"]
    own = "2100 0418 4502 0005 1332"
    check = next(f"{n:02}" for n in range(2, 99) if personal_data.mod_97(f"QX{n:02} {own}"))
    for account in [*accounts, f"QX{check} {own}"]:
        for written in (account, account.replace(" ", "")):
            for after in ("", " BIC CAIXESBB", " EUR 20", " 2024", " A", " CAIX ESBB XXX", " now"):
                assert personal_data.mask(f"pay to {written}{after}") == f"pay to <account>{after}"
    assert personal_data.mask(f"REF AB12 {accounts[0]} {accounts[3]} BIC") == "REF AB12 <account> <account> BIC"
    assert personal_data.mask("ES92 2100 0418 4502 0005 1332 BIC") == "ES92 2100 0418 4502 0005 1332 BIC"


def test_fingerprints_tell_equal_texts_and_locate_edits():
    text = "one two three\nfour five six\n\nseven eight nine"
    same, edited, spaced = merkle.fingerprints([text, text.replace("five", "5"), text + " "])
    assert merkle.fingerprints(["before", text])[1] == same
    assert merkle.changed_paragraphs(same, edited) == [(0, 1)] and merkle.changed_paragraphs(same, same) == []
    assert merkle.likeness(same, same) == 1 and 0.5 < merkle.likeness(same, edited) < 1
    assert spaced != same and len({*merkle.fingerprints([None, "", " ", "\n"])}) == 3


def test_long_digit_runs_and_words_inside_words():
    # Made-up numbers.
    assert personal_data.certain_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert personal_data.find_spans("the hotel part 212-555-0147, typically") == []
    assert personal_data.find_spans("Tel. 212-555-0147") == [("local_phone", 5, 17)]


def test_a_million_spaces_are_packed(spark, tokenizer_dir):
    text = "a" + " " * 1_000_001 + "b"
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{tokenizer_dir}/byte_bpe_50k.json").collect()
    assert sum(r.length for r in rows) == 1_000_003 and {r.doc_tokens for r in rows} == {1_000_003}


def test_very_long_words_keep_the_libraries_ids(tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    word = "".join(random.Random(8).choices("abcdefghijklmnopqrstuvwxyzABCXYZ0123456789+/é", k=100_000))
    library = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        own = piece_codec.PieceCodec(f.read())
    assert own.ids(word) == library.encode(word)
    with open(f"{tokenizer_dir}/word_bpe_49k.json", "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    letters = "".join(c for c in word if c.isalpha())
    assert counter.count([letters]) == [len(Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json").encode(letters, add_special_tokens=False).ids)]


def test_merkle_roots_equal_a_plain_tree(texts):
    digest = lambda b: hashlib.blake2b(b, digest_size=16).digest()
    for text, found in zip(texts, merkle.fingerprints(texts)):
        raw = (text or "").encode()
        words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0d]+", raw)]
        sections, start = [[]], 0
        for (_, end), (following, _) in zip(words, words[1:]):
            if breaks := raw.count(b"\n", end, following):
                sections[-1].append(digest(raw[start:following]))
                start = following
                if breaks > 1:
                    sections.append([])
        sections[-1].append(digest(raw[start:]))
        expected = digest(b"".join(digest(b"".join(s)) for s in sections)) if words else digest(raw)
        assert found.split(":")[0] == expected.hex()


def test_words_that_swap_two_letters_everywhere_differ():
    # The Thue-Morse word and its mirror image collide under polynomial hashes.
    a = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    b = a.translate(str.maketrans("ab", "ba"))
    hashes = next(text_arrays.blocks([a, b])).words
    assert hashes[0] != hashes[1]
    roots = merkle.fingerprints([a, b])
    assert roots[0][:32] != roots[1][:32] and merkle.likeness(*roots) < 1
