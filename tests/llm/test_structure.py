"""Repetition inside texts and shared beginnings of conversations, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bestknown.llm.periodic_runs import periodic_runs
from bestknown.llm.prefix_trie import trie


def _runs(words):
    """Every maximal repetition of at least 12 words with its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_loop_over_periods(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "é b\n" * 40, "x" * 5000]
    for _ in range(150):  # made-up texts with loops of many lengths
        words = [f"w{rng.randrange(rng.choice([2, 3, 60]))}" for _ in range(rng.choice([10, 60, 300]))]
        for _ in range(rng.randrange(3)):
            start, period = rng.randrange(len(words)), rng.randrange(1, len(words) // 2)
            for i in range(start + period, min(len(words), start + 3 * period)):
                words[i] = words[i - period]
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", periodic_runs(F.col("text")).alias("r")).collect()
    for text, r in rows:
        words = (text or "").split()
        expected = _runs(words)
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), expected)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_million_equal_words(spark):
    r = spark.range(1).select(periodic_runs(F.repeat(F.lit("a "), F.lit(1_000_000))).alias("r")).first()[0]
    assert [tuple(x) for x in r.runs] == [(0, 1_000_000, 1)] and r.collapsed == "a"


@pytest.mark.parametrize("block_turns", [2, 8])
def test_trie_equals_nested_prefixes(spark, block_turns):
    rng = random.Random(6)
    # Made-up chats over few phrases, so that many begin alike; one is long.
    turns = {c: [(rng.choice(["user", None]), rng.choice(["hi", "hello", None])) for _ in range(rng.randrange(1, 7))] for c in range(60)}
    turns[100] = turns[7] + [("user", "more")] * 45
    turns[101] = turns[100][:-1]
    rows = [(c, i or None, r, t, "extra") for c, ts in turns.items() for i, (r, t) in enumerate(ts)] + [(None, 1, "user", "lost", "extra")]
    nodes, ends = trie(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"),
        spark.createDataFrame([(500,), (501,)], "conv_id long"), block_turns,
    )
    members = {}
    for c, ts in [*turns.items(), (500, []), (501, [])]:
        path = tuple((r or "", t or "") for r, t in ts)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    expected = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(k[:-1] == n for k in members if k) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        expected.append((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children, leaves, saved))
    columns = "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_chars"
    assert sorted(map(tuple, nodes.select(*columns).collect())) == sorted(expected)
    assert ends.join(nodes.select("node_a", "node_b", "depth"), ["node_a", "node_b"]).where("depth = 0").count() == 2


def test_no_conversations(spark):
    nodes, ends = trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.collect() == [] and ends.collect() == []
