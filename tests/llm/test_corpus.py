"""Operators on a whole corpus, against brute-force versions, and models on held-out rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bestknown.llm import jobs, quality_model, minhash_groups, prefix_trie, repeated_windows, shingle_join, star_links, toxicity_model
from bestknown.operators.components import component_labels


def _words(text):
    return (text or "").encode().split()


def _mutated(rng, base, share):
    return " ".join(rng.choice("xyz") + str(rng.random()) if rng.random() < share else w for w in base)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: near copies around the similarity limit, tiny texts, repeats, NULL ids."""
    rng = random.Random(3)
    base, short = [f"w{i}" for i in range(120)], "the of a to in".split()
    rows = [(i, _mutated(rng, base, 0.015), None) for i in range(150)]
    rows += [(1000 + i, " ".join(rng.choice(short) for _ in range(rng.randint(1, 12))), "x") for i in range(400)]
    rows += [(2000 + i, t, "x") for i, t in enumerate([None, "", " \n", "b " * 36, "c " * 35, " d e" * 40 + "\n x", " d e" * 40 + "\n x"])]
    rows += [(7, rows[7][1], "again"), (None, rows[3][1], "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")


@pytest.mark.parametrize("words, percent, join", [(5, 80, shingle_join.components), (3, 85, minhash_groups.near_copies)])
def test_components_equal_all_pairs(corpus, words, percent, join):
    rows = [r for r in corpus.collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        text = [w.lower() for w in _words(r.text)]
        sets[r.doc_id] = {tuple(text[i : i + words]) for i in range(max(len(text) - words + 1, 1))} if text else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if x == old else x for d, x in label.items()}
    found = join(corpus).collect()
    assert len(found) == len(rows) + 1
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.component_id == label[r.doc_id] for r in found if r.doc_id is not None)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_large_groups_are_compared_in_blocks(corpus, monkeypatch):
    whole = sorted(shingle_join.components(corpus).where("doc_id is not null").collect())
    monkeypatch.setattr(star_links, "BLOCK_TEXTS", 20)
    assert sorted(shingle_join.components(corpus).where("doc_id is not null").collect()) == whole


def test_repeated_passages_equal_a_word_loop(corpus):
    found = repeated_windows.with_ranges(corpus)
    assert found.columns == ["doc_id", "text", "key", "repeated"]
    text, ranges = F.col("text"), F.col("repeated")
    rows = found.select("text", repeated_windows.digest(text, ranges).alias("d"), repeated_windows.without_ranges(text, ranges).alias("kept")).collect()
    times = Counter(tuple(w[i : i + 35]) for w in (_words(r.text) for r in rows) for i in range(len(w) - 34))
    assert max(times.values()) > 2
    for r in rows:
        words, gone = _words(r.text), set()
        for i in range(len(words) - 34):
            if times[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = [w for i, w in enumerate(words) if i not in gone]
        assert (r.d.n_words, r.d.n_removed, r.d.kept_sha256) == (len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
        assert _words(r.kept) == kept and (r.kept is None) == (r.text is None)


def test_empty_corpus(corpus):
    none = corpus.limit(0)
    assert shingle_join.components(none).collect() == [] and repeated_windows.with_ranges(none).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + F.when(F.col("id") == 150, 0).otherwise(1)).alias("b"))
    labels = component_labels(edges)
    assert labels.count() == 301 and labels.select("label").distinct().count() == 2


def test_models_on_held_out_rows(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    quality = jobs.quality_scores(spark, tables).join(labels, "doc_id").where("held_out")
    assert quality.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    toxic = jobs.toxicity_severity(spark, tables).join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    share = dict(map(tuple, toxic))
    assert share[0] < 0.02 and share[1] > 0.7


def test_models_without_labels(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r[0] for r in corpus.select(quality_model.score(F.col("text"), quality_model.fit(corpus, labels))).collect()} == {0.5}
    severity = toxicity_model.severity(F.col("text"), toxicity_model.fit(corpus, labels))
    assert {r[0].severity for r in corpus.select(severity).collect()} == {0}


def test_severity_grades_stay_in_order():
    # Made-up grades: feature g means grade g; 0 has none.
    rng = np.random.default_rng(1)
    grades = rng.integers(0, 4, 600)
    indices = [np.unique(np.append(rng.integers(100, 200, 5), np.arange(g))) for g in grades]
    model = toxicity_model.cumulative_link(grades, indices, [np.ones(len(i)) for i in indices])
    weights, cuts = np.split(model, [-3])
    assert (np.diff(cuts) > 0).all()
    predicted = np.array([(weights[i].sum() > cuts).sum() for i in indices])
    assert (predicted == grades).mean() > 0.9


def test_pipeline_applies_every_stage(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.schema.names == docs.schema.names, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < n
