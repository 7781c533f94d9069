"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

``documents`` has ``doc_id`` and ``text``; ``labels`` marks some of them with
``quality`` and ``toxic``, 0 or 1. Tokenizer files are looked up in
``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown.llm import line_rules, minhash_groups, packing, personal_data, piece_codec, quality_model, repeated_windows, shingle_join, token_counts, toxicity_model

TOKEN_LIMIT = 2048


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, chosen by checksum; their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _with_labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return read_documents(spark, tables_dir), labels.where(~held_out(F.col("doc_id")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return read_documents(spark, tables_dir).select("doc_id", personal_data.personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose word shingles are at least 80 % alike."""
    return shingle_join.components(read_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted to the labels that are not held out."""
    docs, labels = _with_labels(spark, tables_dir)
    score = quality_model.score(F.col("text"), quality_model.fit(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict how severely toxic every document is; ``predicted`` is 1 for any severity above 0."""
    docs, labels = _with_labels(spark, tables_dir)
    found = toxicity_model.severity(F.col("text"), toxicity_model.fit(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.toxic_probability").alias("score"), (F.col("found.severity") > 0).cast("int").alias("predicted"),
        "found.expected_severity", "found.severity",
    )


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into word pieces and decode it again; digests of both."""
    found = piece_codec.encoded(F.col("text"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return read_documents(spark, tables_dir).select("doc_id", found.alias("found")).select("doc_id", "found.*")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure and judge every document by line-first rules."""
    judged = line_rules.judge(read_documents(spark, tables_dir).select("doc_id", "text"))
    return judged.select("doc_id", *(f"rules.{c}" for c in line_rules.MEASURES if c != "clean_text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 35 words that occurs more than once; digest what is left."""
    docs = repeated_windows.with_ranges(read_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select("doc_id", repeated_windows.digest(F.col("text"), F.col("repeated")).alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those above the limit."""
    n_tokens = token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return read_documents(spark, tables_dir).select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")).select(
        "*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def minhash_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 85 % alike, and mark the one to keep."""
    return minhash_groups.near_copies(read_documents(spark, tables_dir))
