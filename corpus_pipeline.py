"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns the columns of
``documents``, with its decisions applied; the last returns packed pieces. The
result of every stage is written to the session's shared checkpoint folder and
read again, so a lost executor never sets the pipeline back by a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestknown.llm import jobs, line_rules, packing, personal_data, repeated_windows, shingle_join
from bestknown.session import work_dir


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """Replace the text and, where the table has it, its length."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return docs.select(*(f"`{c}`" for c in columns))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines; documents that the rules reject go."""
    judged = line_rules.judge(docs, into="_rules").where("_rules.kept")
    return _with_text(judged, F.col("_rules.clean_text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest doc_id of each group of near copies.

    Rows that repeat a doc_id count as one document, of which the row with the lowest
    text hash stays; rows without one all stay.
    """
    kept = shingle_join.components(docs).where("doc_id = component_id").select("doc_id")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    one_each = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min_by(row, F.xxhash64("text")).alias("_row"))
    return one_each.select("_row.*").union(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; every document stays."""
    found = repeated_windows.with_ranges(docs, into="_repeated")
    return _with_text(found, repeated_windows.without_ranges(F.col("text"), F.col("_repeated")), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_text(docs, personal_data.masked(F.col("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the cleaned documents into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, root = jobs.read_documents(spark, tables_dir), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage_{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
