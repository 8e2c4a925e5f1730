"""From raw documents to training tokens: drop poor documents and near-duplicates, cut out passages that earlier
documents have, drop documents with benchmark text, and encode what is left.

Each stage takes the session, the documents and the folder of the tables.  Its result is written as Parquet to the
shared folder, and the next stage reads it from there, so a lost executor costs no earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import bpe, decontam, passages, quality, simhash
from fleetcast.llm.corpus import table
from fleetcast.session import run_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality.verdict(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    return passages.without_passages(docs, passages.repeated_passages(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark text."""
    hits = f"{max(docs.columns, key=len)}_hits"  # longer than any column's name, so none of them
    found = decontam.with_contamination(docs, table(spark, tables_dir, "benchmark"), hits)
    return found.where(~decontam.contaminated(F.col(hits))).drop(hits)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each document and the text they decode to."""
    return bpe.tokenize_documents(docs, bpe.tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table: ``doc_id``, ``ids`` and ``decoded`` of every document kept."""
    docs, folder = table(spark, tables_dir, "documents"), run_path(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
