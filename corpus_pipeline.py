"""Cleaning and encoding of a document corpus for language-model training.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written as
Parquet and read again as the next stage's ``docs``. The stages drop toxic documents,
keep one document of each group of near copies, drop documents that hold benchmark
questions, mask credentials, and encode what is left. All stages but the last return
the columns of ``documents``; null ids and texts are kept like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelab.llm import bpe, secret_forest, simhash, template_decontamination, toxicity_network
from quotelab.session import output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    network = toxicity_network.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity_network.keep_clean(docs, network)


def _nested(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, beside their id and a hash of their text, so that no column of
    ``docs`` can clash with one that is joined."""
    return docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id (null ids
    come last), and of those with one id, the first by content."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = simhash.near_duplicate_groups(docs).groupBy("component").agg(F.min(place).alias("first"))
    chosen = firsts.select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    # rows equal in id and text are in one group
    order = Window.partitionBy("id", "hash").orderBy(F.xxhash64("row"))
    return (
        _nested(docs)
        .join(chosen, F.expr("id <=> first_id and hash = first_hash"), "left_semi")
        .withColumn("place", F.row_number().over(order))
        .where("place = 1")
        .select("row.*")
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, not even with other numbers or names."""
    questions = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = template_decontamination.contaminated_documents(docs, questions)
    held = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct()
    return _nested(docs).join(held, F.expr("id <=> leak_id and hash = leak_hash"), "left_anti").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    forest = secret_forest.learn(docs)
    return docs.withColumn("text", secret_forest.mask_secrets(F.col("text"), forest))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, by the vocabulary file
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_decode(docs, path).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
