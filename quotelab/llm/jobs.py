"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, data_dir)``, reads the whole of ``documents.parquet``
(doc_id, text, lang, source) there and returns one row per document, or what its
docstring says. Long results of an operator, such as texts, spans and token ids,
are returned as digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm import (
    bpe,
    feistel_shards,
    language_network,
    personal_data,
    piece_bpe,
    repeated_passages,
    secret_forest,
    simhash,
    template_decontamination,
    toxicity_network,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each document and a digest of what is left of it once passages of 35
    words that occur more than once are removed."""
    rest = repeated_passages.remove_repeated(_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the four kinds with a checked form, a
    digest of their places, and all spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.kind.isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
        for k in personal_data.BASE_KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id as text."""
    place = F.crc32(F.col("doc_id").cast("string")) % folds
    return F.coalesce(place == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels outside the held-out quarter."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(4, 2)
    network = toxicity_network.learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity_network.score_documents(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity_network.THRESHOLD).cast("int").alias("predicted"),
    )


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible credentials in each document, judged by a forest; only a digest and the
    length of each are returned."""
    docs = _table(spark, data_dir, "documents")
    found = secret_forest.find_secrets(docs, secret_forest.learn(docs))
    return found.select(
        "doc_id",
        "word",
        F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"),
        "score",
        "secret",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out third."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3, 1)
    network = language_network.learn(docs.where(~held_out))
    return language_network.identify_languages(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by 4-word shingles and at most 4 differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a question of ``benchmark.parquet``, as it is or with other
    numbers, names and units."""
    return template_decontamination.contaminated_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of each document.

    ``vocabulary`` is the path of a vocabulary file; without it, the file
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names is used.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_and_decode(_table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A reproducible shuffle of all documents into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return feistel_shards.shard_rows(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of each document.

    ``model`` is the path of a SentencePiece model; without it, the file
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names is used.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_bpe.encode_pieces(_table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs.periodic_runs`: the number of runs, the run with
    the most repeats (the first of equals), and digests of all runs and of the collapsed text."""
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
