"""Corpus jobs over one folder of tables, each a function of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrank.llm import (
    decontamination,
    line_dedup,
    lm_score,
    mixing,
    quality,
    secret_scan,
    similarity_join,
    suffix_array,
    suffix_tree,
    token_counts,
    token_output,
)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def context_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of the corpus for every context limit, as a table by document length."""
    return token_counts.length_table(_read(spark, source_dir, "documents"))


def training_token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus as fixed-stride shards of token ids in training order."""
    return token_output.training_shards(_read(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    return mixing.mixed_words(_read(spark, source_dir, "documents"))


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's repetition measures and whether the quality rules keep it."""
    return _read(spark, source_dir, "documents").select("doc_id", quality.quality("text").alias("of")).select(
        "doc_id", *[F.col(f"of.{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "repeated_line_chars", "repeated_gram_chars")])


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256).alias("kept_sha256")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's line counts and a digest of what is left without lines that earlier documents have."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", _digest("text"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's number of shingles and the group of near copies it belongs to."""
    return similarity_join.similar_groups(_read(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, edited copies included."""
    return decontamination.find_leaks(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document's words fit their neighbours, by a model of all documents."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    return lm_score.score(documents, lm_score.train(documents)).drop("text")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's words, how many repeat earlier passages, and a digest of the others."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    return suffix_tree.drop_repeated_passages(documents).select(
        "doc_id", F.col("n_symbols").alias("n_words"), "n_removed", _digest("text"), "spans")


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's bytes, how many repeat earlier strings, in how many spans, and a digest of the others."""
    documents = _read(spark, source_dir, "documents").select("doc_id", "text")
    return suffix_array.drop_repeated_bytes(documents).select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), "n_removed", F.size("spans").cast("bigint").alias("n_spans"), _digest("text"))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of the known shapes, a digest of their places, and all places."""
    found = secret_scan.scan(_read(spark, source_dir, "documents").select("doc_id", "text"))
    names = [kind for kind, *_ in secret_scan.BASE_KINDS]
    base = F.filter("secrets", lambda s: s["order"] < len(names))

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["order"] == order)).cast("bigint")

    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(names)],
                        F.sha2(secret_scan.as_text(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("secrets")).alias("spans"))
