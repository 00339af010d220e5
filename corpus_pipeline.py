"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and write token shards.

Every stage takes (spark, docs, source_dir) and works on all documents that the stage
before it kept. Stages hand over through Parquet, so a failed run can go on from the
last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrank.llm import decontamination, mixing, quality, similarity_join, token_output
from fieldrank.llm.tables import free_name, stored
from fieldrank.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are very short, repeat themselves or hold more symbols than prose."""
    return quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the smallest doc_id, of each group of near copies; of repeated rows, one.

    Near copies share at least 80% of their 5-word shingles.
    """
    row, own = free_name(docs, "group_row"), free_name(docs, "group_text")
    key = F.xxhash64("doc_id", "text")  # rows may share an id and hold different texts
    last = F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    keyed = docs.withColumn(row, F.coalesce(F.col("doc_id").cast("bigint"), last)).withColumn(own, key)  # no id: after all others
    found = stored(similarity_join.similar_groups(keyed, doc_id=row, words=5, percent=80, also=[own]))
    gone = found.filter("doc_id != component_id").select(own).distinct()
    kept = keyed.join(gone.hint("shuffle_hash"), own, "left_anti")
    if not found.groupBy("doc_id").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates([own])
    return kept.select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited ones included."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.drop_leaks(docs, benchmark)


def source_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document taken twice comes twice."""
    return mixing.mix_documents(docs)


def token_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the mix in training order."""
    return token_output.training_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("source weights", source_weights),
    ("token shards", token_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the token shards."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
