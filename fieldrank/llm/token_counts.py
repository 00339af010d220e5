"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are encoded where they lie and only (length, documents) pairs are
shuffled, added up on the way. Sums over all longer lengths then say, for any
context limit, how many tokens remain when longer documents are cut at it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.llm.tokenizing import encoder, shared_ranks

#: Lengths that are summed up together before single ones.
RANGE = 1024


def n_tokens(documents: DataFrame, rank_file: str | None = None, text: str = "text") -> Column:
    """Number of tokens of each document's whole text; 0 for a null text."""
    ranks = shared_ranks(documents.sparkSession, rank_file)

    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(ranks.value).encode
        return pa.array([len(encode(text.as_py())) // 2 for text in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(F.col(text))


def length_table(documents: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """One row for each length that occurs, as a context limit.

    ``n_documents`` have exactly ``n_tokens`` tokens; ``documents_from`` and
    ``tokens_from`` count those with at least as many; ``truncated_total`` is the
    number of tokens left when every document is cut at this length, and ``total``
    the number without a limit. An empty table gives no rows.
    """
    histogram = (documents.select(n_tokens(documents, rank_file, text).alias("n_tokens"))
                 .groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
                 .withColumn("range", F.floor(F.col("n_tokens") / RANGE)))
    tokens = F.col("n_tokens") * F.col("n_documents")
    # lengths up to the longest document: few rows, summed by range first
    ranges = histogram.groupBy("range").agg(F.sum("n_documents").alias("in_range"), F.sum(tokens).alias("tokens_in_range"))
    longer = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("range", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(new) for c, new in (
        ("in_range", "documents_above"), ("tokens_in_range", "tokens_above"))],
        F.sum("tokens_in_range").over(Window.partitionBy()).alias("total"))
    own = Window.partitionBy("range").orderBy(F.desc("n_tokens"))
    return (histogram.join(ranges, "range")
            .withColumn("documents_from", F.col("documents_above") + F.sum("n_documents").over(own))
            .withColumn("tokens_from", F.col("tokens_above") + F.sum(tokens).over(own))
            .withColumn("truncated_total", F.col("total") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
            .select("n_tokens", "n_documents", "documents_from", "tokens_from", "truncated_total", "total"))


def at_limits(lengths: DataFrame, limits: list[int]) -> DataFrame:
    """Total tokens of the corpus when documents are cut at each of some context limits."""
    asked = lengths.sparkSession.createDataFrame([(limit,) for limit in limits], "context_limit bigint")
    cut = F.least("n_tokens", "context_limit") * F.col("n_documents")
    return (lengths.join(F.broadcast(asked)).groupBy("context_limit").agg(
        F.sum(cut).alias("truncated_total"),
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_documents")).otherwise(0)).alias("n_cut")))


def quantile(lengths: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents do not exceed; None without documents."""
    n = lengths.agg(F.sum("n_documents")).first()[0]
    if n is None:
        return None
    within = F.lit(n) - F.col("documents_from") + F.col("n_documents")
    return lengths.filter(within >= share * n).agg(F.min("n_tokens")).first()[0]
