"""A keyed table kept current by streaming micro-batches, on plain Parquet.

Each micro-batch writes the new values of the keys it changed into its own
folder, named by the batch id, with overwrite semantics. If Spark replays a
batch after a failure it replays it with the same id and the same rows, so the
rewrite is harmless. The current table is the row of each key from the highest
batch id.

To keep reads bounded on a long-running stream, ``compact`` writes the current
table as a base version tagged with the batch id it covers and records it in a
small index. Readers then take the latest base plus only the batch folders
after it; the older folders are pruned from the scan by their batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"
BASES = "_bases"
BASE_INDEX = "_base_index"


def nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because no file has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed keys (replaces an earlier attempt of the same batch)."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def latest_base(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest compacted base, or None before the first compaction."""
    try:
        row = spark.read.schema(f"{BATCH_COL} long").parquet(f"{path}/{BASE_INDEX}").agg(
            F.max(BATCH_COL)).first()
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    return None if row is None else row[0]


def current(spark: SparkSession, path: str, keys: list[str], columns: list[str],
            schema: str) -> DataFrame:
    """The latest row of every key: the newest base overlaid with the batches written after it.

    Keys are compared null-safely (grouping treats nulls as equal). Returns an
    empty frame of ``schema`` when nothing has been written yet.
    """
    values = [c for c in columns if c not in keys]
    base_id = latest_base(spark, path)
    parts = []
    try:
        batches = spark.read.parquet(path)
        if base_id is not None:
            batches = batches.where(F.col(BATCH_COL) > base_id)
        parts.append(batches.select(*columns, F.col(BATCH_COL).cast("long").alias(BATCH_COL)))
    except AnalysisException as error:
        if not nothing_written(error):
            raise
    if base_id is not None:
        base = spark.read.schema(schema).parquet(f"{path}/{BASES}/{BATCH_COL}={base_id}")
        parts.append(base.select(*columns, F.lit(base_id).cast("long").alias(BATCH_COL)))
    if not parts:
        return spark.createDataFrame([], schema)
    history = parts[0]
    for p in parts[1:]:
        history = history.unionByName(p)
    latest = (history.groupBy(*keys)
              .agg(F.max(F.struct(F.col(BATCH_COL), *[F.col(c) for c in values])).alias("_r")))
    return (latest.select(*[F.col(k) for k in keys], *[F.col(f"_r.{c}").alias(c) for c in values])
            .select(*columns))


def compact(spark: SparkSession, path: str, batch_id: int, keys: list[str], columns: list[str],
            schema: str) -> None:
    """Write the current table as the base covering batches up to ``batch_id`` and index it.

    Safe to repeat: a base that the index already names is never written again, so a
    replayed batch cannot read and replace the same files.
    """
    done = latest_base(spark, path)
    if done is not None and done >= batch_id:
        return
    snapshot = current(spark, path, keys, columns, schema)
    snapshot.write.mode("overwrite").parquet(f"{path}/{BASES}/{BATCH_COL}={batch_id}")
    spark.createDataFrame([(batch_id,)], f"{BATCH_COL} long").write.mode("append").parquet(
        f"{path}/{BASE_INDEX}")
