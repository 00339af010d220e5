"""Writers for published tables and exports.

Tables are written as Parquet with overwrite semantics on a path that is a
function of the job and its parameters, so a rerun replaces its own output
and a failed task is simply retried by Spark's commit protocol. After writing,
callers read the table back: the returned DataFrame is what was published,
and its lineage starts at the files instead of the whole upstream plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Row groups of files that a task writes side by side; each is held in memory until it is full.
ROW_GROUP_BYTES = 32 << 20


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, open_files: int = 0) -> DataFrame:
    """Overwrite a Parquet table at ``path`` and return it read back, columns in the same order.

    Spark sorts rows by their partition before it writes them, on disk if there are many.
    Where the table has few partitions, ``open_files`` names their number: each task then
    keeps that many files open instead, and sorts nothing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not open_files:
        writer.parquet(path)
    else:
        conf = df.sparkSession.conf
        before = conf.get(OPEN_FILES_CONF)
        conf.set(OPEN_FILES_CONF, open_files)
        try:
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        finally:
            conf.set(OPEN_FILES_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export with a header line, columns in the frame's order."""
    df.write.mode("overwrite").option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
