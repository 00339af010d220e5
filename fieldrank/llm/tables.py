"""Small helpers for the tables that the corpus operators pass between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.session import checkpoint_root

#: Stands for a missing document id: after all others.
LAST = (1 << 63) - 1
#: A table of at most this many narrow rows may be sent to every executor.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    A lost executor then costs no recomputation, and Spark knows the table's size when
    it plans joins. The folder is named after this call alone and stays until the
    checkpoint folder is cleaned.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for a broadcast join if it has few rows; otherwise Spark shuffles the join."""
    return F.broadcast(df) if df.count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of df has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
