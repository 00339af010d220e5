"""Write a corpus as token-id shards in training order.

Documents are encoded, joined with an end token and cut into sequences of a fixed
length. A keyed Feistel permutation of the sequence numbers gives every sequence a
slot in one global random order, without sorting by random keys. Ranges of slots
become shards: each holds the same number of sequences of the same size in bytes,
so slot s starts at byte (s modulo sequences a shard) * stride of shard
s / sequences a shard, and a training run can stop and go on at any slot.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrank.llm.tables import broadcast_if_small, stored
from fieldrank.llm.text_arrays import mix
from fieldrank.llm.tokenizing import encoder, shared_ranks

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 1024
#: Bytes of sequences that one task writes.
TASK_BYTES = 32 << 20


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 to n-1 chosen by ``key``, at some indices.

    Four Feistel rounds permute the smallest even-bit domain that holds n; an output
    outside 0 to n-1 is permuted again until it falls inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = np.array(index, np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & low
        for step in range(4):
            salt = mix(np.array([key * 4 + step + 1], np.uint64))
            left, right = right, left ^ (mix(right + salt) & low)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def sequences(documents: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS,
              text: str = "text") -> DataFrame:
    """Token sequences of one length as (task, place, tokens), tokens as 16-bit little-endian bytes.

    Each task joins its documents, an end token after each, and fills up its last
    sequence with end tokens. A document without text adds only its end token.
    """
    ranks = shared_ranks(documents.sparkSession, rank_file)
    stride = 2 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, place, rest = encoder(ranks.value), 0, bytearray()
        task, end = TaskContext.get().partitionId(), own.end.to_bytes(2, "little")

        def rows(n: int) -> pa.RecordBatch:
            tokens = [bytes(rest[k * stride:(k + 1) * stride]) for k in range(n)]
            return pa.RecordBatch.from_pydict({
                "task": pa.array(np.full(n, task), pa.int32()), "place": pa.array(np.arange(place, place + n)),
                "tokens": pa.array(tokens, pa.binary())})

        for batch in batches:
            for one in batch.column(0):
                rest += own.encode(one.as_py()) + end
                if len(rest) >= 256 * stride:
                    n = len(rest) // stride
                    yield rows(n)
                    place += n
                    del rest[:n * stride]
        if rest:
            rest += end * (-len(rest) % stride // 2)
            yield rows(len(rest) // stride)

    return documents.select(text).mapInArrow(cut, "task int, place bigint, tokens binary")


def training_shards(documents: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS,
                    shard_sequences: int = SHARD_SEQUENCES, key: int = 1, text: str = "text") -> DataFrame:
    """The corpus in training order, one row for each shard: shard, first_slot, n_sequences, stride and payload.

    Every shard but the last holds ``shard_sequences`` sequences. An empty table gives no shards.
    """
    packed = stored(sequences(documents, rank_file, length, text))
    counts = stored(packed.groupBy("task").agg(F.count("*").alias("n")))
    n = counts.agg(F.sum("n")).first()[0] or 0
    # one row for each task that encoded documents
    offsets = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("offset"))
    slot = F.arrow_udf(lambda index: pa.array(permute(index.to_numpy(zero_copy_only=False), n, key)), "bigint")
    n_shards = -(-n // shard_sequences)
    tasks = max(1, min(n_shards, -(-n * 2 * length // TASK_BYTES)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, parts = 0, []

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": [first // shard_sequences], "first_slot": [first],
                "n_sequences": pa.array([len(parts)], pa.int32()), "stride": pa.array([2 * length], pa.int32()),
                "payload": [b"".join(parts)]})

        for batch in batches:
            for at, tokens in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if parts and at % shard_sequences == 0:
                    yield shard()
                    parts = []
                first = first if parts else at
                parts.append(tokens.as_py())
        if parts:
            yield shard()

    return (packed.join(broadcast_if_small(offsets), "task")
            .select(slot(F.col("offset") + F.col("place")).alias("slot"), "tokens")
            .repartitionById(tasks, F.floor(F.floor(F.col("slot") / shard_sequences) * tasks / max(n_shards, 1)).cast("int"))
            .sortWithinPartitions("slot")
            .mapInArrow(join, "shard bigint, first_slot bigint, n_sequences int, stride int, payload binary"))


def read_from(spark: SparkSession, path: str, slot: int = 0, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Sequences from a slot on, as (slot, tokens array<int>), from shards written to Parquet at ``path``.

    Shards before the slot are skipped by their Parquet statistics.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stride, payload in zip(*(batch.column(c).to_pylist() for c in ("first_slot", "stride", "payload")), strict=True):
                tokens = np.frombuffer(payload, "<u2").astype(np.int32).reshape(-1, stride // 2)
                skip = max(0, slot - first)
                yield pa.RecordBatch.from_pydict({
                    "slot": pa.array(np.arange(first + skip, first + len(tokens))), "tokens": pa.array(list(tokens[skip:]), pa.list_(pa.int32()))})

    shards = spark.read.parquet(path).filter(F.col("shard") >= slot // shard_sequences)
    return shards.select("first_slot", "stride", "payload").mapInArrow(split, "slot bigint, tokens array<int>")


assert sys.byteorder == "little", "token ids are written in the machine's own byte order"
