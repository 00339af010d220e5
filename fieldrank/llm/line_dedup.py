"""Drop lines that an earlier document already has.

1. Every document gives the hashes of its distinct lines; Spark counts them and keeps
   the smallest document for each, adding up before the shuffle.
2. The distinct hashes are dealt to index shards. Each shard is a minimal perfect hash
   that points into three compact arrays: a fingerprint, the number of documents, and
   the first document of every line.
3. Documents send their line hashes to the shards, which answer from the arrays. A
   shard with very frequent lines is copied, and its questions are dealt to the copies.
4. The lines to drop come back to the documents, whose texts are shuffled once.

A line is compared without white space at its ends and with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.llm import perfect_hash
from fieldrank.llm.tables import LAST, broadcast_if_small, free_name, stored
from fieldrank.llm.text_arrays import Texts, groups, hashes, mix

MIN_CHARS = 10
#: Distinct lines in one index shard, on average.
SHARD_LINES = 100_000
#: Questions that one copy of a shard answers, on average.
SHARD_QUESTIONS = 400_000


def line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and 32-bit fingerprint of each line's key, whether it is long enough, and each text's first line."""
    low = texts.lower()
    starts, ends, _ = low.words()
    line_starts, line_ends, firsts = low.lines()
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    filled = np.flatnonzero(last > first)
    begin, end = starts[first[filled]], ends[last[filled] - 1]
    chars = np.zeros(len(low.data) + 1, np.int64)
    np.cumsum((low.data & 0xC0) != 0x80, out=chars[1:])
    keys, prints, long = (np.zeros(len(line_starts), t) for t in (np.uint64, np.int32, bool))
    keys[filled] = hashes(low.sums(), begin, end)
    other = low.letter_sums()
    prints[filled] = (mix(other[end] - other[begin]) >> np.uint64(33)).astype(np.int32)
    long[filled] = chars[end] - chars[begin] >= min_chars
    return keys, prints, long, firsts


def _lines(documents: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """Each document's distinct long lines as (line, print, id)."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high in groups(batch.column(1)):
                keys, prints, long, firsts = line_keys(Texts.of(batch.column(1)[low:high]), min_chars)
                of = np.repeat(np.arange(high - low), np.diff(firsts))[long]
                keys, prints = keys[long], prints[long]
                once = np.unique(keys ^ mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                yield pa.RecordBatch.from_pydict({
                    "line": keys[once].view(np.int64), "print": prints[once], "id": ids[low + of[once]]})

    return documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST)), text).mapInArrow(
        each, "line bigint, print int, id bigint")


def _combined(line: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
    return mix(line.view(np.uint64) + fingerprint.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def line_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The index of all distinct long lines, one row for each shard: (shard, n_shards, questions, data).

    ``questions`` is how often documents will ask the shard. No long lines: no rows.
    """
    counted = stored(_lines(documents, doc_id, text, min_chars).groupBy("line", "print").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last")))
    n_shards = counted.count() // SHARD_LINES + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def shard() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            line, fingerprint, n, first, last = (table.column(c).to_numpy() for c in ("line", "print", "n", "first", "last"))
            keys = _combined(line, fingerprint)
            sizes, bits = perfect_hash.build(keys)
            order = np.argsort(perfect_hash.lookup(sizes, bits, keys))
            n_documents = np.where(first == last, 1, np.minimum(n, (1 << 31) - 1)).astype(np.int32)
            parts = [sizes, np.packbits(bits), fingerprint[order], n_documents[order], first[order]]
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([current], pa.int32()), "n_shards": pa.array([n_shards], pa.int32()),
                "questions": [int(n.sum())],
                "data": pa.array([_pack(parts)], pa.binary())})

        for batch in batches:
            shards = batch.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high > low:
                    if held and shards[low] != current:
                        yield shard()
                        held = []
                    current = int(shards[low])
                    held.append(batch.slice(low, high - low))
        if held:
            yield shard()

    return stored(counted.withColumn("shard", F.pmod(F.col("line"), F.lit(n_shards)).cast("int"))
                  .repartition("shard").sortWithinPartitions("shard")
                  .mapInArrow(build, "shard int, n_shards int, questions bigint, data binary"))


def _pack(parts: list[np.ndarray]) -> bytes:
    return b"".join([np.array([p.nbytes for p in parts], np.int64).tobytes(), *(p.tobytes() for p in parts)])


def _unpack(data: bytes) -> list[np.ndarray]:
    ends = np.concatenate([[40], 40 + np.cumsum(np.frombuffer(data, np.int64, 5))])
    kinds = (np.int64, np.uint8, np.int32, np.int32, np.int64)
    return [np.frombuffer(data[low:high], kind) for low, high, kind in zip(ends[:-1], ends[1:], kinds, strict=True)]


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop. A shard's arrays come before the questions to it."""
    current, arrays = None, None
    for batch in batches:
        shard, copy, line, fingerprint, ids = (batch.column(c).fill_null(0).to_numpy() for c in range(5))
        heads = np.flatnonzero(batch.column(5).is_valid().to_numpy(zero_copy_only=False))
        edges = np.unique(np.concatenate([[0], heads, [len(shard)]]))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            if low in heads:
                current = int(shard[low]), int(copy[low])
                sizes, bits, *arrays = _unpack(batch.column(5)[int(low)].as_py())
                bits = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
                low += 1
            if high > low:
                assert current == (shard[low], copy[low]) == (shard[high - 1], copy[high - 1])
                asked = _combined(line[low:high], fingerprint[low:high])
                at = perfect_hash.lookup(sizes, bits, asked)
                prints, n_documents, first = (a[at] for a in arrays)
                drop = (at >= 0) & (prints == fingerprint[low:high]) & (n_documents > 1) & (first != ids[low:high])
                yield pa.RecordBatch.from_pydict({
                    "id": ids[low:high][drop], "line": line[low:high][drop]})


def repeated_lines(documents: DataFrame, index: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, lines): hashes of the lines that each document has to drop, by the index of all lines."""
    n_shards = index.agg(F.coalesce(F.max("n_shards"), F.lit(1))).first()[0]
    copies = stored(index.select("shard", F.ceil(F.greatest(F.col("questions"), F.lit(1)) / SHARD_QUESTIONS).alias("copies")))
    nothing = F.lit(None)
    questions = (_lines(documents, doc_id, text, min_chars)
                 .withColumn("shard", F.pmod(F.col("line"), F.lit(n_shards)).cast("int"))
                 .join(broadcast_if_small(copies), "shard")
                 .select("shard", F.pmod(F.xxhash64("id"), "copies").cast("int").alias("copy"), "line", "print", "id",
                         nothing.cast("binary").alias("data")))
    arrays = index.join(copies, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy"),
        nothing.cast("bigint").alias("line"), nothing.cast("int").alias("print"), nothing.cast("bigint").alias("id"), "data")
    return (arrays.unionByName(questions).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("data").isNull())
            .mapInArrow(_answer, "id bigint, line bigint").groupBy("id").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without the lines that a document with a smaller id has.

    ``text`` holds the lines that stay, joined by line feeds, and two columns are
    added (replacing any of the same names): n_lines before and n_dropped. Lines
    whose key is shorter than ``min_chars`` code points always stay, as do repeats
    inside the first document itself. A null or empty text is one empty line. Rows
    with the same id count as one document; rows without an id as one last document.
    """
    dropped = repeated_lines(documents, line_index(documents, doc_id, text, min_chars), doc_id, text, min_chars)

    def cut(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for low, high in groups(texts):
            own = Texts.of(texts[low:high])
            keys, _, long, firsts = line_keys(own, min_chars)
            starts, ends, _ = own.lines()
            for k in range(high - low):
                at, to, bad = firsts[k], firsts[k + 1], lines[low + k].values
                drop = long[at:to] & np.isin(keys[at:to].view(np.int64), bad) if bad is not None else np.zeros(to - at, bool)
                piece = own.data[own.offsets[k]:own.offsets[k + 1]].tobytes()
                if drop.any():
                    base = own.offsets[k]
                    piece = b"\n".join([piece[starts[i] - base:ends[i] - base] for i in at + np.flatnonzero(~drop)])
                kept.append(piece)
                n_lines.append(to - at)
                n_dropped.append(int(drop.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    cut_text = F.arrow_udf(cut, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    names = {c: free_name(documents, f"dedup_{c}") for c in ("id", "lines", "out")}
    dropped = dropped.select(F.col("id").alias(names["id"]), F.col("lines").alias(names["lines"]))
    same = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(LAST)) == F.col(names["id"])
    out = F.col(names["out"])
    return (documents.join(dropped.hint("shuffle_hash"), same, "left")
            .withColumn(names["out"], cut_text(F.col(text), F.col(names["lines"])))
            .select(*[out["text"].alias(c) if c == text else F.col(c) for c in documents.columns if c not in ("n_lines", "n_dropped")],
                    out["n_lines"].alias("n_lines"), out["n_dropped"].alias("n_dropped")))
