"""Hard negatives for contrastive training, by branch and bound over vertically stored vectors.

An anchor's positives are the nearest rows of its own label; a hard negative is a row of
another label that scores almost as high as a positive. Rows are dealt into blocks that
keep one array per dimension. For every anchor a block's dimensions are read in the order
of the anchor's largest components: after each few, the smallest and largest values of
the unread dimensions bound what every row can still gain or lose, and rows that can no
longer matter leave the candidates. Most rows leave after a part of their dimensions, and
the scores of the rest are exact.

The first pass over the blocks finds each anchor's positives, the second the rows inside
the score window that each positive opens. Only a few rows for each anchor and block
leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.llm.tables import stored

POSITIVES = 5
NEGATIVES = 5
#: A hard negative has at least this share of the positive's score, and at most all of it.
LEAST_PERCENT = 80
#: Components become whole numbers of this many to one.
SCALE = 256
#: Rows and anchors that meet in one task, about.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 8_192
#: Dimensions read between two looks at the bounds.
STEP = 8


class Block:
    """Some rows, one array per dimension, ordered by label."""

    def __init__(self, rows: pa.Table):
        label = rows["label"].to_numpy()
        order = np.argsort(label, kind="stable")
        self.row, self.vec_id, self.label = (rows[c].to_numpy()[order] for c in ("row", "vec_id", "label"))
        self.columns = np.ascontiguousarray(vectors(rows)[order].T)
        # float sums of whole numbers are exact up to 2**53, and quick
        self.largest = np.abs(self.columns).max(1, initial=0).astype(float)
        self.floats = self.columns.astype(float)

    def slices(self, label: int, own: bool) -> list[slice]:
        """Where the rows of a label stand, or all others."""
        low, high = np.searchsorted(self.label, [label, label + 1])
        return [slice(low, high)] if own else [slice(0, low), slice(high, len(self.label))]


def vectors(rows: pa.Table) -> np.ndarray:
    """The codes of all rows as one matrix; shorter vectors are filled up with zeros."""
    codes = rows["codes"].combine_chunks()
    sizes = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(codes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = codes.flatten().to_numpy()
    return out


def scan(block: Block, part: slice, anchor: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block and exact scores of the rows of one part that are still needed at the end.

    ``needed`` says of lower and upper bounds of scores which rows may still matter.
    """
    width = min(len(anchor), len(block.columns))
    anchor = anchor[:width]
    exact = float(np.abs(anchor).astype(float) @ block.largest[:width]) < 2 ** 53
    columns = (block.floats if exact else block.columns)[:width, part]
    anchor = anchor.astype(columns.dtype)
    if not columns.shape[1]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor * np.stack([columns.min(1), columns.max(1)])
    left_low, left_high = (np.append(np.cumsum(e[order][::-1])[::-1], 0) for e in (ends.min(0), ends.max(0)))
    places, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for low in range(0, width, STEP):
        read = order[low:low + STEP]
        values = columns[read] if len(places) == columns.shape[1] else columns[read[:, None], places]
        scores = scores + anchor[read] @ values
        after = min(low + STEP, width)
        keep = needed(scores + left_low[after], scores + left_high[after])
        places, scores = places[keep], scores[keep]
    return places + (part.start or 0), scores.astype(np.int64)


def _best(bounds: np.ndarray, n: int) -> float:
    """The n-th highest bound, or the lowest number there is."""
    return np.partition(bounds, len(bounds) - n)[len(bounds) - n] if len(bounds) >= n else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((rows, ids, -scores))[:n]


def _nearest(n: int):
    """Per anchor of a block, the n rows of its label with the highest scores, without the anchor itself."""
    def each(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        block, found = Block(rows), []
        for at, label, anchor in zip(anchors["row"].to_pylist(), anchors["label"].to_pylist(), vectors(anchors), strict=True):
            for part in block.slices(label, own=True):
                # one more than asked for, as the anchor may be among them
                places, scores = scan(block, part, anchor, lambda low, high: high >= _best(low, n + 1))
                other = block.row[places] != at
                places, scores = places[other], scores[other]
                best = _first(scores, block.vec_id[places], block.row[places], n)
                found.append((np.full(len(best), at), block.row[places[best]], block.vec_id[places[best]], scores[best]))
        return _table(found, ["anchor", "row", "vec_id", "score"])

    return each


def _inside(n: int, percent: int):
    """Per anchor and positive, the n rows of other labels with the highest scores inside the positive's window."""
    def each(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        block, found = Block(rows), []
        for at, label, tops, anchor in zip(*(anchors[c].to_pylist() for c in ("row", "label", "tops")), vectors(anchors), strict=True):
            windows = sorted({(-(-percent * top // 100), top) for top in tops})

            def needed(low: np.ndarray, high: np.ndarray, windows: list[tuple[int, int]] = windows) -> np.ndarray:
                keep = np.zeros(len(low), bool)
                for least, most in windows:
                    sure = _best(low[(low >= least) & (high <= most)], n)
                    keep |= (high >= max(least, sure)) & (low <= most)
                return keep

            for part in block.slices(label, own=False):
                places, scores = scan(block, part, anchor, needed)
                for least, most in windows:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[_first(scores[inside], block.vec_id[places[inside]], block.row[places[inside]], n)]
                    found.append((np.full(len(best), at), np.full(len(best), most), block.row[places[best]],
                                  block.vec_id[places[best]], scores[best]))
        return _table(found, ["anchor", "top", "row", "vec_id", "score"])

    return each


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(column).astype(np.int64) for name, column in zip(names, columns, strict=True)})


def _ranked(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """The first n rows of each group; Spark keeps only n of each before it shuffles them."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "vec_id", "row")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine(embeddings: DataFrame, is_anchor: str | Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among the rows.

    A score is the inner product of two vectors in whole 1/256 steps. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores, ties
    to the smaller id; each positive brings the first ``negatives`` rows of other labels
    that have at least ``least_percent`` percent of its score and not more than all of it.

    Rows without an id, a label or a vector, and rows with a missing or non-finite
    component, take no part. Missing dimensions of a shorter vector count as 0. Repeated
    rows are rows of their own, also as anchors. Scores must fit 64 bits. An anchor
    without positives, or a positive without negatives, brings no rows.
    """
    codes = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    use = embeddings.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = stored(use.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("bigint").alias("vec_id"),
                             F.col(label).cast("bigint").alias("label"), codes.alias("codes"),
                             F.coalesce(F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor, F.lit(False)).alias("is_anchor")))
    anchors = stored(rows.filter("is_anchor").drop("is_anchor"))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    n_parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(table: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """The table split into n parts, each sent to every part of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    blocks = dealt(rows.drop("is_anchor"), "block", n_blocks, "part", n_parts).groupBy("block", "part")

    def met(anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
        return blocks.cogroup(dealt(anchors, "part", n_parts, "block", n_blocks).groupBy("block", "part")).applyInArrow(search, schema)

    near = stored(_ranked(met(anchors, _nearest(positives), "anchor bigint, row bigint, vec_id bigint, score bigint"),
                          ["anchor"], positives).select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("top")))
    tops = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("top").alias("tops"))
    hard = _ranked(met(anchors.join(tops, "row"), _inside(negatives, least_percent),
                       "anchor bigint, top bigint, row bigint, vec_id bigint, score bigint"), ["anchor", "top"], negatives)
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return near.join(hard, ["anchor", "top"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
