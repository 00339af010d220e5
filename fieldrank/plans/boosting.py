"""Gradient-boosted trees for labels of 0 and 1, fitted where the rows are.

The values of each feature are dealt to at most 32 ranges, and trees split only between
ranges. A row then takes a few bytes, and all that is needed to choose a split are the sums
of each range: tasks send these sums, never rows. The sums are of whole numbers, so the
trees don't depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

RANGES = 32
#: Limits between ranges are quantiles of about this many rows; every row is used to fit the trees.
ROWS_FOR_LIMITS = 100_000
#: A pass has one task for each core, unless that gives tasks more rows than the first number or fewer than the second.
MOST_ROWS, FEWEST_ROWS = 8_000_000, 50_000
#: Trees that passes add to a row's stored score before it is stored anew.
TREES_ADDED = 4
#: Rows are packed in pieces, and worked on in blocks of so many pieces, which stay in the processor's cache.
PIECE, PIECES_IN_BLOCK = 4_000, 8
#: Targets are summed up in units of 1 / TARGET_UNIT.
TARGET_UNIT = 2.0**26
#: Features share a number as long as it has no more bits than this, and are then counted jointly.
JOINT_BITS = 10
NODE_SCHEMA = "tree int, node int, feature int, split_limit double, gain double, log_odds double"
#: The trees add up to half the log-odds of class 1.
LOG_ODDS = 2.0


@dataclass
class Field:
    """Where a feature's range stands in a row's packed numbers."""

    number: int
    shift: int
    bits: int


# Rows of a task: packed ranges (numbers x rows), whether the label is 1, and the score so far.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Trees:
    """Full binary trees, one row of each array per tree; the children of node i are nodes 2i+1 and 2i+2.

    Values above a node's limit go right. A node that isn't split has an infinite limit,
    and all nodes below it have its value. Values are weighted log-odds.
    """

    feature: np.ndarray
    limit: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @property
    def max_depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    def importances(self, n_features: int) -> list[float]:
        """Each feature's share in what all splits gained; all 0 if there is no split."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), n_features)
        return (gains / (gains.sum() or 1.0)).tolist()


def inputs(features: Sequence[str]) -> list[Column]:
    """The features as the trees read them: doubles, with nulls as 0."""
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]


def _limits(values: np.ndarray) -> np.ndarray:
    """Where to cut a feature's values into ranges: between all of them if they are few, else at quantiles."""
    distinct = np.unique(values[~np.isnan(values)])
    if len(distinct) <= RANGES:
        return (distinct[:-1] + distinct[1:]) / 2
    cuts = np.unique(np.nanquantile(values, np.arange(1, RANGES) / RANGES, method="lower"))
    return cuts[cuts < distinct[-1]]


def _fields(sizes: list[int]) -> list[Field]:
    """Deal the features, given by their numbers of ranges, to as few numbers as hold them."""
    fields, used = {}, []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        bits = (sizes[f] - 1).bit_length()
        number = next((k for k, taken in enumerate(used) if taken + bits <= JOINT_BITS), len(used))
        used += [0] * (number == len(used))
        fields[f] = Field(number, used[number], bits)
        used[number] += bits
    return [fields[f] for f in range(len(sizes))]


def _pack(batches: Iterator[pa.RecordBatch], limits: list[np.ndarray], fields: list[Field]) -> Iterator[pa.RecordBatch]:
    """Rows (columns: features, then label) as pieces of packed ranges and labels."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE):
            *values, label = (c.to_numpy(zero_copy_only=False) for c in batch.slice(start, PIECE).columns)
            packed = np.zeros((1 + max(field.number for field in fields), len(label)), np.uint16)
            for cuts, field, column in zip(limits, fields, values, strict=True):
                packed[field.number] |= np.searchsorted(cuts, column).astype(np.uint16) << np.uint16(field.shift)
            yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in (packed, label > 0)], ["packed", "ordered"])


def _blocks(pieces: Iterator[Row]) -> Iterator[Block]:
    while some := list(islice(pieces, PIECES_IN_BLOCK)):
        ordered = np.concatenate([np.frombuffer(row.ordered, bool) for row in some])
        packed = [np.frombuffer(row.packed, np.uint16).reshape(-1, len(row.ordered)) for row in some]
        yield np.concatenate(packed, axis=1), ordered, np.zeros(len(ordered))


def _place(packed: np.ndarray, fields: list[Field], feature: np.ndarray, last: np.ndarray, depth: int) -> np.ndarray:
    """The place of each row among a tree's nodes of a depth, counted from the left."""
    place = np.zeros(packed.shape[1], np.uint8)
    for level in range(depth):
        right = np.zeros(len(place), bool)
        for k in range(1 << level):
            node = (1 << level) - 1 + k
            if last[node] < RANGES:  # else all rows go left
                field = fields[feature[node]]
                ranges = packed[field.number] >> np.uint16(field.shift) & np.uint16((1 << field.bits) - 1)
                right |= (place == k) & (ranges > last[node])
        place = 2 * place + right
    return place


def _added(score: np.ndarray, packed: np.ndarray, fields: list[Field], trees: Iterable[tuple]) -> np.ndarray:
    """The score after more trees; each is given by the features, last left ranges and values of its nodes."""
    for feature, last, value in trees:
        place = _place(packed, fields, feature, last, len(value).bit_length() - 1)
        score = score + value[len(feature):].take(place, mode="clip")
    return score


def _stored(block: Block, fields: list[Field], trees: list[tuple]) -> Block:
    packed, ordered, score = block
    return packed, ordered, _added(score, packed, fields, trees)


def _sums(blocks: Iterator[Block], fields: list[Field], trees: list[tuple], first: bool, feature: np.ndarray, last: np.ndarray,
          depth: int, chosen: Sequence[int]) -> Iterator[np.ndarray]:
    """Count and summed target of a task's rows by chosen node of a level, feature and range.

    The target is what the trees so far leave to be explained: for the first tree the label
    as -1 or 1, then the slope of the logistic loss. All rows together are counted for the
    first tree only, as their number in a range doesn't change.
    """
    cells = len(chosen) << JOINT_BITS
    totals = np.zeros((2, 1 + max(field.number for field in fields), cells))
    for packed, ordered, score in blocks:
        at = 0
        if depth:
            place = _place(packed, fields, feature, last, depth)
            node = sum((place == k) * np.uint8(i) for i, k in enumerate(chosen, 1))
            rows = np.flatnonzero(node)
            at = (node.take(rows).astype(np.intp) - 1) << JOINT_BITS
            packed, ordered, score = packed.take(rows, axis=1), ordered.take(rows), score.take(rows)
        sign = np.where(ordered, 1.0, -1.0)
        target = sign if first else 4 * sign / (1 + np.exp(2 * sign * _added(score, packed, fields, trees)))
        target = np.rint(target * TARGET_UNIT)
        for k, number in enumerate(packed):
            cell = at + number.astype(np.intp)
            if depth or first:
                totals[0, k] += np.bincount(cell, minlength=cells)
            totals[1, k] += np.bincount(cell, target, cells)
    out = np.zeros((2, len(chosen), len(fields), RANGES), np.int64)
    for f, field in enumerate(fields):
        by_range = totals[:, field.number].reshape(2, len(chosen), -1, 1 << field.bits, 1 << field.shift)
        out[:, :, f, :1 << field.bits] = by_range.sum(axis=(2, 4))
    yield out


def _best_split(count: np.ndarray, total: np.ndarray) -> tuple[int, int, float, float, float]:
    """Feature, last range that goes left, gain, and both sides' mean target, for one node's sums by feature and range.

    The gain is how much the squared error falls. Without any, all rows go left.
    """
    n, s = count[0].sum(), total[0].sum()
    n_left, s_left = count.cumsum(1), total.cumsum(1)
    n_right, s_right = n - n_left, s - s_left
    with np.errstate(divide="ignore", invalid="ignore"):
        explained = np.where((n_left > 0) & (n_right > 0), s_left**2 / n_left + s_right**2 / n_right, 0.0)
        mean = s / n if n else 0.0
    feature, last = np.unravel_index(explained.argmax(), explained.shape)
    gain = explained[feature, last] - s * mean
    if gain <= 1e-12 * explained[feature, last]:
        return 0, RANGES, 0.0, mean, mean
    return (int(feature), int(last), float(gain), s_left[feature, last] / n_left[feature, last],
            s_right[feature, last] / n_right[feature, last])


def fit(rows: DataFrame, features: Sequence[str], label: str, n_trees: int, max_depth: int, learning_rate: float) -> Trees:
    """Fit trees on all rows; the first one counts in full, the others by the learning rate. Null features count as 0.

    Only the smaller side of a split is summed up: the other has the rest of its parent's sums.
    """
    n = rows.count()
    some = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(max(n, 1))) < ROWS_FOR_LIMITS).select(*inputs(features)).toPandas()
    limits = [_limits(some[f].to_numpy()) for f in features]
    fields = _fields([len(cuts) + 1 for cuts in limits])
    n_tasks = max(1, -(-n // MOST_ROWS), min(n // FEWEST_ROWS, rows.sparkSession.sparkContext.defaultParallelism))
    pieces = rows.select(*inputs(features), F.col(label).cast("double")).mapInArrow(
        partial(_pack, limits=limits, fields=fields), "packed binary, ordered binary")
    blocks, before = pieces.repartition(n_tasks).rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK), None
    inner = (1 << max_depth) - 1
    trees, added, count_all = [], [], None
    try:
        for t in range(n_trees):
            feature, last = np.zeros(inner, np.int64), np.full(inner, RANGES, np.uint8)
            gain, mean = np.zeros(inner), np.zeros(2 * inner + 1)
            sums, smaller = None, []
            for depth in range(max_depth):
                chosen = [2 * k + side for k, side in enumerate(smaller)] if depth else [0]
                part = blocks.mapPartitions(partial(_sums, fields=fields, trees=added, first=t == 0, feature=feature, last=last,
                                                    depth=depth, chosen=chosen)).reduce(np.add)
                if before is not None:
                    before, _ = None, before.unpersist()
                if depth:
                    rest = sums - part
                    sums = np.stack([x[:, k] for k, side in enumerate(smaller) for x in ((rest, part) if side else (part, rest))], axis=1)
                else:
                    count_all = part[0] if count_all is None else count_all
                    sums = np.stack([count_all, part[1]])
                    mean[0] = sums[1, 0, 0].sum() / TARGET_UNIT / max(sums[0, 0, 0].sum(), 1)
                smaller = []
                for k in range(1 << depth):
                    node, count = (1 << depth) - 1 + k, sums[0, k]
                    feature[node], last[node], gain[node], *sides = _best_split(count.astype(float), sums[1, k] / TARGET_UNIT)
                    mean[2 * node + 1:2 * node + 3] = sides if count.any() else mean[node]
                    smaller.append(int(2 * count[feature[node], :last[node] + 1].sum() > count[0].sum()))
            value = mean * (learning_rate if t else 1.0)
            trees.append((feature, last, gain, value))
            added = [*added, (feature, last, value)]
            if len(added) == TREES_ADDED:
                before, blocks = blocks, blocks.map(partial(_stored, fields=fields, trees=added)).persist(StorageLevel.MEMORY_AND_DISK)
                added = []
    finally:
        blocks.unpersist()
        if before is not None:
            before.unpersist()
    feature, last, gain, value = (np.array(part) for part in zip(*trees, strict=True))
    ends = np.full((len(limits), RANGES + 1), np.inf)
    for f, cuts in enumerate(limits):
        ends[f, :len(cuts)] = cuts
    return Trees(feature, ends[feature, last], gain, LOG_ODDS * value)


def nodes(spark: SparkSession, trees: Trees) -> DataFrame:
    """The trees as a table: one row per node, without limit and gain for the lowest level."""
    inner = trees.feature.shape[1]
    return spark.createDataFrame(
        [(t, k, *((int(trees.feature[t, k]), float(trees.limit[t, k]), float(trees.gain[t, k])) if k < inner else (None,) * 3), float(v))
         for (t, k), v in np.ndenumerate(trees.value)], NODE_SCHEMA)


def from_nodes(table: DataFrame) -> Trees:
    """Read a table of nodes back (a few thousand rows, bounded by the model's settings)."""
    saved = table.orderBy("tree", "node").toPandas()
    shape = (saved.tree.max() + 1, saved.node.max() + 1)
    feature, limit, gain = (saved[c].to_numpy(float).reshape(shape)[:, :shape[1] // 2] for c in ("feature", "split_limit", "gain"))
    return Trees(feature.astype(np.int64), limit, gain, saved.log_odds.to_numpy().reshape(shape))


def log_odds(trees: Trees, features: Sequence[str]) -> Column:
    """The log-odds of class 1, in Spark's own functions: conditions that it compiles.

    A null counts as 0. Conditions are false for it, so each is worded to be false for 0 too.
    """
    names = [f"`{f.replace('`', '``')}`" for f in features]

    def end(tree: int, node: int) -> str:
        if node >= trees.limit.shape[1]:
            return f"{float(trees.value[tree, node])!r}D"
        name, limit = names[trees.feature[tree, node]], float(trees.limit[tree, node])
        left, right = end(tree, 2 * node + 1), end(tree, 2 * node + 2) if np.isfinite(limit) else ""
        if not right:
            return left
        return f"IF({name} > {limit!r}D, {right}, {left})" if limit >= 0 else f"IF({name} <= {limit!r}D, {left}, {right})"

    terms = [end(tree, 0) for tree in range(len(trees.value))]
    while len(terms) > 1:  # in pairs, so that the sum isn't nested deeply
        terms = [f"({' + '.join(terms[k:k + 2])})" for k in range(0, len(terms), 2)]
    # All conditions don't fit into one compiled method. Spark gives them several if the column also has a lambda; this one adds 0.
    return F.expr(f"{terms[0]} + 0 * size(filter(array({names[0]}), x -> isnull(x)))")
