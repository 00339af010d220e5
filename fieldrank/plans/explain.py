"""Explain scores by the model itself: how far each feature moved a retailer's log-odds of ordering.

A tree's prediction is its root's mean target plus the changes in mean target at the
splits that a row passes. Crediting each change to the feature that was split on, and
adding up over all trees as the model weighs them, divides the log-odds exactly among the
features and a base that all retailers share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrank.plans import boosting
from fieldrank.plans.model import OrderModel

#: Rows that walk down the trees together; bounds the memory of a task.
ROWS_AT_ONCE = 2048


@dataclass
class Forest:
    """The nodes of all trees in one set of arrays; children are given by their place in them, leaves lead to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    log_odds: np.ndarray
    depth: int

    @property
    def base(self) -> float:
        return float(self.log_odds[self.roots].sum())

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Per row and feature, the sum of the changes in log-odds at the splits on it."""
        n, width = rows.shape
        at = np.tile(self.roots, (n, 1))
        cells = np.arange(n)[:, None] * width
        out = np.zeros(n * width)
        for _ in range(self.depth):
            feature = self.feature[at]
            go_left = np.take_along_axis(rows, feature, 1) <= self.threshold[at]
            then = np.where(go_left, self.left[at], self.right[at])
            out += np.bincount((cells + feature).ravel(), (self.log_odds[then] - self.log_odds[at]).ravel(), n * width)
            at = then
        return out.reshape(n, width)


def forest(spark: SparkSession, model: OrderModel, model_path: str) -> Forest:
    """The trees of a saved model, read from its table of nodes."""
    trees = boosting.from_nodes(spark.read.schema(boosting.NODE_SCHEMA).parquet(f"{model_path}/trees"))
    n, size = trees.value.shape
    node = np.arange(size)
    leaf = node >= size // 2
    roots = np.arange(n) * size
    left, right = ((roots[:, None] + np.where(leaf, node, 2 * node + side)).ravel() for side in (1, 2))
    feature, limit = (np.pad(part, ((0, 0), (0, size - size // 2))).ravel() for part in (trees.feature, trees.limit))
    return Forest(roots, feature, limit, left, right, trees.value.ravel(), trees.max_depth)


def _contributions(trees: Forest, values: list[Column]) -> Column:
    def each(*columns: pa.Array) -> pa.Array:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        parts = [trees.contributions(rows[k:k + ROWS_AT_ONCE]) for k in range(0, len(rows), ROWS_AT_ONCE)]
        flat = np.concatenate(parts).ravel() if parts else np.empty(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(columns)), pa.array(flat))

    return F.arrow_udf(each, "array<double>")(*values)


def score_explanations(features: DataFrame, model: OrderModel, trees: Forest) -> DataFrame:
    """One row per retailer and feature: value as scored, contribution, the common base, and rank (1 = largest contribution).

    ``features`` is the snapshot that is scored. Base and contributions add up to the
    log-odds of the retailer's probability. Ties in rank go by feature name.
    """
    values = boosting.inputs(model.features)
    rows = features.select("retailer_id", F.array(*values).alias("values"), _contributions(trees, values).alias("moves"))
    told = F.array(*[F.struct((F.lit(0.0) - F.col("moves")[k]).alias("order"), F.lit(name).alias("feature"), F.col("values")[k].alias("value"),
                              F.col("moves")[k].alias("contribution")) for k, name in enumerate(model.features)])
    return rows.select("retailer_id", F.posexplode(F.array_sort(told)).alias("place", "told")).select(
        "retailer_id", "told.feature", "told.value", "told.contribution", F.lit(trees.base).alias("base"), (F.col("place") + 1).alias("rank"))
