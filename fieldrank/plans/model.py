"""The seven-day order-propensity model: training, persistence, scoring and explanation.

The model is a set of gradient-boosted trees (see :mod:`fieldrank.plans.boosting`)
on the twelve features, nulls counting as 0. Its nodes are saved as a table with a
metadata record holding the ordered feature list and the holdout metrics, next to
the feature importances as JSON records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldrank.functions.formatting import priority_score
from fieldrank.operators import metrics
from fieldrank.plans import boosting
from fieldrank.plans.features import FEATURES, LABEL
from fieldrank.sources.sinks import write_table

# Boosting settings of the production model.
N_TREES = 200
MAX_DEPTH = 3
LEARNING_RATE = 0.08
SEED = 42
HOLDOUT_FRACTION = 0.2
KEY_COLUMNS = ["retailer_id", "date"]
# Layout of the metadata record saved with a model.
META_SCHEMA = ("train_rows long, holdout_rows long, positive_rate double, holdout_auc double, "
               "n_trees int, max_depth int, features array<string>")


@dataclass
class OrderModel:
    """Fitted trees with the feature order they were trained on."""

    trees: boosting.Trees
    features: list[str]
    meta: dict

    @property
    def importances(self) -> list[float]:
        return self.trees.importances(len(self.features))


def fit(train: DataFrame, features: list[str] = FEATURES, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH,
        learning_rate: float = LEARNING_RATE) -> boosting.Trees:
    """Fit the trees on labelled rows, however these are partitioned."""
    return boosting.fit(train.select(*KEY_COLUMNS, *features, LABEL), features, LABEL, n_trees, max_depth, learning_rate)


def score(model: OrderModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (class 1) and ``priority_score`` (0-100, one decimal)."""
    return (df.withColumn("probability", 1 / (1 + F.exp(-boosting.log_odds(model.trees, model.features))))
            .withColumn("priority_score", priority_score(F.col("probability"))))


def feature_importance(spark: SparkSession, model: OrderModel) -> DataFrame:
    """One row per feature: importance (summing to 1) and rank (1 = largest, ties by name)."""
    rows = list(zip(model.features, map(float, model.importances)))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w))


# ---------------------------------------------------------------------------
# Persistence
# ---------------------------------------------------------------------------

def save(trees: boosting.Trees, path: str, meta: dict) -> None:
    """Write the trees and their metadata record (features, metrics, settings)."""
    spark = SparkSession.getActiveSession()
    boosting.nodes(spark, trees).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    meta_df = spark.createDataFrame([meta], META_SCHEMA)
    meta_df.coalesce(1).write.mode("overwrite").json(f"{path}/meta")


def save_with_holdout(model: OrderModel, holdout: DataFrame, path: str, meta: dict, importance_path: str | None = None) -> None:
    """Write everything that scoring and reporting jobs read of a model: the rows it was
    tested on, the trees, the metadata and the importances (by default under ``path``)."""
    spark = holdout.sparkSession
    (holdout.select(*KEY_COLUMNS, *model.features, LABEL).write.mode("overwrite")
     .parquet(f"{path}/holdout"))
    save(model.trees, path, meta)
    model.meta = meta
    (feature_importance(spark, model).orderBy("rank").coalesce(1)
     .write.mode("overwrite").json(importance_path or f"{path}/importance"))


def load(spark: SparkSession, path: str) -> OrderModel:
    """Load a saved model; raises AnalysisException when none is saved there."""
    meta_row = spark.read.schema(META_SCHEMA).json(f"{path}/meta").first()
    if meta_row is None:
        raise AnalysisException(f"no model metadata under {path}")
    meta = meta_row.asDict()
    return OrderModel(boosting.from_nodes(spark.read.schema(boosting.NODE_SCHEMA).parquet(f"{path}/trees")), list(meta["features"]), meta)


def train_and_save(training_features: DataFrame, path: str, importance_path: str | None = None,
                   features: list[str] = FEATURES, n_trees: int = N_TREES,
                   max_depth: int = MAX_DEPTH) -> OrderModel:
    """Split, fit on the train side, evaluate on the holdout, and save everything.

    The rows are stored under ``path`` first, and everything else reads them from there.
    Writes the holdout rows, the trees and the metadata under ``path`` (the
    metadata last, so its presence marks a complete save) and the feature
    importances as JSON records (largest first) under ``importance_path``.
    """
    rows = write_table(training_features, f"{path}/rows")
    split = metrics.stratified_split(rows, LABEL, KEY_COLUMNS, HOLDOUT_FRACTION, SEED)
    holdout = split.where(F.col("split") == "holdout")
    model = OrderModel(fit(split.where(F.col("split") == "train"), features, n_trees=n_trees, max_depth=max_depth), list(features), {})
    auc = metrics.roc_auc(score(model, holdout), LABEL, "probability").first()["auc"]
    sides = {r["split"]: r for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("orders")).collect()}
    n_rows = {side: r["n"] for side, r in sides.items()}
    save_with_holdout(model, holdout, path, {
        "train_rows": n_rows.get("train", 0),
        "holdout_rows": n_rows.get("holdout", 0),
        "positive_rate": sum(r["orders"] for r in sides.values()) / max(sum(n_rows.values()), 1),
        "holdout_auc": auc,
        "n_trees": n_trees,
        "max_depth": max_depth,
        "features": list(features),
    }, importance_path)
    return model
