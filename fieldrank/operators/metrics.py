"""Model evaluation and data splitting as distributed DataFrame plans.

* ``stratified_split`` picks an exact per-label quota by hash order without a
  global sort: rows fall into hash buckets, per-(label, bucket) counts tell in
  which bucket a quota ends, and only that bucket's rows are numbered.
* ``roc_auc`` is the exact rank-sum AUC with ties counted half, computed from
  per-score counts and per-bucket offsets, so no step sorts all rows in one
  task; ``binned_roc_auc`` is the cheap approximation over fixed score bins.
* ``classification_report`` is one global aggregate of the confusion matrix.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before(value: str, *order: Column, partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*(partition or [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(w), F.lit(0))


# ---------------------------------------------------------------------------
# Stratified split
# ---------------------------------------------------------------------------

def split_quotas(label_counts: dict, fraction: float) -> dict:
    """Holdout rows per label: ceil(fraction * N) in total, each label floor or ceil of its share.

    Labels start at the floor of their share; the rows still owed go one each
    to the labels with the largest remainders (ties to the smaller label).
    """
    f = Fraction(fraction).limit_denominator(1_000_000)
    total_n = sum(label_counts.values())
    total = -(-total_n * f.numerator // f.denominator)
    base = {k: n * f.numerator // f.denominator for k, n in label_counts.items()}
    rem = {k: n * f.numerator % f.denominator for k, n in label_counts.items()}
    owed = total - sum(base.values())
    for k in sorted(label_counts, key=lambda k: (-rem[k], k))[:owed]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str, key_cols: list[str], fraction: float = 0.2,
                     seed: int = 42, bucket_bits: int = 16) -> DataFrame:
    """Add ``split`` ('train' or 'holdout') keeping label proportions exactly.

    Rows are ordered by a seeded hash of their key columns; within each label
    the first quota rows in that order form the holdout. The hash depends only
    on the key and seed, so membership is the same on every run and under any
    partitioning. A label's quota ends inside one hash bucket: only that bucket's
    rows are numbered, all others are on one side as a whole. ``df`` is read
    twice, so it should be stored. Only a row or two per label value reach the driver.
    """
    f = Fraction(fraction).limit_denominator(1_000_000)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    placed = counts.select(label, "_b", "_n", _before("_n", F.col("_b"), partition=[label]).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(label)).alias("_all"))
    share = F.floor(F.col("_all") * f.numerator / f.denominator)
    ends = placed.where((F.col("_off") <= share + 1) & (F.col("_off") + F.col("_n") >= share - 1)).collect()
    last, left = F.lit(None).cast("long"), F.lit(None).cast("long")
    for value, quota in split_quotas({r[label]: r["_all"] for r in ends}, fraction).items():
        # a quota of 0 ends before the first bucket
        bucket, off = next(((r["_b"], r["_off"]) for r in ends if r[label] == value and r["_off"] < quota <= r["_off"] + r["_n"]),
                           (-(1 << bucket_bits), 0))
        same = F.col(label).eqNullSafe(F.lit(value))
        last, left = F.when(same, F.lit(bucket)).otherwise(last), F.when(same, F.lit(quota - off)).otherwise(left)

    def sides(rows: DataFrame, holdout: Column) -> DataFrame:
        return rows.withColumn("split", F.when(holdout, F.lit("holdout")).otherwise(F.lit("train"))).drop("_h", "_b")

    others = [c for c in df.columns if c not in (label, *key_cols)]
    place = F.row_number().over(Window.partitionBy(label).orderBy("_h", *key_cols, *others))
    return sides(hashed.where(F.col("_b") != last), F.col("_b") < last).unionAll(
        sides(hashed.where(F.col("_b") == last), place <= left))


# ---------------------------------------------------------------------------
# ROC-AUC
# ---------------------------------------------------------------------------

def _labelled(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.select(F.col(score).cast("double").alias("p"),
                     (F.col(label) == 1).cast("long").alias("pos"),
                     (F.col(label) == 0).cast("long").alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str, bucket_bits: int = 16) -> DataFrame:
    """One row: exact ROC-AUC (ties count half), n_pos, n_neg; auc null if a class is empty.

    AUC = sum over scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N).
    Scores are grouped first; "neg below" is the negatives of earlier score
    buckets (from a window over at most 2**bucket_bits bucket totals) plus
    those below s inside its own bucket (a window per bucket). Scores are
    expected in [0, 1]; values outside fall into the end buckets, which keeps
    the result exact.
    """
    n_buckets = 1 << bucket_bits
    per_score = (_labelled(df, label, score).groupBy("p")
                 .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
                 .withColumn("b", F.least(F.greatest(F.floor(F.col("p") * n_buckets), F.lit(0)),
                                          F.lit(n_buckets - 1))))
    per_score = per_score.withColumn("neg_below_in_b",
                                     _before("neg", F.col("p"), partition=["b"]))
    buckets = per_score.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = buckets.select("b", _before("bneg", F.col("b")).alias("neg_before_b"))
    pairs = per_score.join(offsets, "b")
    twice = (F.col("pos").cast("decimal(38,0)")
             * (F.lit(2) * (F.col("neg_before_b") + F.col("neg_below_in_b")) + F.col("neg")))
    agg = pairs.agg(F.sum(twice).alias("twice"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    denom = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("twice").cast("double") / denom)
        .alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


def binned_roc_auc(df: DataFrame, label: str, score: str, bins: int = 10_000) -> DataFrame:
    """One row: ROC-AUC from scores grouped into ``bins`` equal-width bins over [0, 1].

    Pairs in the same bin count half, so the error is at most the share of
    positive-negative pairs that share a bin. n_pos and n_neg are exact.
    """
    binned = (_labelled(df, label, score)
              .withColumn("b", F.least(F.greatest(F.floor(F.col("p") * bins), F.lit(0)), F.lit(bins - 1)))
              .groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    with_before = binned.withColumn("neg_before", _before("neg", F.col("b")))
    twice = F.col("pos").cast("decimal(38,0)") * (F.lit(2) * F.col("neg_before") + F.col("neg"))
    agg = with_before.agg(F.sum(twice).alias("twice"), F.sum("pos").alias("n_pos"),
                          F.sum("neg").alias("n_neg"))
    denom = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("twice").cast("double") / denom)
        .alias("auc_approx"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


# ---------------------------------------------------------------------------
# Classification report
# ---------------------------------------------------------------------------

def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                          digits: int = 3) -> DataFrame:
    """Per-class precision, recall, F1 and support at ``score > threshold``.

    Rows '0', '1', 'accuracy' (value in f1, support all rows), 'macro avg' and
    'weighted avg'. A zero denominator gives 0; values are rounded to
    ``digits`` decimals, ties of the exact binary value to even.
    """
    y = F.col(label)
    pred = F.col(score) > threshold
    cm = df.agg(
        F.count(F.when((y == 1) & pred, 1)).alias("tp"),
        F.count(F.when((y == 0) & pred, 1)).alias("fp"),
        F.count(F.when((y == 1) & ~pred, 1)).alias("fn"),
        F.count(F.when((y == 0) & ~pred, 1)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def f1(p: Column, r: Column) -> Column:
        return _ratio(F.lit(2.0) * p * r, p + r)

    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    cls = cm.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    _ratio(tp + tn, total).alias("acc"), total.alias("n"))

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    c = F.col

    def w(a: str, b: str) -> Column:
        return _ratio(c(a) * c("s0") + c(b) * c("s1"), c("n"))

    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None), F.lit(None), c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), c("n")),
    )
    out = cls.select(F.explode(rows).alias("r")).select("r.*")
    # format_number judges halves by the exact binary value: 0.1235, stored just below the half, becomes 0.123
    return out.select("label",
                      *[F.format_number(F.col(m), digits).cast("double").alias(m) for m in ("precision", "recall", "f1")],
                      "support")
