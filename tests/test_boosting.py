"""Boosted trees on small rows made up for these tests."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from fieldrank.plans import boosting


def test_trees_fit_all_rows_however_they_are_dealt(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(200), None if rng.random() < 0.1 else rng.random(), rng.randrange(3)) for _ in range(900)]
    rows = [(*r, int(r[0] > 120 or (r[1] or 0) > 0.9)) for r in rows]
    table = spark.createDataFrame(rows, "a int, b double, c int, y int")
    fits = [boosting.fit(t, ["a", "b", "c"], "y", 6, 3, 0.3) for t in (table.repartition(1), table.repartition(7, "c").orderBy("b"))]
    for name in ("feature", "limit", "gain", "value"):
        assert np.array_equal(getattr(fits[0], name), getattr(fits[1], name))

    # the first tree's values are the mean labels (as -1 and 1) of the rows that reach each node
    trees, a = fits[0], np.array([r[0] for r in rows])
    sign = np.array([2 * r[3] - 1 for r in rows])
    assert trees.feature[0, 0] == 0
    left = a <= trees.limit[0, 0]
    assert np.allclose(trees.value[0, :3] / boosting.LOG_ODDS, [sign.mean(), sign[left].mean(), sign[~left].mean()])
    # and no other limit between the ranges of that feature leaves a smaller error
    errors = [sum(((s - s.mean()) ** 2).sum() for s in (sign[a <= cut], sign[a > cut])) for cut in boosting._limits(a.astype(float))]
    assert np.isclose(min(errors), sum(((s - s.mean()) ** 2).sum() for s in (sign[left], sign[~left])))

    told = table.withColumn("p", boosting.log_odds(trees, ["a", "b", "c"]) > 0).where("p = (y = 1)").count()
    assert told > 850
    assert np.isclose(sum(trees.importances(3)), 1)


def test_equal_labels_and_equal_rows_are_not_split(spark):
    for labels in ([1] * 4, [0, 1, 0, 1]):
        trees = boosting.fit(spark.createDataFrame([(3.0, y) for y in labels], "a double, y int"), ["a"], "y", 2, 2, 0.1)
        assert np.isinf(trees.limit).all() and trees.importances(1) == [0.0]


def test_packed_rows_keep_all_ranges_and_sum_up_exactly():
    rng = np.random.default_rng(3)
    sizes = [32, 32, 30, 23, 7, 4, 3, 2]
    columns, label = [rng.integers(0, n, 9000) for n in sizes], rng.integers(0, 2, 9000)
    limits, fields = [np.arange(n - 1) + 0.5 for n in sizes], boosting._fields(sizes)
    batch = pa.record_batch([pa.array(c.astype(float)) for c in [*columns, label]], [*"abcdefgh", "y"])
    pieces = [SimpleNamespace(**row) for part in boosting._pack(iter([batch]), limits, fields) for row in part.to_pylist()]
    blocks = list(boosting._blocks(iter(pieces)))
    assert sum(part.nbytes for block in blocks for part in block) <= 17 * 9000

    feature, last = np.array([1, 0, 0]), np.array([20, boosting.RANGES, boosting.RANGES], np.uint8)
    count, total = next(boosting._sums(iter(blocks), fields, [], True, feature, last, 1, [1]))[:, 0]
    right = columns[1] > 20
    for f, column in enumerate(columns):
        assert np.array_equal(count[f], np.bincount(column[right], minlength=32))
        assert np.array_equal(total[f] / boosting.TARGET_UNIT, np.bincount(column[right], 2 * label[right] - 1, 32))


def test_many_trees_score_as_compiled_conditions(spark):
    """Null counts as 0 on both sides of a limit, and NaN as above all limits."""
    n = 200
    limit = np.tile([[-1.0, -2.0, 0.0]], (n, 1))
    trees = boosting.Trees(np.zeros((n, 3), int), limit, np.ones((n, 3)), np.tile([[0.0, 0, 0, 1, 2, 3, 4]], (n, 1)))
    table = spark.createDataFrame([(-3.0,), (-1.5,), (0.0,), (None,), (5.0,), (float("nan"),)], "a double")
    scored = table.select(boosting.log_odds(trees, ["a"]).alias("s"))
    assert [row.s / n for row in scored.collect()] == [1, 2, 3, 3, 4, 4]
    assert "aggregate(" not in scored._jdf.queryExecution().optimizedPlan().toString()
