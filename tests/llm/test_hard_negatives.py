"""Hard negatives against all scores worked out in plain Python."""

import math
import random

import pytest

from fieldrank.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string"


def brute(rows, positives=5, negatives=5):
    use = [(k, i, [math.floor(256 * x) for x in v], y) for k, (i, v, y, _) in enumerate(rows)
           if i is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for k, i, v, y in use:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m, z) for m, j, w, z in use if m != k)
        for p, j, _, _ in [s for s in scored if s[3] == y][:positives]:
            hard = [s for s in scored if s[3] != y and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(hard, 1)]
    return sorted(out)


def table(seed, n, dims=24, spread=0.4):
    """Clustered vectors with copies, ties, missing and non-finite components, short vectors and repeated rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(dims)] for _ in range(6)]
    rows = [(k, [x + rng.gauss(0, 0.2 * spread) for x in centres[rng.randrange(6)]], rng.randrange(4), "r") for k in range(n)]
    rows = [(i, [float(f"{x:.4g}") for x in v], y, r) for i, v, y, r in rows]
    nan, inf = float("nan"), float("inf")
    rows += [(n, None, 1, None), (n + 1, [nan] * dims, 1, None), (n + 2, [0.1] * 5 + [inf], 1, None), (n + 3, [None, 0.1], 1, None),
             (n + 4, [0.5], 1, None), (n + 5, [], 2, None), (None, [0.1] * dims, 1, None), (10 * n, [0.1] * dims, None, None),
             (20 * n, [0.0] * dims, 1, None), (30 * n, [-0.3] * dims, 77, None), rows[10], rows[10], rows[3]]
    return rows + [(k + 50 * n, rows[5][1], k % 3, None) for k in range(20)]


def exact(rows):
    """Components as Spark holds them, in 32 bits."""
    import numpy as np
    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], y, r) for i, v, y, r in rows]


@pytest.mark.parametrize("block_rows", [16_384, 90])
def test_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_rows // 4)
    rows = exact(table(1, 400))
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).coalesce(1), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute(rows) != []


def test_few_rows_and_large_components(spark):
    rows = [(0, [3e6, 1.0], 1, ""), (1, [3e6, 2.0], 1, ""), (2, [2.9e6, 5.0], 2, ""), (3, [3e6, 1.5], 2, "")]
    found = hard_negatives.mine(spark.createDataFrame(exact(rows), SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute(exact(rows)) != []
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []
