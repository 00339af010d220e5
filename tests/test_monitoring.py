"""Explanations, skew and the walk-forward backtest on small rows made up for these tests."""

import datetime as dt
import math
import random

import pytest

from fieldrank.operators import metrics
from fieldrank.plans import explain, model
from fieldrank.plans.features import FEATURES, LABEL

DAY = dt.date(2026, 5, 15)
SCHEMA = f"retailer_id string, date date, {', '.join(f'{f} double' for f in FEATURES)}, {LABEL} int"


def rows(seed, days, n=40):
    rng, out = random.Random(seed), []
    for back in range(days):
        for k in range(n):
            values = [round(rng.random() * 4, 1) for _ in FEATURES]
            values[1] = None if rng.random() < 0.1 else values[1]
            order = values[0] + (values[1] or 0) + rng.random() > 4.5
            out.append((f"R{k:02d}", DAY - dt.timedelta(back), *values, int(order)))
    return out


def test_contributions_add_up_to_the_log_odds(spark, tmp_path):
    table = spark.createDataFrame(rows(1, 20), SCHEMA)
    model.save(model.fit(table, n_trees=15, max_depth=3), str(tmp_path), {
        "train_rows": 1, "holdout_rows": 0, "positive_rate": 0.5, "holdout_auc": None, "n_trees": 15, "max_depth": 3, "features": FEATURES})
    saved = model.load(spark, str(tmp_path))
    today = spark.createDataFrame(rows(2, 1, 60) + [("twin", *rows(2, 1, 60)[0][1:])], SCHEMA)
    told = explain.score_explanations(today, saved, explain.forest(spark, saved, str(tmp_path))).collect()
    want = {r.retailer_id: r.probability for r in model.score(saved, today).collect()}
    by_shop = {}
    for r in told:
        by_shop.setdefault(r.retailer_id, []).append(r)
    assert by_shop.keys() == want.keys()
    for shop, parts in by_shop.items():
        assert sorted(p.feature for p in parts) == sorted(FEATURES) and len({p.base for p in parts}) == 1
        log_odds = parts[0].base + sum(p.contribution for p in parts)
        assert math.isclose(1 / (1 + math.exp(-log_odds)), want[shop], abs_tol=1e-9)
        assert [p.rank for p in sorted(parts, key=lambda p: (-p.contribution, p.feature))] == list(range(1, 13))
    used = {f for f, weight in zip(FEATURES, saved.importances, strict=True) if weight}
    assert all(r.contribution == 0 for r in told if r.feature not in used) and {r.feature for r in told if r.contribution} <= used
    assert [r[1:] for r in by_shop["twin"]] == [r[1:] for r in by_shop["R00"]]


def test_report_rounds_halves_by_their_exact_value(spark):
    # 0.1235 is stored just below the half, 0.0625 is exactly one
    for hits, of, want in ((247, 2000, 0.123), (1, 16, 0.062)):
        cases = spark.createDataFrame([(1, 0.9)] * hits + [(0, 0.9)] * (of - hits), "y int, p double")
        assert {r.label: r.precision for r in metrics.classification_report(cases, "y", "p").collect()}["1"] == want
