"""End-to-end laws of the model, plan, refresh, training-table and streaming jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldrank import jobs
from fieldrank.plans import features as fx
from fieldrank.plans import model as model_lib
from fieldrank.plans import reports
from fieldrank.sources.feeds import Feeds, read_feed
from tests.oracle import close, normalise


def rows_of(df, *order):
    return [tuple(normalise(x) for x in r) for r in df.orderBy(*order).collect()]


def same(a, b):
    return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))


@pytest.fixture(scope="module")
def model(spark, sf001):
    return jobs.order_model(spark, sf001)


def test_model_summary_and_importances(spark, sf001, model):
    summary = jobs.train_order_model(spark, sf001).first()
    n = jobs.training_features(spark, sf001).count()
    assert summary["train_rows"] + summary["holdout_rows"] == n
    assert summary["holdout_rows"] == -(-n // 5)
    assert summary["n_trees"] == 200 and summary["max_depth"] == 3
    assert summary["features"] == fx.FEATURES
    assert 0.5 < summary["holdout_auc"] <= 1.0
    imp = jobs.feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, 13))
    assert min(r["importance"] for r in imp) >= 0
    auc = jobs.holdout_roc_auc(spark, sf001).first()
    assert auc["auc"] == pytest.approx(summary["holdout_auc"], abs=1e-12)
    assert abs(jobs.binned_holdout_auc(spark, sf001).first()["auc_approx"] - auc["auc"]) <= 0.01


def test_scores_bounded_and_reload_identical(spark, sf001, model):
    feats = jobs.today_features(spark, sf001)
    first = rows_of(model_lib.score(model, feats).select("retailer_id", "probability", "priority_score"),
                    "retailer_id")
    reloaded = model_lib.load(spark, jobs.model_path(spark, sf001))
    again = rows_of(model_lib.score(reloaded, feats.repartition(7)).select(
        "retailer_id", "probability", "priority_score"), "retailer_id")
    assert first == again
    assert all(0.0 <= p <= 1.0 and 0.0 <= s <= 100.0 for _, p, s in first)


def test_plans_follow_the_scores(spark, sf001, model):
    scored = jobs.scored_snapshot(spark, sf001)
    order = sorted(((r["priority_score"], r["retailer_id"], r["district"]) for r in scored.collect()),
                   key=lambda t: (-t[0], t[1]))
    plan = reports.daily_visit_plan(scored).orderBy("rank").collect()
    assert [r["retailer_id"] for r in plan] == [t[1] for t in order[:10]]
    assert [r["rank"] for r in plan] == list(range(1, 11))
    ranked = {r["retailer_id"]: r["rank"] for r in jobs.ranked_retailers(spark, sf001).collect()}
    assert ranked == {t[1]: i + 1 for i, t in enumerate(order)}
    district = order[0][2]
    per = jobs.top_visits_per_district(spark, sf001).where(F.col("district") == district)
    scoped = reports.daily_visit_plan(scored, 10, district=district)
    assert rows_of(per.select("rank", "retailer_id"), "rank") == rows_of(scoped.select("rank", "retailer_id"), "rank")
    with pytest.raises(ValueError):
        reports.daily_visit_plan(scored, 30)


def test_morning_refresh_publishes_consistent_tables(spark, sf001, model):
    snap = jobs.morning_refresh(spark, sf001)
    scored = jobs.scored_snapshot(spark, sf001)
    n = snap.count()
    assert n == scored.count()
    want = reports.daily_visit_plan(scored)
    out = os.path.join(jobs.job_dir(spark, sf001, "refresh"), "plan", f"as_of={fx.DEFAULT_AS_OF}")
    assert same(rows_of(spark.read.parquet(out), "rank"), rows_of(want, "rank"))
    again = jobs.morning_refresh(spark, sf001)  # a rerun for the same day replaces the outputs
    assert again.count() == n


def test_retailer_360_matches_parts(spark, sf001, model):
    profile = jobs.retailer_360(spark, sf001)
    assert profile.count() == read_feed(spark, sf001, "retailers").count()
    rid = "R0000000001"
    row = profile.where(F.col("retailer_id") == rid).first()
    trend = [(r["month_start"], r["units_sold"]) for r in
             jobs.monthly_sales_trend(spark, sf001).where(F.col("retailer_id") == rid).orderBy("month_start").collect()]
    assert [(t["month_start"], t["units_sold"]) for t in row["trend"]] == trend
    recs = jobs.recommended_products(spark, sf001).where(F.col("retailer_id") == rid).orderBy("rank").collect()
    assert [t["product"] for t in row["recommended"]] == [r["product"] for r in recs]


def test_profile_lookup_picks_lowest_id(spark, sf001, model):
    scored = jobs.scored_snapshot(spark, sf001)
    name = (scored.groupBy("retailer_name").count().where("count > 1").orderBy("retailer_name").first())
    if name is None:
        pytest.skip("no repeated names")
    got = reports.retailer_profile_lookup(scored, name[0]).collect()
    want = scored.where(F.col("retailer_name") == name[0]).agg(F.min("retailer_id")).first()[0]
    assert [r["retailer_id"] for r in got] == [want]
    assert reports.retailer_profile_lookup(scored, "no such shop").count() == 0


def test_backfill_rows_equal_each_days_training_table(spark, sf001):
    f = Feeds(spark, sf001)
    days = [dt.date(2026, 3, 6), dt.date(2026, 5, 22)]
    table = fx.backfill_training_tables(f.retailers, f.weather, f.pest_reports, f.visits, days)
    for day in days:
        want = fx.build_training_table(f.retailers, f.weather, f.pest_reports, f.visits, day)
        got = table.where(F.col("as_of") == day).drop("as_of")
        assert same(rows_of(got, "retailer_id", "date"), rows_of(want, "retailer_id", "date"))


def _split_feed(spark, source_dir, name, parts, folder):
    """Write a feed as several single files in arrival order, so a stream sees late rows later."""
    df = read_feed(spark, source_dir, name).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at")))
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    for i in range(1, parts + 1):
        tmp = f"{folder}/_tmp_{name}_{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        shutil.copy(part, f"{folder}/{name}/part{i}.parquet")


@pytest.fixture(scope="module")
def arriving(spark, odd):
    folder = tempfile.mkdtemp(prefix="arriving-")
    for name in ("visits", "weather", "pest_reports", "sell_out"):
        _split_feed(spark, odd, name, 4, f"{folder}/all")
    return folder


def _deliver(arriving, feed, live, parts):
    """Copy arrival files into a live feed folder, as a landing zone would receive them."""
    target = f"{live}/{feed}.parquet"
    os.makedirs(target, exist_ok=True)
    for i in parts:
        shutil.copy(f"{arriving}/all/{feed}/part{i}.parquet", f"{target}/part{i}.parquet")
    return live


def test_plan_cards_and_health(spark, sf001, model):
    cards = jobs.plan_cards(spark, sf001).orderBy("rank").collect()
    plan = jobs.daily_visit_plan(spark, sf001).orderBy("rank").collect()
    assert [c["retailer_id"] for c in cards] == [p["retailer_id"] for p in plan]
    first = cards[0]
    assert first["score_label"] == f"Score {plan[0]['priority_score']:.0f}"
    assert first["chips"] == [r["label"] for r in plan[0]["reasons"]]
    assert first["date_label"] == "Friday, 22 May 2026"
    health = jobs.pipeline_health(spark, sf001).first()
    assert health["holdout_auc"] == pytest.approx(model.meta["holdout_auc"])


def test_holdout_split_laws_on_training_rows(spark, sf001):
    split = jobs.stratified_holdout_split(spark, sf001)
    counts = {(r["label_order_next_7d"], r["split"]): r["count"]
              for r in split.groupBy("label_order_next_7d", "split").count().collect()}
    n = sum(counts.values())
    holdout = sum(v for (_, side), v in counts.items() if side == "holdout")
    assert holdout == -(-n // 5)
    for label in (0, 1):
        k = counts.get((label, "train"), 0) + counts.get((label, "holdout"), 0)
        assert counts.get((label, "holdout"), 0) in (k // 5, -(-k // 5))
    again = {(r["retailer_id"], r["date"]) for r in
             jobs.stratified_holdout_split(spark, sf001).where("split = 'holdout'").collect()}
    assert again == {(r["retailer_id"], r["date"]) for r in split.where("split = 'holdout'").collect()}


def test_command_line_runs_a_job_with_options(spark, sf001, tmp_path):
    from fieldrank.__main__ import main
    out = str(tmp_path / "plan")
    main(["baseline_visit_plan", sf001, "--as-of", "2026-04-10", "--n", "5", "--output", out])
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(SystemExit):
        main(["coverage_counts", sf001, "--state", "X"])


def test_rows_dated_after_as_of_change_no_point_in_time_feature(spark, odd):
    f = Feeds(spark, odd)
    day = dt.date(2026, 4, 17)
    full = fx.today_features_point_in_time(f.retailers, f.weather, f.ndvi, f.pest_reports, f.visits, day)
    past = fx.today_features_point_in_time(
        f.retailers, f.weather.where(F.col("date") <= day), f.ndvi.where(F.col("week_start") <= day),
        f.pest_reports.where(F.col("report_date") <= day), f.visits.where(F.col("visit_date") <= day), day)
    assert same(rows_of(full, "retailer_id"), rows_of(past, "retailer_id"))


def test_training_table_does_not_depend_on_partitioning(spark, odd):
    f = Feeds(spark, odd)
    a = fx.build_training_table(f.retailers, f.weather, f.pest_reports, f.visits)
    b = fx.build_training_table(f.retailers.repartition(7), f.weather.repartition(3),
                                f.pest_reports.repartition(5), f.visits.repartition(11))
    assert same(rows_of(a, "retailer_id", "date"), rows_of(b, "retailer_id", "date"))
    assert a.count() == fx.retailer_day_spine(f.retailers, f.weather).count()


def test_holdout_metrics_use_the_saved_holdout(spark, sf001, model):
    saved = spark.read.parquet(f"{jobs.model_path(spark, sf001)}/holdout")
    split = jobs.stratified_holdout_split(spark, sf001).where("split = 'holdout'")
    assert saved.count() == split.count()
    assert saved.select("retailer_id", "date").exceptAll(split.select("retailer_id", "date")).count() == 0
