"""Operators checked against brute-force answers on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from fieldrank.functions import encoding, formatting
from fieldrank.operators import metrics, signals, visits as visit_ops


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0, rng.random()]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, p double").repartition(5)
    got = metrics.roc_auc(df, "y", "p", bucket_bits=3).first()
    assert got["n_pos"] == sum(1 for y, _ in rows if y == 1)
    assert got["n_neg"] == sum(1 for y, _ in rows if y == 0)
    assert got["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    approx = metrics.binned_roc_auc(df, "y", "p").first()
    assert abs(approx["auc_approx"] - got["auc"]) <= 0.01


def test_roc_auc_all_equal_scores_is_half_and_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (0, 0.5)], "y int, p double")
    assert metrics.roc_auc(df, "y", "p").first()["auc"] == pytest.approx(0.5)
    one_class = spark.createDataFrame([(1, 0.2), (1, 0.9)], "y int, p double")
    row = metrics.roc_auc(one_class, "y", "p").first()
    assert row["auc"] is None and row["n_pos"] == 2 and row["n_neg"] == 0


def test_classification_report_all_half_predicts_zero(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (0, 0.2), (1, 0.9)], "y int, p double")
    rows = {r["label"]: r for r in metrics.classification_report(df, "y", "p").collect()}
    assert rows["1"]["precision"] == 1.0 and rows["1"]["recall"] == 0.5 and rows["1"]["support"] == 2
    assert rows["0"]["precision"] == pytest.approx(0.667) and rows["0"]["recall"] == 1.0
    assert rows["accuracy"]["f1"] == 0.75 and rows["accuracy"]["precision"] is None
    everything_half = spark.createDataFrame([(1, 0.5), (0, 0.5)], "y int, p double")
    rows = {r["label"]: r for r in metrics.classification_report(everything_half, "y", "p").collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0


@pytest.mark.parametrize("counts", [{0: 17, 1: 3}, {0: 4, 1: 4}, {0: 13, 1: 14}, {0: 1, 1: 0}])
def test_split_quotas_floor_or_ceil_and_total(counts):
    quotas = metrics.split_quotas(counts, 0.2)
    n = sum(counts.values())
    assert sum(quotas.values()) == -(-n // 5)
    for label, k in counts.items():
        assert quotas[label] in (k // 5, -(-k // 5))


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"R{i % 37:03d}", dt.date(2026, 1, 1) + dt.timedelta(days=i // 37), int(i % 7 == 0))
            for i in range(1000)]
    df = spark.createDataFrame(rows, "retailer_id string, date date, y int")
    a = metrics.stratified_split(df, "y", ["retailer_id", "date"], 0.2, 42, bucket_bits=4)
    b = metrics.stratified_split(df.repartition(11), "y", ["retailer_id", "date"], 0.2, 42, bucket_bits=4)
    ha = {(r[0], r[1]) for r in a.where("split = 'holdout'").collect()}
    hb = {(r[0], r[1]) for r in b.where("split = 'holdout'").collect()}
    assert ha == hb and len(ha) == 200
    n1 = sum(y for _, _, y in rows)
    h1 = a.where("split = 'holdout' AND y = 1").count()
    assert h1 in (n1 // 5, -(-n1 // 5))
    c = metrics.stratified_split(df, "y", ["retailer_id", "date"], 0.2, 7, bucket_bits=4)
    assert {(r[0], r[1]) for r in c.where("split = 'holdout'").collect()} != ha


def test_stratified_split_moves_only_rows_near_the_end_of_a_quota(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 5 == 0).cast("int").alias("y")).repartition(7)
    rows = rows.withColumn("part", F.spark_partition_id()).localCheckpoint()
    split = metrics.stratified_split(rows, "y", ["id"], 0.2, bucket_bits=6)
    assert split.count() == 4000 and split.where("split = 'holdout'").count() == 800
    assert split.where(F.spark_partition_id() != F.col("part")).count() < 200


def test_stratified_split_is_exact_with_small_labels_and_repeated_keys(spark):
    rows = spark.createDataFrame([(k % 40, k, k % 4) for k in range(400)] + [(1, 1, 9)], "a int, v int, y int")
    split = metrics.stratified_split(rows, "y", ["a"], 0.2, bucket_bits=3)
    sides = {(r["y"], r["split"]): r["count"] for r in split.groupBy("y", "split").count().collect()}
    assert sides == {(y, side): n for y in range(4) for side, n in (("holdout", 20), ("train", 80))} | {(9, "holdout"): 1}


def test_pest_window_edges_and_severity_spelling(spark):
    d = dt.date(2026, 5, 22)
    # Made-up reports around the fifteen-day edge, with spellings that must not count.
    reports = [(d - dt.timedelta(days=15), "X", "high"), (d - dt.timedelta(days=14), "X", "high"),
               (d, "X", "high"), (d + dt.timedelta(days=1), "X", "high"), (d, "X", "low"),
               (d, "X", "High"), (d, "X ", "medium"), (d, "X", None)]
    pests = spark.createDataFrame(reports, "report_date date, district string, severity string")
    daily = {(r["district"], r["date"]): r["pest_pressure_14d"]
             for r in signals.pest_pressure_daily(pests, d, d).collect()}
    assert daily == {("X", d): 2, ("X ", d): 1}
    snap = {r["district"]: r["pest_pressure_14d"] for r in signals.pest_pressure_snapshot(pests, d).collect()}
    assert snap == {"X": 3, "X ": 1}


def test_rolling_weather_edges(spark):
    d = dt.date(2026, 5, 22)
    rows = [(d - dt.timedelta(days=k), "X", 1.0, None, dt.datetime(2026, 6, 1)) for k in range(-1, 9)]
    rows += [(d - dt.timedelta(days=6), "Y", 0.0, 60.0, dt.datetime(2026, 6, 1)),
             (d, "Y", 0.0, 80.0, dt.datetime(2026, 6, 1)),
             (d, "Y", 0.0, 10.0, dt.datetime(2026, 5, 1)),       # older copy, superseded
             (d - dt.timedelta(days=1), "Z", float("nan"), 60.1, dt.datetime(2026, 6, 1)),
             (d, "Z", 2.5, 60.2, dt.datetime(2026, 6, 1))]
    weather = spark.createDataFrame(rows, "date date, district string, rainfall_mm double, humidity_pct double, "
                                          "received_at timestamp")
    latest = signals.latest_weather(weather.withColumn("temp_c", F.lit(None).cast("double")))
    w = {(r["district"], r["date"]): r for r in signals.rolling_weather(latest).collect()}
    assert w[("X", d)]["rain_7d_mm"] == 7.0 and w[("X", d)]["humidity_7d_pct"] == 0.0
    assert w[("Y", d)]["humidity_7d_pct"] == 70.0 and w[("Y", d)]["n_days"] == 2
    assert w[("Z", d)]["rain_7d_mm"] == 2.5 and w[("Z", d)]["humidity_7d_pct"] == 60.2  # 60.15 ties to even
    snap = {r["district"]: r for r in signals.weather_snapshot(latest, d).collect()}
    assert snap["X"]["recent_rain_7d_mm"] == 9.0


def test_days_since_visit_and_label_edges(spark):
    d = dt.date(2026, 5, 22)
    visits = spark.createDataFrame(
        [("A", d, 1), ("B", d + dt.timedelta(days=1), 1), ("C", d + dt.timedelta(days=7), 1),
         ("D", d + dt.timedelta(days=8), 1), ("E", d - dt.timedelta(days=90), None),
         (" A", d - dt.timedelta(days=3), 1)],
        "retailer_id string, visit_date date, converted int")
    hist = visit_ops.visit_history(visits, d, d)
    rows = {r["retailer_id"]: r for r in hist.select(
        "retailer_id", visit_ops.days_since_visit(F.lit(d)).alias("dsv"),
        visit_ops.order_within(F.lit(d)).alias("label")).collect()}
    assert rows["A"]["dsv"] == 0 and rows["A"]["label"] == 0
    assert rows["B"]["dsv"] is None and rows["B"]["label"] == 1
    assert rows["C"]["label"] == 1 and "D" not in rows  # a visit eight days on is outside every window
    assert rows["E"]["dsv"] == 90 and rows["E"]["label"] == 0


def test_ndvi_asof_keeps_null_latest_and_fallback(spark):
    d = dt.date(2026, 5, 22)
    ndvi = spark.createDataFrame(
        [(d - dt.timedelta(days=7), "X", 0.4), (d, "X", None), (d + dt.timedelta(days=1), "Y", 0.5),
         (d - dt.timedelta(days=7), "Z", 0.4), (d - dt.timedelta(days=7), "Z", 0.4)],
        "week_start date, district string, ndvi double")
    got = {(r["district"], r["date"]): r["ndvi"] for r in signals.ndvi_asof_daily(ndvi, d, d).collect()}
    assert got == {("X", d): None, ("Z", d): 0.4}
    latest = {r["district"]: r["ndvi"] for r in signals.latest_ndvi(ndvi).collect()}
    assert latest == {"X": 0.4, "Y": 0.5, "Z": 0.4}


def test_encodings_and_formatting(spark):
    df = spark.createDataFrame(
        [("A", "chilli", 200000, 26.5, 0.265, 29, 0, 7), ("a", "Chilli", 100000, 24.9, 0.3, 30, 2, 5),
         (None, None, None, None, None, None, None, None), ("D", "cotton ", 200001, 25.0, 0.2, 61, 1, 6)],
        "tier string, primary_crop string, avg_monthly_sales_inr long, recent_rain_7d_mm double, ndvi double, "
        "days_since_visit long, pest_pressure_14d long, month int")
    rows = df.select(encoding.tier_score().alias("ts"), *encoding.crop_flags(),
                     encoding.tier_band().alias("band"), formatting.reason_chips().alias("r")).collect()
    assert [r["ts"] for r in rows] == [3, None, None, None]
    assert [r["crop_chilli"] for r in rows] == [1, 0, 0, 0] and rows[3]["crop_cotton"] == 0
    assert [r["band"] for r in rows] == ["B", "C", None, "A"]
    assert [c["label"] for c in rows[0]["r"]] == ["26mm rain (7d)", "Tier A account", "₹200k/mo",
                                                  "crop stress (NDVI 0.27)", "peak kharif season"]
    assert [c["code"] for c in rows[1]["r"]] == ["overdue", "pest_high"]
    assert [c["code"] for c in rows[2]["r"]] == ["routine"]
    assert [c["code"] for c in rows[3]["r"]] == ["overdue", "pest", "rain", "high_value", "crop_stress", "season"]


def test_month_parsing(spark):
    months = ["2026-03", "2026-3", "03/2026", "2026-03-17", "2026-13", "3/2026", "March 2026", " 2026-03", None]
    df = spark.createDataFrame([(m,) for m in months], "month string")
    got = [r[0] for r in df.select(encoding.month_start("month")).collect()]
    march = dt.date(2026, 3, 1)
    assert got == [march, march, march, march, None, None, None, None, None]


def test_master_check_quarantines_null_and_repeated_ids(spark):
    from fieldrank.sources.ingest import checked_master
    # Made-up master rows: one clean id, one repeated id, one missing id.
    rows = [("R1", "a"), ("R2", "b"), ("R2", "c"), (None, "d")]
    df = spark.createDataFrame(rows, "retailer_id string, retailer_name string")
    clean, rejected = checked_master(df)
    assert sorted(r["retailer_name"] for r in clean.collect()) == ["a"]
    assert sorted(r["retailer_name"] for r in rejected.collect()) == ["b", "c", "d"]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_coverage_within_five_percent(spark, request, dataset):
    from fieldrank import jobs
    source = request.getfixturevalue(dataset)
    approx = {r["state"]: r for r in jobs.approx_coverage_counts(spark, source).collect()}
    exact = {r["state"]: r for r in spark.read.parquet(f"{source}/retailers.parquet").groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("district").alias("d"),
        F.count_distinct("retailer_id").alias("r")).collect()}
    assert approx.keys() == exact.keys()
    for state, e in exact.items():
        a = approx[state]
        assert a["retailers"] == e["n"]
        assert abs(a["districts_approx"] - e["d"]) <= 0.05 * e["d"]
        assert abs(a["retailers_approx"] - e["r"]) <= 0.05 * e["r"]


def test_csv_feeds_match_declared_schema(spark, tmp_path):
    from fieldrank.sources.feeds import Feeds
    from fieldrank.sources.schemas import VISITS
    # Made-up visit rows in the older CSV layout: no received_at, columns reordered, one bad number.
    folder = tmp_path / "feeds"
    folder.mkdir()
    (folder / "visits.csv").write_text(
        "retailer_id,visit_date,rep_id,duration_min,converted,order_value_inr\n"
        "R0001,2026-03-21,REP08,74,1,17880\n"
        "R0002,2026-04-02,,x,0,0\n")
    df = Feeds(spark, str(folder), fmt="csv").visits
    assert df.schema == VISITS
    rows = df.orderBy("retailer_id").collect()
    assert rows[0]["visit_date"] == dt.date(2026, 3, 21) and rows[0]["converted"] == 1
    assert rows[1]["duration_min"] is None and rows[1]["rep_id"] is None and rows[1]["received_at"] is None


def test_upsert_table_latest_batch_wins_across_compaction(spark, tmp_path):
    from fieldrank.streaming import upserts
    path = str(tmp_path / "table")
    schema = "k string, v long"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), (None, 7)], [("b", 4), (None, 8)]]
    for i, rows in enumerate(batches[:3]):
        upserts.write_batch(spark.createDataFrame(rows, schema), path, i)
    upserts.write_batch(spark.createDataFrame([("a", 99)], schema), path, 1)  # a replayed batch is rewritten
    upserts.write_batch(spark.createDataFrame(batches[1], schema), path, 1)
    upserts.compact(spark, path, 2, ["k"], ["k", "v"], schema)
    upserts.write_batch(spark.createDataFrame(batches[3], schema), path, 3)
    got = {r["k"]: r["v"] for r in upserts.current(spark, path, ["k"], ["k", "v"], schema).collect()}
    assert got == {"a": 2, "b": 4, "c": 3, None: 8}
    assert upserts.latest_base(spark, path) == 2
    upserts.compact(spark, path, 3, ["k"], ["k", "v"], schema)
    again = {r["k"]: r["v"] for r in upserts.current(spark, path, ["k"], ["k", "v"], schema).collect()}
    assert again == got


def test_pickers_list_sorted_distinct_values(spark):
    from fieldrank.plans import reports
    # Made-up master rows with a null state and a district spelled two ways.
    rows = [("R1", "B", "x"), ("R2", "A", "y"), ("R3", "A", "y "), ("R4", None, "z"), ("R5", "A", "y")]
    df = spark.createDataFrame(rows, "retailer_id string, state string, district string")
    assert [r[0] for r in reports.state_options(df).collect()] == ["A", "B"]
    assert [r[0] for r in reports.district_options(df, "A").collect()] == ["y", "y "]
    assert [r[0] for r in reports.district_options(df).collect()] == ["x", "y", "y ", "z"]
    counts = {(r[0], r[1]): r[2] for r in reports.scope_filter_options(df).collect()}
    assert counts == {("B", "x"): 1, ("A", "y"): 2, ("A", "y "): 1, (None, "z"): 1}
