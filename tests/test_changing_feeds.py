"""Jobs on small feeds made up for these tests: changed inputs, other parameters, CSV, rejected rows, risk rollups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldrank import jobs
from fieldrank.plans import reports
from fieldrank.sources import ingest
from fieldrank.sources.feeds import FORMAT_CONF, Feeds
from fieldrank.sources.schemas import FEEDS

START, END = dt.date(2026, 5, 1), dt.date(2026, 5, 8)


def at(day, hour=12):
    return dt.datetime.combine(day, dt.time(hour), tzinfo=dt.timezone.utc)


def shop(number, tier="A", district="D1"):
    return (f"R{number}", f"Shop {number}", district, "S", 1.0 * number, 2.0, "maize", tier, 1000 * number, 9, 700)


def visit(number, day, received=None, converted=1):
    return (day, f"R{number}", "P1", 10, converted, 500 * converted, received or at(day))


def readings(rain=1.0, received=None):
    days = [START + dt.timedelta(days=i) for i in range(8)]
    return [(d, "D1", rain, 30.0, 50.0, received or at(d)) for d in days]


def deliver(spark, folder, fmt="parquet", mode="append", **feeds):
    for name, rows in feeds.items():
        out = spark.createDataFrame(rows, FEEDS[name]).coalesce(1).write.mode(mode).option("header", "true")
        out.format(fmt).save(f"{folder}/{name}.{fmt}")


def start_feeds(spark, folder, fmt="parquet"):
    deliver(spark, folder, fmt, retailers=[shop(1), shop(2)], visits=[visit(1, START), visit(2, dt.date(2026, 5, 4))],
            weather=readings(), ndvi=[(dt.date(2026, 4, 26), "D1", 0.5)],
            pest_reports=[(START, "D1", "maize", "borer", "high", 3, at(START))],
            sell_out=[("2026-04", "R1", "Seed", 5, at(START)), ("2026-04", "R2", "Seed", 7, at(START)),
                      ("someday", "R1", "Seed", 1, at(START))])


def test_jobs_take_another_day_and_retailer(spark, tmp_path):
    feeds = f"{tmp_path}/feeds"
    start_feeds(spark, feeds)
    assert jobs.retailer_day_spine(spark, feeds, as_of=dt.date(2026, 5, 2)).count() == 4
    assert jobs.label_balance(spark, feeds, as_of=dt.date(2026, 5, 2)).first()["rows"] == 4
    assert jobs.pest_activity_recent(spark, feeds, as_of=dt.date(2026, 6, 30)).count() == 0
    assert [r["units_sold"] for r in jobs.monthly_sales_trend(spark, feeds, "R2").collect()] == [7]
    assert [r["units_sold"] for r in jobs.product_totals(spark, feeds, "R1").collect()] == [6]
    assert {r["as_of"] for r in jobs.backfill_training_tables(spark, feeds, [END]).collect()} == {END}
    assert jobs.plan_hit_rate_backtest(spark, feeds, [START, END], 5).count() == 2


def test_days_with_incomplete_labels_can_be_left_out(spark, tmp_path):
    start_feeds(spark, f"{tmp_path}/feeds")
    rows = jobs.training_features(spark, f"{tmp_path}/feeds", as_of=END)
    kept = jobs.training_features(spark, f"{tmp_path}/feeds", as_of=END, drop_censored=True)
    assert rows.select("date").distinct().count() == 8
    assert [r["date"] for r in kept.select("date").distinct().collect()] == [START]


def test_plan_from_csv_feeds_equals_plan_from_parquet(spark, tmp_path):
    start_feeds(spark, f"{tmp_path}/parquet")
    start_feeds(spark, f"{tmp_path}/csv", "csv")
    want = jobs.baseline_visit_plan(spark, f"{tmp_path}/parquet", as_of=END).collect()
    spark.conf.set(FORMAT_CONF, "csv")
    try:
        assert jobs.baseline_visit_plan(spark, f"{tmp_path}/csv", as_of=END).collect() == want
    finally:
        spark.conf.unset(FORMAT_CONF)
    assert len(want) == 2


def test_training_table_has_a_csv_export(spark, tmp_path):
    feeds = f"{tmp_path}/feeds"
    start_feeds(spark, feeds)
    table = jobs.build_training_table(spark, feeds, as_of=END)
    out = jobs.job_dir(spark, feeds, "training", f"as_of={END}", "csv")
    exported = spark.read.option("header", "true").schema(table.schema).csv(out)
    assert sorted(map(str, exported.collect())) == sorted(map(str, table.collect()))


def test_rejected_rows_are_kept_apart(spark, tmp_path):
    feeds, out = f"{tmp_path}/feeds", f"{tmp_path}/out"
    start_feeds(spark, feeds)
    deliver(spark, feeds, visits=[visit(9, START), visit(1, START, at(END))])  # an unknown shop and a repeated visit
    assert sorted(r["retailer_id"] for r in ingest.ingest_visit_log(spark, feeds, out).collect()) == ["R1", "R2"]
    assert [r["retailer_id"] for r in spark.read.parquet(f"{out}/visits_quarantine").collect()] == ["R9"]
    assert ingest.ingest_sell_out(spark, feeds, out).count() == 2
    assert [r["month"] for r in spark.read.parquet(f"{out}/sell_out_quarantine").collect()] == ["someday"]


def test_risk_rollups_by_hand(spark):
    rows = [("D1", "S", 1.0, 2.0, 80.0, 3, 10.0), ("D1", "S", 1.0, 2.0, 60.0, 1, 20.0), ("D1", "S", 3.0, 4.0, 10.0, 0, 0.0),
            ("D2", "S", 5.0, 6.0, 55.0, 2, 4.0), ("D3", None, 5.0, 6.0, 99.0, 2, 4.0), ("D2", "S", None, 6.0, 45.0, 7, None)]
    scored = spark.createDataFrame(rows, "district string, state string, lat double, lon double, priority_score double, "
                                         "pest_pressure_14d long, recent_rain_7d_mm double")
    assert [tuple(r) for r in reports.regional_risk_heatmap(scored).collect()] == [
        ("D1", "S", 1.0, 2.0, 2, 70.0, 3, 15.0), ("D2", "S", 5.0, 6.0, 1, 55.0, 2, 4.0), ("D1", "S", 3.0, 4.0, 1, 10.0, 0, 0.0)]
    assert [tuple(r) for r in reports.district_risk_rollup(scored.where(F.col("lat") != 3.0)).collect()] == [
        ("D1", "S", 1.0, 2.0, 2, 70.0, 3, 15.0), ("D2", "S", 5.0, 6.0, 1, 55.0, 2, 4.0)]
    assert reports.district_risk_rollup(scored).where("district = 'D2'").first()["avg_priority"] == pytest.approx(50.0)
