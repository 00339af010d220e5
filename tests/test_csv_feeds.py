"""CSV feeds come back as they were exported, whatever their files look like; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from fieldrank.sources import ingest
from fieldrank.sources.feeds import read_csv_feed
from fieldrank.sources.schemas import FEEDS

WHEN = dt.datetime(2026, 5, 1, 12, 30, 1, 123456, dt.timezone.utc)
NAMES = ["plain", "", None, " outer spaces ", 'quote " and , comma', "back\\slash\\", '\\"', '"', "line\nbreak", "line\r\nbreak", "\r", "é 🚜 दुकान",
         "null", "NaN", "\t", "#", "retailer_id", "''"]


def write(rows, path, columns, mode="append"):
    rows.select(*columns).coalesce(1).write.mode(mode).options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)


def shops(spark):
    rows = [(f"R{k}", name, "D", None, 1.5 if k % 3 else float("nan"), None, "", "A", 10 ** 12 + k, None, 7) for k, name in enumerate(NAMES)]
    return spark.createDataFrame(rows + rows[:2], FEEDS["retailers"])


def by_text(df):
    return sorted(map(repr, df.collect()))


def test_text_and_nulls_survive_files_with_other_column_orders(spark, tmp_path):
    path, rows = f"{tmp_path}/some folder/retailers.csv", shops(spark)
    write(rows, path, rows.columns)
    write(rows, path, rows.columns[::-1])
    write(rows.withColumn("extra", F.lit("x,\n")), path, ["extra", *rows.columns[3:], *rows.columns[:3]])
    assert by_text(read_csv_feed(spark, path, "retailers")) == by_text(rows.union(rows).union(rows))


def test_missing_columns_become_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_text("week_start,district,ndvi\n2026-01-04,D,0.5\n")
    (tmp_path / "b.csv").write_text('"district",week_start\nD,2026-01-11\n"E",never\n')
    (tmp_path / "c.csv").write_text("district,ndvi,week_start\n")
    got = {tuple(r) for r in read_csv_feed(spark, str(tmp_path), "ndvi").collect()}
    assert got == {(dt.date(2026, 1, 4), "D", 0.5), (dt.date(2026, 1, 11), "D", None), (None, "E", None)}


def test_import_publishes_typed_tables_and_reports_them(spark, tmp_path):
    day = WHEN.date()
    feeds = {"retailers": shops(spark)} | {name: spark.createDataFrame(rows, FEEDS[name]) for name, rows in {
        "weather": [(day, "D", float("nan"), 1.0, None, WHEN)] * 2, "ndvi": [(day, "D", 0.5)], "pest_reports": [(day, "D", "c", None, "", 3, WHEN)],
        "sell_out": [("2026-05", "R1", "Seed", -2, WHEN)], "visits": [(day, "R1", None, None, 1, 5, WHEN)]}.items()}
    for name, rows in feeds.items():
        write(rows, f"{tmp_path}/in/{name}.csv", rows.columns)
        write(rows, f"{tmp_path}/in/{name}.csv", rows.columns[::-1])
    report = {(r.feed, r.column_name): tuple(r)[2:] for r in ingest.import_csv_feeds(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert len(report) == sum(len(rows.columns) for rows in feeds.values())
    n = 2 * (len(NAMES) + 2)
    assert report["retailers", "retailer_name"] == (n, 2, len(NAMES) - 1)
    assert report["retailers", "lat"] == (n, n - 2 * sum(bool(k % 3) for k in [*range(len(NAMES)), 0, 1]), 1)
    assert report["weather", "rainfall_mm"] == (4, 4, 0) and report["weather", "received_at"] == (4, 0, 1)
    stored = spark.read.parquet(f"{tmp_path}/out/visits")
    assert stored.dtypes == feeds["visits"].dtypes and by_text(stored) == by_text(feeds["visits"].union(feeds["visits"]))
