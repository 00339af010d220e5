"""Ingestion: read each raw feed with its declared schema, clean it, publish it.

Each job writes the clean table (and, where rows can be rejected, a
quarantine table next to it) and returns the clean table read back. Cleaning
never edits values: no trimming, case folding or clamping; those are the
business of the reports that need them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrank.functions import encoding
from fieldrank.operators import signals
from fieldrank.sources.feeds import nan_to_null, read_csv_feed, read_feed
from fieldrank.sources.sinks import write_table


def checked_master(retailers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the master into rows with a unique non-null retailer_id and the rest.

    Ids are counted with a map-side-combined aggregation and the rows are then
    matched against the ids seen once, so even an id repeated across a large
    share of the rows never gathers in one task (adaptive execution splits a
    skewed join partition).
    """
    unique_ids = (retailers.where(F.col("retailer_id").isNotNull())
                  .groupBy("retailer_id").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") == 1).select("retailer_id"))
    clean = retailers.join(unique_ids, "retailer_id", "left_semi").select(*retailers.columns)
    rejected = retailers.join(unique_ids, "retailer_id", "left_anti").select(*retailers.columns)
    return clean, rejected


def ingest_retailer_master(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish the account table; null or repeated ids go to quarantine."""
    clean, rejected = checked_master(read_feed(spark, source_dir, "retailers"))
    write_table(rejected, f"{out_dir}/retailers_quarantine")
    return write_table(clean, f"{out_dir}/retailers")


def ingest_weather_feed(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish one reading per (district, date): the latest received, NaN as null."""
    readings = signals.latest_weather(read_feed(spark, source_dir, "weather"))
    return write_table(readings, f"{out_dir}/weather")


def ingest_ndvi_feed(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish one vegetation reading per (district, week_start), repeats collapsed."""
    return write_table(signals.distinct_ndvi(read_feed(spark, source_dir, "ndvi")), f"{out_dir}/ndvi")


def ingest_pest_reports(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish every pest report as an event row; repeats are separate reports."""
    return write_table(read_feed(spark, source_dir, "pest_reports"), f"{out_dir}/pest_reports")


def collapse_resent_visits(visits: DataFrame) -> DataFrame:
    """One row per visit: rows equal except received_at keep the earliest received_at."""
    keys = [c for c in visits.columns if c != "received_at"]
    return visits.groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*visits.columns)


def ingest_visit_log(spark: SparkSession, source_dir: str, out_dir: str,
                     retailers: DataFrame | None = None) -> DataFrame:
    """Publish the visit log with re-sent copies collapsed; unknown retailers quarantined."""
    visits = collapse_resent_visits(read_feed(spark, source_dir, "visits"))
    master = retailers if retailers is not None else read_feed(spark, source_dir, "retailers")
    ids = master.select("retailer_id").where(F.col("retailer_id").isNotNull()).distinct()
    write_table(visits.join(ids, "retailer_id", "left_anti").select(*visits.columns),
                f"{out_dir}/visits_quarantine")
    return write_table(visits.join(ids, "retailer_id", "left_semi").select(*visits.columns),
                       f"{out_dir}/visits")


def parse_sell_out(sell_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those whose month parses (with month_start and a normalised month) and the rest."""
    parsed = sell_out.withColumn("_start", encoding.month_start("month"))
    clean = parsed.where(F.col("_start").isNotNull()).select(
        encoding.month_key("_start").alias("month"), F.col("_start").alias("month_start"),
        "retailer_id", "product", "units_sold", "received_at")
    rejected = parsed.where(F.col("_start").isNull()).drop("_start")
    return clean, rejected


def ingest_sell_out(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Publish sell-out lines partitioned by month; lines with unreadable months quarantined."""
    clean, rejected = parse_sell_out(read_feed(spark, source_dir, "sell_out"))
    write_table(rejected, f"{out_dir}/sell_out_quarantine")
    return write_table(clean, f"{out_dir}/sell_out", partition_by=["month_start"])


#: The raw feeds that are delivered as CSV.
CSV_FEEDS = ("retailers", "weather", "ndvi", "pest_reports", "sell_out", "visits")


def column_report(table: DataFrame, feed: str) -> DataFrame:
    """One row per column: the table's rows, the column's nulls and its number of distinct values."""
    def summary(name: str) -> Column:
        return F.struct(F.lit(feed).alias("feed"), F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(name).isNull()).alias("nulls"), F.count_distinct(name).alias("distinct_values"))

    return table.agg(F.array(*map(summary, table.columns)).alias("all")).select(F.explode("all").alias("one")).select("one.*")


def import_csv_feeds(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the folders ``<feed>.csv``, publish each feed as a typed table, and report what was loaded.

    Rows are kept as they are, repeats included; only NaN becomes null.
    """
    reports = []
    for feed in CSV_FEEDS:
        rows = read_csv_feed(spark, f"{csv_dir.rstrip('/')}/{feed}.csv", feed)
        typed = rows.select(*[nan_to_null(name).alias(name) if kind == "double" else F.col(name) for name, kind in rows.dtypes])
        reports.append(column_report(write_table(typed, f"{out_dir}/{feed}"), feed))
    return reduce(DataFrame.unionAll, reports)
