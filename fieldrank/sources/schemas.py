"""Declared schemas of the input feeds.

Every reader applies these instead of inferring types, so a feed whose column
changes type fails loudly at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

RETAILERS = T.StructType([
    T.StructField("retailer_id", T.StringType()),
    T.StructField("retailer_name", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("primary_crop", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("avg_monthly_sales_inr", T.LongType()),
    T.StructField("days_since_last_visit", T.LongType()),
    T.StructField("credit_score", T.LongType()),
])

VISITS = T.StructType([
    T.StructField("visit_date", T.DateType()),
    T.StructField("retailer_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("duration_min", T.LongType()),
    T.StructField("converted", T.IntegerType()),
    T.StructField("order_value_inr", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SELL_OUT = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("retailer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

WEATHER = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("district", T.StringType()),
    T.StructField("rainfall_mm", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

NDVI = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("district", T.StringType()),
    T.StructField("ndvi", T.DoubleType()),
])

PEST_REPORTS = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("district", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("pest", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("fields_affected", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CROP_CATALOG = T.StructType([
    T.StructField("crop", T.StringType()),
    T.StructField("pest", T.StringType()),
    T.StructField("products", T.ArrayType(T.StringType())),
])

REPS = T.StructType([
    T.StructField("rep_id", T.StringType()),
    T.StructField("home_lat", T.DoubleType()),
    T.StructField("home_lon", T.DoubleType()),
])

REP_ASSIGNMENTS = T.StructType([
    T.StructField("retailer_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("assigned_from", T.DateType()),
])

PLAN_HISTORY = T.StructType([
    T.StructField("plan_date", T.DateType()),
    T.StructField("retailer_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("priority_score", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

FEEDS = {
    "retailers": RETAILERS,
    "visits": VISITS,
    "sell_out": SELL_OUT,
    "weather": WEATHER,
    "ndvi": NDVI,
    "pest_reports": PEST_REPORTS,
    "crop_catalog": CROP_CATALOG,
    "reps": REPS,
    "rep_assignments": REP_ASSIGNMENTS,
    "plan_history": PLAN_HISTORY,
}
