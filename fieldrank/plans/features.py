"""Feature tables: today's serving snapshot, point-in-time retailer-days and the training table.

Two rule sets exist on purpose. The serving snapshot reproduces how the
daily plan has always computed its signals (an 8-day weather lookback and a
15-day pest lookback, both without an upper bound, recency from the master and
the latest vegetation reading whatever its date). The point-in-time tables
use the training rules, which never look past the day being described. Both
are plain DataFrame plans: per-district signals are computed once per
district-day and equi-joined to accounts, and recency and labels come from a
bounded per-retailer visit history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.functions import encoding
from fieldrank.operators import signals, visits as visit_ops
from fieldrank.operators.signals import NDVI_FALLBACK, DateLike, as_date, lit_date

DEFAULT_AS_OF = dt.date(2026, 5, 22)
TRAINING_DAYS = 60

# The twelve model features, in the order the model expects them.
FEATURES = [
    "avg_monthly_sales_inr",
    "credit_score",
    "days_since_visit",
    "recent_rain_7d_mm",
    "recent_humidity_pct",
    "pest_pressure_14d",
    "ndvi",
    "month",
    "tier_score",
    "crop_chilli",
    "crop_maize",
    "crop_cotton",
]
LABEL = "label_order_next_7d"

TODAY_COLUMNS = [
    "retailer_id", "retailer_name", "district", "state", "lat", "lon", "primary_crop", "tier",
    "avg_monthly_sales_inr", "credit_score", "days_since_visit", "recent_rain_7d_mm",
    "recent_humidity_pct", "pest_pressure_14d", "ndvi", "month", "tier_score",
    "crop_chilli", "crop_maize", "crop_cotton",
]

TRAINING_COLUMNS = [
    "date", "retailer_id", "district", "tier", "primary_crop", "avg_monthly_sales_inr",
    "credit_score", "days_since_visit", "recent_rain_7d_mm", "recent_humidity_pct",
    "pest_pressure_14d", LABEL,
]


def training_range(as_of: DateLike, days: int = TRAINING_DAYS) -> tuple[dt.date, dt.date]:
    end = as_of_date = as_date(as_of)
    return as_of_date - dt.timedelta(days=days - 1), end


def _encodings(day_month):
    return [day_month.cast("int").alias("month"),
            encoding.tier_score().alias("tier_score"),
            *encoding.crop_flags()]


def with_encodings(df: DataFrame, day: str = "date") -> DataFrame:
    """Add month (of ``day``), tier_score and the crop flags."""
    return df.select("*", *_encodings(F.month(day)))


# ---------------------------------------------------------------------------
# Serving snapshot
# ---------------------------------------------------------------------------

def today_features(retailers: DataFrame, weather: DataFrame, ndvi: DataFrame,
                   pests: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """One row per retailer with the features the daily plan scores (serving rules).

    Rain and humidity come from the district's resolved readings dated on or
    after as_of - 7 (no upper bound), pest pressure from medium/high reports
    dated on or after as_of - 14 (0 without), recency from the master, NDVI
    from the district's latest non-null reading (0.3 without).
    """
    readings = signals.latest_weather(weather, signals.SIGNAL_VALUES)
    wx = signals.weather_snapshot(readings, as_of).drop("n_readings")
    pp = signals.pest_pressure_snapshot(pests, as_of)
    veg = signals.latest_ndvi(ndvi).select("district", "ndvi")
    joined = (retailers.join(wx, "district", "left")
              .join(pp, "district", "left")
              .join(veg, "district", "left"))
    return joined.select(
        "retailer_id", "retailer_name", "district", "state", "lat", "lon", "primary_crop", "tier",
        "avg_monthly_sales_inr", "credit_score",
        F.col("days_since_last_visit").alias("days_since_visit"),
        "recent_rain_7d_mm", "recent_humidity_pct",
        F.coalesce(F.col("pest_pressure_14d"), F.lit(0)).cast("long").alias("pest_pressure_14d"),
        F.coalesce(F.col("ndvi"), F.lit(NDVI_FALLBACK)).alias("ndvi"),
        *_encodings(F.month(lit_date(as_of))))


# ---------------------------------------------------------------------------
# Point-in-time retailer-days
# ---------------------------------------------------------------------------

def retailer_days(retailers: DataFrame, visits: DataFrame, start: DateLike, end: DateLike,
                  days: Sequence[DateLike] | None = None) -> DataFrame:
    """Every retailer crossed with the days start..end (or the listed days).

    Adds days_since_visit (from the latest visit on or before the day, else
    the master's value unchanged) and the forward order label. The visit
    history is joined at retailer grain before the days are generated, so the
    join never carries the day multiplier.
    """
    history = visit_ops.visit_history(visits, start, end)
    # Each retailer row becomes one row per day; spread retailer rows over the
    # shuffle partitions first, so the day multiplier lands on many tasks instead
    # of on whichever few tasks read the (comparatively small) master.
    base = retailers.join(history, "retailer_id", "left")
    if days is None:
        day_col = F.explode(F.sequence(lit_date(start), lit_date(end)))
    else:
        day_col = F.explode(F.array(*[lit_date(d) for d in sorted(set(map(as_date, days)))]))
    base = base.repartition(int(retailers.sparkSession.conf.get("spark.sql.shuffle.partitions")), "retailer_id")
    rows = base.select(*retailers.columns, "prior_visit", "visit_dates", "order_dates",
                       day_col.alias("date"))
    day = F.col("date")
    return rows.select(
        *retailers.columns, "date",
        F.coalesce(visit_ops.days_since_visit(day), F.col("days_since_last_visit")).alias("days_since_visit"),
        visit_ops.order_within(day).alias(LABEL))


def point_in_time_features(retailers: DataFrame, visits: DataFrame, weather: DataFrame,
                           pests: DataFrame, ndvi: DataFrame | None,
                           start: DateLike, end: DateLike,
                           days: Sequence[DateLike] | None = None,
                           require_weather: bool = False, rounded: bool = True) -> DataFrame:
    """Retailer-days with every feature computed by the training rules.

    For day d: rain and humidity over resolved readings dated d-6..d (0
    without values, one decimal, ties to even); medium/high pest reports with
    0 <= d - report_date <= 14; recency and label from the visit log; NDVI of
    the latest week_start <= d (0.3 when null or absent). With
    ``require_weather`` only days whose district has a reading dated d remain.
    Nothing dated after d changes d's features.
    """
    readings = signals.latest_weather(weather, signals.SIGNAL_VALUES)
    wx = signals.rolling_weather(readings, start=start, end=end, rounded=rounded).drop("n_days")
    pp = signals.pest_pressure_daily(pests, start, end)
    panel = retailer_days(retailers, visits, start, end, days)
    if require_weather:
        panel = panel.join(wx.where(F.col("has_weather")), ["district", "date"], "inner")
    else:
        panel = panel.join(wx, ["district", "date"], "left")
    panel = panel.join(pp, ["district", "date"], "left")
    cols = [F.col(c) for c in panel.columns
            if c not in ("rain_7d_mm", "humidity_7d_pct", "pest_pressure_14d", "has_weather")]
    cols += [F.coalesce(F.col("rain_7d_mm"), F.lit(0.0)).alias("recent_rain_7d_mm"),
             F.coalesce(F.col("humidity_7d_pct"), F.lit(0.0)).alias("recent_humidity_pct"),
             F.coalesce(F.col("pest_pressure_14d"), F.lit(0)).cast("long").alias("pest_pressure_14d")]
    panel = panel.select(*cols)
    if ndvi is not None:
        veg = signals.ndvi_asof_daily(ndvi, start, end).select("district", "date", "ndvi")
        panel = (panel.join(veg, ["district", "date"], "left")
                 .withColumn("ndvi", F.coalesce(F.col("ndvi"), F.lit(NDVI_FALLBACK))))
    return panel


def build_training_table(retailers: DataFrame, weather: DataFrame, pests: DataFrame,
                         visits: DataFrame, as_of: DateLike = DEFAULT_AS_OF,
                         days: int = TRAINING_DAYS) -> DataFrame:
    """Labelled retailer-day training rows for the ``days`` days ending at as_of.

    A retailer-day exists only when its district has a weather reading that
    day. The label says whether an order follows within seven days.
    """
    start, end = training_range(as_of, days)
    panel = point_in_time_features(retailers, visits, weather, pests, None, start, end,
                                   require_weather=True)
    return panel.select(*TRAINING_COLUMNS)


def training_features(training: DataFrame, ndvi: DataFrame,
                      as_of: DateLike = DEFAULT_AS_OF, days: int = TRAINING_DAYS) -> DataFrame:
    """Model-ready rows: as-of NDVI, month and encodings, the twelve features in order.

    ``training`` holds the rows of the training table for the ``days`` days
    ending at as_of. NDVI is the reading of the district's latest
    week_start <= date; a null latest reading is not replaced by an older one
    and becomes 0.3, as does a missing one.
    """
    start, end = training_range(as_of, days)
    veg = signals.ndvi_asof_daily(ndvi, start, end).select("district", "date", "ndvi")
    rows = training.join(veg, ["district", "date"], "left")
    return rows.select(
        "retailer_id", "date", "avg_monthly_sales_inr", "credit_score", "days_since_visit",
        "recent_rain_7d_mm", "recent_humidity_pct", "pest_pressure_14d",
        F.coalesce(F.col("ndvi"), F.lit(NDVI_FALLBACK)).alias("ndvi"),
        *_encodings(F.month("date")), LABEL)


def today_features_point_in_time(retailers: DataFrame, weather: DataFrame, ndvi: DataFrame,
                                 pests: DataFrame, visits: DataFrame,
                                 as_of: DateLike = DEFAULT_AS_OF, rounded: bool = True) -> DataFrame:
    """Today's snapshot computed with the training rules, so served features match training."""
    panel = point_in_time_features(retailers, visits, weather, pests, ndvi, as_of, as_of, rounded=rounded)
    return panel.select(
        "retailer_id", "retailer_name", "district", "state", "lat", "lon", "primary_crop", "tier",
        "avg_monthly_sales_inr", "credit_score", "days_since_visit", "recent_rain_7d_mm",
        "recent_humidity_pct", "pest_pressure_14d", "ndvi",
        *_encodings(F.month(lit_date(as_of))))


def training_features_for(retailers: DataFrame, weather: DataFrame, pests: DataFrame,
                          visits: DataFrame, ndvi: DataFrame,
                          as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Training table for as_of turned into model-ready rows in one plan."""
    start, end = training_range(as_of)
    panel = point_in_time_features(retailers, visits, weather, pests, ndvi, start, end,
                                   require_weather=True)
    return panel.select(
        "retailer_id", "date", "avg_monthly_sales_inr", "credit_score", "days_since_visit",
        "recent_rain_7d_mm", "recent_humidity_pct", "pest_pressure_14d", "ndvi",
        *_encodings(F.month("date")), LABEL)


# ---------------------------------------------------------------------------
# Coverage of the training range
# ---------------------------------------------------------------------------

def retailer_day_spine(retailers: DataFrame, weather: DataFrame,
                       as_of: DateLike = DEFAULT_AS_OF, days: int = TRAINING_DAYS) -> DataFrame:
    """(retailer_id, district, date) for every day in range whose district has a weather row."""
    start, end = training_range(as_of, days)
    weather_days = (weather.where(F.col("date").between(lit_date(start), lit_date(end)))
                    .select("district", "date").distinct())
    grid = retailers.select("retailer_id", "district",
                            F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    return grid.join(weather_days, ["district", "date"], "left_semi").select("retailer_id", "district", "date")


def weather_gap_report(retailers: DataFrame, weather: DataFrame,
                       as_of: DateLike = DEFAULT_AS_OF, days: int = TRAINING_DAYS) -> DataFrame:
    """District-days in range without any weather row, with the retailers whose rows they drop."""
    start, end = training_range(as_of, days)
    per_district = retailers.groupBy("district").agg(F.count(F.lit(1)).alias("retailers_affected"))
    grid = signals.day_grid(per_district, start, end).join(per_district, "district")
    weather_days = (weather.where(F.col("date").between(lit_date(start), lit_date(end)))
                    .select("district", "date").distinct())
    return (grid.join(weather_days, ["district", "date"], "left_anti")
            .select("district", "date", "retailers_affected"))


def district_day_signals(retailers: DataFrame, weather: DataFrame, ndvi: DataFrame,
                         pests: DataFrame, as_of: DateLike = DEFAULT_AS_OF,
                         days: int = TRAINING_DAYS) -> DataFrame:
    """The reusable district-day table of point-in-time regional signals for the training range."""
    start, end = training_range(as_of, days)
    readings = signals.latest_weather(weather, signals.SIGNAL_VALUES)
    return signals.district_day_signals(retailers.select("district"), readings, ndvi, pests, start, end)


def with_complete_labels(training: DataFrame, as_of: DateLike) -> DataFrame:
    """Training rows whose whole label horizon had passed by as_of."""
    last = as_date(as_of) - dt.timedelta(days=visit_ops.LABEL_HORIZON_DAYS)
    return training.where(F.col("date") <= lit_date(last))


def label_balance(training: DataFrame) -> DataFrame:
    """Row count, positives and positive rate of a labelled table (0 rate when empty)."""
    return (training.agg(F.count(F.lit(1)).alias("rows"),
                         F.coalesce(F.sum(F.col(LABEL)), F.lit(0)).cast("long").alias("positives"))
            .select("rows", "positives",
                    F.coalesce(F.try_divide(F.col("positives"), F.col("rows")), F.lit(0.0))
                    .cast("double").alias("positive_rate")))


def backfill_training_tables(retailers: DataFrame, weather: DataFrame, pests: DataFrame,
                             visits: DataFrame, as_of_days: Sequence[DateLike],
                             days: int = TRAINING_DAYS) -> DataFrame:
    """The training tables of many as-of days, each row tagged with its as_of.

    Every feature looks only backward and the label only at the seven
    following days, so a retailer-day has the same values under every as_of.
    The panel is therefore built once over the union of the ranges and each
    row is repeated for the as_of days whose range contains it.
    """
    ends = sorted(set(map(as_date, as_of_days)))
    start = ends[0] - dt.timedelta(days=days - 1)
    panel = point_in_time_features(retailers, visits, weather, pests, None, start, ends[-1],
                                   require_weather=True).select(*TRAINING_COLUMNS)
    tags = F.array(*[lit_date(d) for d in ends])
    covering = F.filter(tags, lambda a: (a >= F.col("date")) & (a <= F.date_add(F.col("date"), days - 1)))
    return panel.select(F.explode(covering).alias("as_of"), *TRAINING_COLUMNS)
