"""Regional signals per district and day, computed without looking ahead.

Weather, vegetation and pest feeds are small next to the account tables, so
every signal is resolved once per district-day here and then equi-joined to
accounts; no account table is ever windowed by district. Trailing windows are
built by spreading each reading over the days whose window contains it and
aggregating, so a district with many readings never lands in one task and the
aggregation is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.functions import exact
from fieldrank.sources.feeds import nan_to_null

# Severities that count as pest pressure (exact spelling).
PRESSURE_SEVERITIES = ("medium", "high")
# NDVI assumed when a district has no usable reading.
NDVI_FALLBACK = 0.3

DateLike = dt.date | str


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def lit_date(d: DateLike) -> Column:
    return F.lit(as_date(d))


# ---------------------------------------------------------------------------
# Feed resolution
# ---------------------------------------------------------------------------

WEATHER_VALUES = ("rainfall_mm", "temp_c", "humidity_pct")
# The readings that feed rain and humidity signals.
SIGNAL_VALUES = ("rainfall_mm", "humidity_pct")


def latest_weather(weather: DataFrame, values: tuple[str, ...] = WEATHER_VALUES) -> DataFrame:
    """One reading per (district, date): the latest received, NaN as null.

    Rows equal in (date, district, received_at) are copies, so taking the
    maximum struct led by received_at picks a unique row in any order. Only
    the ``values`` columns are carried, so the scan reads nothing else.
    """
    latest = (weather
              .select("date", "district", "received_at", *[nan_to_null(v).alias(v) for v in values])
              .groupBy("district", "date")
              .agg(F.max(F.struct("received_at", *values)).alias("r")))
    return latest.select("date", "district", *[f"r.{v}" for v in values], "r.received_at")


def distinct_ndvi(ndvi: DataFrame) -> DataFrame:
    """One vegetation reading per (district, week_start), NaN as null."""
    return (ndvi.select("week_start", "district", nan_to_null("ndvi").alias("ndvi"))
            .groupBy("district", "week_start")
            .agg(F.max("ndvi").alias("ndvi"))
            .select("week_start", "district", "ndvi"))


def pressure_reports(pests: DataFrame) -> DataFrame:
    """Reports whose severity counts toward pest pressure; repeats all count."""
    return pests.where(F.col("severity").isin(*PRESSURE_SEVERITIES))


# ---------------------------------------------------------------------------
# Serving snapshots (one row per district, as the daily plan computes them)
# ---------------------------------------------------------------------------

def lookback(df: DataFrame, col: str, as_of: DateLike, days: int) -> DataFrame:
    """Rows with ``col`` on or after as_of - days; later rows are kept (no upper bound)."""
    return df.where(F.col(col) >= F.date_sub(lit_date(as_of), days))


def weather_snapshot(readings: DataFrame, as_of: DateLike, lookback_days: int = 7) -> DataFrame:
    """Per district: rain total and mean humidity of readings dated on or after as_of - lookback.

    There is deliberately no upper bound: the daily plan counts readings dated
    after as_of too. Rain is 0 when all readings are null; humidity is null.
    """
    return (lookback(readings, "date", as_of, lookback_days)
            .groupBy("district")
            .agg(F.coalesce(exact.exact_sum("rainfall_mm"), F.lit(0)).cast("double").alias("recent_rain_7d_mm"),
                 exact.mean_double("humidity_pct").alias("recent_humidity_pct"),
                 F.count(F.lit(1)).alias("n_readings")))


def pest_pressure_snapshot(pests: DataFrame, as_of: DateLike, lookback_days: int = 14) -> DataFrame:
    """Per district: medium or high reports dated on or after as_of - lookback (no upper bound)."""
    return (lookback(pressure_reports(pests), "report_date", as_of, lookback_days)
            .groupBy("district")
            .agg(F.count(F.lit(1)).alias("pest_pressure_14d")))


def latest_ndvi(ndvi: DataFrame) -> DataFrame:
    """Per district: the non-null reading with the greatest week_start, whatever its date."""
    return (distinct_ndvi(ndvi).where(F.col("ndvi").isNotNull())
            .groupBy("district")
            .agg(F.max(F.struct("week_start", "ndvi")).alias("r"))
            .select("district", "r.week_start", "r.ndvi"))


def pest_activity(pests: DataFrame, as_of: DateLike, lookback_days: int = 14) -> DataFrame:
    """Reports of every severity dated on or after as_of - lookback, counted by (district, pest, severity)."""
    recent = lookback(pests, "report_date", as_of, lookback_days)
    return (recent.where(F.col("pest").isNotNull() & F.col("severity").isNotNull())
            .groupBy("district", "pest", "severity")
            .agg(F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------------------
# Point-in-time daily signals
# ---------------------------------------------------------------------------

def _offsets(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def rolling_weather(readings: DataFrame, window_days: int = 7,
                    start: DateLike | None = None, end: DateLike | None = None, rounded: bool = True) -> DataFrame:
    """Trailing-window weather for every district-day a reading's window touches.

    For day d the window holds the resolved readings dated d-(window_days-1)..d;
    missing days are simply absent, so the window never widens. Output per
    (district, date): rain_7d_mm (sum) and humidity_7d_pct (mean) of non-null
    values, each 0 without values and rounded to one decimal with ties to
    even (unless ``rounded`` is off); n_days, readings in the window; has_weather,
    whether a reading is dated d itself. Optional start and end restrict the days
    produced.
    """
    src = readings
    if start is not None:
        src = src.where(F.col("date") >= F.date_sub(lit_date(start), window_days - 1))
    if end is not None:
        src = src.where(F.col("date") <= lit_date(end))
    spread = src.select("district", "rainfall_mm", "humidity_pct",
                        F.posexplode(F.array_repeat(F.col("date"), window_days)).alias("k", "read_date"))
    spread = spread.select("district", "rainfall_mm", "humidity_pct", "k",
                           F.date_add(F.col("read_date"), F.col("k")).alias("date"))
    if start is not None:
        spread = spread.where(F.col("date") >= lit_date(start))
    if end is not None:
        spread = spread.where(F.col("date") <= lit_date(end))
    agg = (spread.groupBy("district", "date")
           .agg(exact.exact_sum("rainfall_mm").alias("rain"),
                exact.exact_mean("humidity_pct").alias("hum"),
                exact.mean_double("humidity_pct").alias("hum_double"),
                F.count(F.lit(1)).alias("n_days"),
                F.max(F.col("k") == 0).alias("has_weather")))
    if not rounded:
        return agg.select("district", "date", F.coalesce(F.col("rain").cast("double"), F.lit(0.0)).alias("rain_7d_mm"),
                          F.coalesce("hum_double", F.lit(0.0)).alias("humidity_7d_pct"), "n_days", "has_weather")
    return agg.select(
        "district", "date",
        exact.round_half_even(F.coalesce(F.col("rain"), F.lit(0)), 1).alias("rain_7d_mm"),
        exact.round_half_even(F.coalesce(F.col("hum"), F.lit(0)), 1).alias("humidity_7d_pct"),
        "n_days", "has_weather")


def pest_pressure_daily(pests: DataFrame, start: DateLike, end: DateLike,
                        window_days: int = 15) -> DataFrame:
    """Per (district, date) in [start, end]: medium/high reports with 0 <= date - report_date < window_days.

    Each report is spread over the days it affects, then counted; only
    district-days with at least one report appear.
    """
    src = pressure_reports(pests).where(
        (F.col("report_date") >= F.date_sub(lit_date(start), window_days - 1))
        & (F.col("report_date") <= lit_date(end)))
    spread = src.select("district", F.explode(_offsets(window_days)).alias("k"), "report_date")
    spread = spread.select("district", F.date_add(F.col("report_date"), F.col("k")).alias("date"))
    return (spread.where(F.col("date").between(lit_date(start), lit_date(end)))
            .groupBy("district", "date")
            .agg(F.count(F.lit(1)).alias("pest_pressure_14d")))


def ndvi_asof_daily(ndvi: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per district-day in [start, end]: the reading with the latest week_start <= date.

    A null latest reading is kept as null (not replaced by an older one); days
    before a district's first reading produce no row. Each reading covers the
    days up to the next reading of its district, so every covered day gets
    exactly one row. The window runs over the vegetation feed only (one row per
    district-week), never over account tables.
    """
    readings = distinct_ndvi(ndvi).where(F.col("week_start") <= lit_date(end))
    nxt = F.lead("week_start").over(Window.partitionBy("district").orderBy("week_start"))
    spans = readings.select("district", "week_start", "ndvi", nxt.alias("next_week_start"))
    first = F.greatest(F.col("week_start"), lit_date(start))
    last = F.least(F.coalesce(F.date_sub(F.col("next_week_start"), 1), lit_date(end)), lit_date(end))
    spans = spans.where(first <= last)
    return spans.select("district", F.explode(F.sequence(first, last)).alias("date"),
                        "week_start", "ndvi")


def day_grid(districts: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Every district of ``districts`` crossed with the days start..end."""
    return districts.select("district", F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))


def district_day_signals(districts: DataFrame, readings: DataFrame, ndvi: DataFrame,
                         pests: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """All point-in-time regional signals per district-day in [start, end].

    has_weather, rain_7d_mm, humidity_7d_pct (0 without values),
    pest_pressure_14d (0 without reports), ndvi (0.3 when null or absent).
    Inputs are small per-district tables; Spark's size-checked planning
    broadcasts them into the grid.
    """
    grid = day_grid(districts.select("district").distinct(), start, end)
    weather = rolling_weather(readings, start=start, end=end)
    pressure = pest_pressure_daily(pests, start, end)
    veg = ndvi_asof_daily(ndvi, start, end)
    joined = (grid.join(weather, ["district", "date"], "left")
              .join(pressure, ["district", "date"], "left")
              .join(veg.select("district", "date", "ndvi"), ["district", "date"], "left"))
    return joined.select(
        "district", "date",
        F.coalesce(F.col("has_weather"), F.lit(False)).alias("has_weather"),
        F.coalesce(F.col("rain_7d_mm"), F.lit(0.0)).alias("rain_7d_mm"),
        F.coalesce(F.col("humidity_7d_pct"), F.lit(0.0)).alias("humidity_7d_pct"),
        F.coalesce(F.col("pest_pressure_14d"), F.lit(0)).cast("long").alias("pest_pressure_14d"),
        F.coalesce(F.col("ndvi"), F.lit(NDVI_FALLBACK)).alias("ndvi"))
