"""Reports over the scored snapshot and the sell-out feed.

Everything here is a DataFrame plan over one-row-per-retailer tables or the
sell-out lines: plans and rankings, KPI counts, risk rollups, the retailer
profile with its sales trend and recommended products, pickers and display
labels. Aggregations are combined map-side before their shuffle, so the
heavily skewed district and the bulk cooperative's sell-out lines never sit
in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrank.functions import encoding, exact, formatting
from fieldrank.operators import ranking
from fieldrank.operators.signals import DateLike, lit_date

DEFAULT_PLAN_SIZE = 10
PLAN_SIZE_RANGE = (5, 25)
RECOMMENDED_PRODUCTS = 3

# Weights of the rule-based stand-in scorer used before a model exists.
STANDIN_WEIGHTS = {
    "credit_score": 1,
    "tier_score": 90,
    "days_since_visit": 3,
    "pest_pressure_14d": 60,
    "crop_stress": 80,
}
STANDIN_CAPS = {"days_since_visit": 60, "pest_pressure_14d": 3}


def in_scope(df: DataFrame, state: str | None = None, district: str | None = None,
             crop: str | None = None) -> DataFrame:
    """Exact equality filters on state, district and primary crop; None means all."""
    for col, value in (("state", state), ("district", district), ("primary_crop", crop)):
        if value is not None:
            df = df.where(F.col(col) == value)
    return df


def check_plan_size(n: int) -> int:
    lo, hi = PLAN_SIZE_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"plan size must be between {lo} and {hi}, got {n}")
    return n


# ---------------------------------------------------------------------------
# Stand-in scorer
# ---------------------------------------------------------------------------

def standin_points(df: DataFrame) -> Column:
    """Rule-based points; every null term counts 0."""
    def term(expr: Column) -> Column:
        return F.coalesce(expr, F.lit(0))

    dsv = F.col("days_since_visit")
    pp = F.col("pest_pressure_14d")
    return (term(F.col("credit_score") * STANDIN_WEIGHTS["credit_score"])
            + term(F.col("tier_score") * STANDIN_WEIGHTS["tier_score"])
            + term(F.when(dsv.isNotNull(), F.least(dsv, F.lit(STANDIN_CAPS["days_since_visit"])))
                   * STANDIN_WEIGHTS["days_since_visit"])
            + term(F.when(pp.isNotNull(), F.least(pp, F.lit(STANDIN_CAPS["pest_pressure_14d"])))
                   * STANDIN_WEIGHTS["pest_pressure_14d"])
            + F.when(F.col("ndvi") < formatting.CROP_STRESS_NDVI,
                     F.lit(STANDIN_WEIGHTS["crop_stress"])).otherwise(F.lit(0)))


def with_standin_score(df: DataFrame) -> DataFrame:
    """Add the stand-in probability (points / 1000) and priority_score (points / 10)."""
    points = standin_points(df).cast("long")
    return (df.withColumn("_points", points)
            .withColumn("probability", F.col("_points") / F.lit(1000.0))
            .withColumn("priority_score", F.col("_points") / F.lit(10.0))
            .drop("_points"))


# ---------------------------------------------------------------------------
# Plans and rankings
# ---------------------------------------------------------------------------

def with_reasons(df: DataFrame) -> DataFrame:
    return df.withColumn("reasons", formatting.reason_chips())


def daily_visit_plan(scored: DataFrame, n: int = DEFAULT_PLAN_SIZE, state: str | None = None,
                     district: str | None = None, crop: str | None = None) -> DataFrame:
    """Top-n in-scope retailers by priority_score (ties to the lower id) with reasons."""
    plan = ranking.top_n(in_scope(scored, state, district, crop), check_plan_size(n),
                         "priority_score", "retailer_id")
    return with_reasons(plan).select(
        F.col("rank").cast("int"), "retailer_id", "retailer_name", "district", "state",
        "primary_crop", "tier", "avg_monthly_sales_inr", "priority_score", "reasons")


def baseline_visit_plan(features: DataFrame, n: int = DEFAULT_PLAN_SIZE, state: str | None = None,
                        district: str | None = None, crop: str | None = None) -> DataFrame:
    """Top-n plan ranked by the stand-in scorer, usable before a model exists."""
    scored = with_standin_score(in_scope(features, state, district, crop))
    plan = ranking.top_n(scored, n, "priority_score", "retailer_id")
    return with_reasons(plan).select(F.col("rank").cast("int"), "retailer_id", "district",
                                     "priority_score", "reasons")


def top_visits_per_district(scored: DataFrame, n: int = DEFAULT_PLAN_SIZE) -> DataFrame:
    """Each district's top-n retailers by priority_score, ties to the lower id."""
    best = ranking.top_n_per_group(scored.select("district", "retailer_id", "priority_score"),
                                   "district", n, "priority_score", "retailer_id")
    return best.select("district", F.col("rank").cast("int"), "retailer_id", "priority_score")


def ranked_retailers(scored: DataFrame) -> DataFrame:
    """Every retailer with rank 1..N by priority_score descending, then id."""
    ranked = ranking.global_rank(scored.select("retailer_id", "retailer_name", "priority_score"),
                                 "priority_score", "retailer_id")
    return ranked.select(F.col("rank").cast("long"), "retailer_id", "retailer_name", "priority_score")


def plan_kpis(features: DataFrame, top_n: int = DEFAULT_PLAN_SIZE, state: str | None = None,
              district: str | None = None, crop: str | None = None) -> DataFrame:
    """Headline counts: retailers in scope, suggested visits, high-pest and overdue retailers."""
    scoped = in_scope(features, state, district, crop)
    return scoped.agg(
        F.count(F.lit(1)).alias("retailers_in_scope"),
        F.lit(top_n).cast("int").alias("suggested_visits"),
        F.count(F.when(F.col("pest_pressure_14d") >= formatting.HIGH_PEST_REPORTS, 1)).alias("high_pest_retailers"),
        F.count(F.when(F.col("days_since_visit") >= formatting.OVERDUE_DAYS, 1)).alias("overdue_retailers"))


def plan_cards(plan: DataFrame, retailers: DataFrame, as_of: DateLike) -> DataFrame:
    """The plan as display cards: title, place, a crop-tier-sales line, the score label and chip labels."""
    labels = retailer_card_labels(retailers, as_of)
    subtitle = F.concat_ws(" · ", F.col("crop_label"), F.col("tier_label"), F.col("sales_label"))
    score_label = F.concat(F.lit("Score "), formatting.plain_number(F.col("priority_score"), 0))
    return (plan.join(labels, "retailer_id", "left")
            .select("rank", "retailer_id", "title", "place", subtitle.alias("subtitle"),
                    score_label.alias("score_label"),
                    F.transform("reasons", lambda r: r["label"]).alias("chips"), "date_label"))


def pipeline_health(retailers: DataFrame, holdout_auc: float | None) -> DataFrame:
    """The insights panel: retailers tracked, districts covered and the saved model's holdout AUC."""
    return coverage_counts(retailers).withColumn("holdout_auc", F.lit(holdout_auc).cast("double"))


def reason_chip_table(features: DataFrame) -> DataFrame:
    return features.select("retailer_id", formatting.reason_chips().alias("reasons"))


def retailer_profile_lookup(scored: DataFrame, name: str) -> DataFrame:
    """At most one row: the lowest-id retailer whose name equals ``name`` exactly."""
    hits = scored.where(F.col("retailer_name") == name).orderBy("retailer_id").limit(1)
    return hits.select("retailer_id", "retailer_name", "district", "state", "primary_crop", "tier",
                       "avg_monthly_sales_inr", "credit_score", "priority_score")


# ---------------------------------------------------------------------------
# Risk rollups
# ---------------------------------------------------------------------------

def _risk_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("retailers"),
            exact.mean_double("priority_score").alias("avg_priority"),
            F.max("pest_pressure_14d").alias("pest_events"),
            exact.mean_double("recent_rain_7d_mm").alias("rain_7d")]


def regional_risk_heatmap(scored: DataFrame) -> DataFrame:
    """Map points: retailers grouped by (district, state, lat, lon); null keys left out."""
    keys = ["district", "state", "lat", "lon"]
    pts = scored.where(F.col("state").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (pts.groupBy(*keys).agg(*_risk_aggs())
            .orderBy(F.col("avg_priority").desc(), *keys)
            .select(*keys, "retailers", "avg_priority", "pest_events", "rain_7d"))


def district_risk_rollup(scored: DataFrame) -> DataFrame:
    """Risk per (district, state) with the mean retailer coordinates as the centre."""
    keys = ["district", "state"]
    return (scored.where(F.col("state").isNotNull())
            .groupBy(*keys)
            .agg(exact.mean_double("lat").alias("lat"),
                 exact.mean_double("lon").alias("lon"), *_risk_aggs())
            .orderBy(F.col("avg_priority").desc(), *keys)
            .select(*keys, "lat", "lon", "retailers", "avg_priority", "pest_events", "rain_7d"))


# ---------------------------------------------------------------------------
# Sell-out: trends and recommendations
# ---------------------------------------------------------------------------

def parsed_sell_out(sell_out: DataFrame) -> DataFrame:
    """Sell-out lines with ``month_start`` (null when the month text does not parse)."""
    return sell_out.withColumn("month_start", encoding.month_start("month"))


def _units_sum() -> Column:
    return F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold")


def monthly_sales_trend(sell_out: DataFrame, retailer_id: str | None = None) -> DataFrame:
    """Units per retailer and month over all products; unparseable months left out."""
    lines = parsed_sell_out(sell_out).where(F.col("month_start").isNotNull())
    if retailer_id is not None:
        lines = lines.where(F.col("retailer_id") == retailer_id)
    return (lines.groupBy("retailer_id", "month_start").agg(_units_sum())
            .select("retailer_id", "month_start", encoding.month_key("month_start").alias("month"),
                    "units_sold"))


def product_totals(sell_out: DataFrame, retailer_id: str | None = None) -> DataFrame:
    """Units per retailer and product (both as written) over the whole history."""
    lines = sell_out
    if retailer_id is not None:
        lines = lines.where(F.col("retailer_id") == retailer_id)
    return lines.groupBy("retailer_id", "product").agg(_units_sum())


def product_share_of_best(totals: DataFrame) -> DataFrame:
    """Each product's units relative to the retailer's best seller: min(1, units / max(best, 1))."""
    best = F.max("units_sold").over(Window.partitionBy("retailer_id"))
    share = F.least(F.lit(1.0), F.col("units_sold") / F.greatest(best, F.lit(1)).cast("double"))
    return totals.select("retailer_id", "product", "units_sold", share.alias("share"))


def recommended_products(shares: DataFrame, k: int = RECOMMENDED_PRODUCTS) -> DataFrame:
    """Each retailer's k best-selling products, ties to the smaller product name."""
    best = ranking.top_n_per_group(shares, "retailer_id", k, "units_sold", "product")
    return best.select("retailer_id", F.col("rank").cast("int"), "product", "units_sold", "share")


def retailer_360(scored: DataFrame, sell_out: DataFrame) -> DataFrame:
    """One profile per retailer: facts, score, reasons, monthly trend and recommended products."""
    trend = (monthly_sales_trend(sell_out)
             .groupBy("retailer_id")
             .agg(F.array_sort(F.collect_list(F.struct("month_start", "units_sold"))).alias("trend")))
    recs = recommended_products(product_share_of_best(product_totals(sell_out)))
    recs = (recs.groupBy("retailer_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "product", "units_sold", "share"))).alias("r"))
            .select("retailer_id",
                    F.transform("r", lambda x: F.struct(x["product"].alias("product"),
                                                        x["units_sold"].alias("units_sold"),
                                                        x["share"].alias("share"))).alias("recommended")))
    profile = with_reasons(scored).join(trend, "retailer_id", "left").join(recs, "retailer_id", "left")
    empty_trend = F.array().cast("array<struct<month_start:date,units_sold:bigint>>")
    empty_recs = F.array().cast("array<struct<product:string,units_sold:bigint,share:double>>")
    return profile.select(
        "retailer_id", "retailer_name", "district", "state", "primary_crop", "tier",
        "avg_monthly_sales_inr", "credit_score", "priority_score", "reasons",
        F.coalesce(F.col("trend"), empty_trend).alias("trend"),
        F.coalesce(F.col("recommended"), empty_recs).alias("recommended"))


# ---------------------------------------------------------------------------
# Master-data reports
# ---------------------------------------------------------------------------

def retailer_card_labels(retailers: DataFrame, as_of: DateLike) -> DataFrame:
    """Display strings of the plan card and profile; a label of a null input is null."""
    return retailers.select(
        "retailer_id",
        F.col("retailer_name").alias("title"),
        F.concat(F.col("district"), F.lit(", "), F.col("state")).alias("place"),
        formatting.title_words("primary_crop").alias("crop_label"),
        F.concat(F.lit("Tier "), F.col("tier")).alias("tier_label"),
        F.concat(formatting.rupees("avg_monthly_sales_inr"), F.lit("/mo")).alias("sales_label"),
        F.concat(F.col("credit_score").cast("string"), F.lit("/100")).alias("credit_label"),
        formatting.long_date(lit_date(as_of)).alias("date_label"))


def scope_filter_options(retailers: DataFrame) -> DataFrame:
    """Distinct (state, district) pairs with their retailer counts, in picker order."""
    return (retailers.groupBy("state", "district").agg(F.count(F.lit(1)).alias("retailers"))
            .orderBy(F.col("state").asc_nulls_last(), "district"))


def state_options(retailers: DataFrame) -> DataFrame:
    """The state picker: distinct non-null states, ascending."""
    return retailers.where(F.col("state").isNotNull()).select("state").distinct().orderBy("state")


def district_options(retailers: DataFrame, state: str | None = None) -> DataFrame:
    """The district picker: distinct districts of a state (or all), ascending."""
    return in_scope(retailers, state=state).select("district").distinct().orderBy("district")


def coverage_counts(retailers: DataFrame) -> DataFrame:
    """Retailer rows and exact distinct districts."""
    return retailers.agg(F.count(F.lit(1)).alias("retailers"),
                         F.count_distinct("district").alias("districts"))


def approx_coverage_counts(retailers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state (null its own row): exact retailers, approximate distinct districts and ids."""
    return (retailers.groupBy("state")
            .agg(F.count(F.lit(1)).alias("retailers"),
                 F.approx_count_distinct("district", rsd).alias("districts_approx"),
                 F.approx_count_distinct("retailer_id", rsd).alias("retailers_approx")))


def tier_band_audit(retailers: DataFrame) -> DataFrame:
    """Tier implied by sales next to the recorded tier, flagged where they differ."""
    sales_tier = encoding.tier_band("avg_monthly_sales_inr")
    return (retailers.where(F.col("avg_monthly_sales_inr").isNotNull())
            .select("retailer_id", "avg_monthly_sales_inr", F.col("tier").alias("recorded_tier"),
                    sales_tier.alias("sales_tier"))
            .withColumn("mismatch", ~F.col("recorded_tier").eqNullSafe(F.col("sales_tier"))))


def retailer_crop_catalog(retailers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each retailer's crop pest and catalogue products with their 1-based catalogue position."""
    products = catalog.select("crop", "pest", F.posexplode("products").alias("pos", "product"))
    return (retailers.select("retailer_id", F.col("primary_crop").alias("crop"))
            .join(products, "crop")
            .select("retailer_id", "crop", "pest", "product", (F.col("pos") + 1).cast("int").alias("product_rank")))


def clamp_weather_readings(readings: DataFrame) -> DataFrame:
    """Resolved daily readings with humidity and temperature bounded to plausible ranges."""
    return readings.select(
        "district", "date", "rainfall_mm",
        encoding.clamp("temp_c", *encoding.TEMPERATURE_RANGE).alias("temp_c"),
        encoding.clamp("humidity_pct", *encoding.HUMIDITY_RANGE).alias("humidity_pct"))


def clamp_ndvi_readings(readings: DataFrame) -> DataFrame:
    """Weekly readings bounded to the valid index range."""
    return readings.select("district", "week_start",
                           encoding.clamp("ndvi", *encoding.NDVI_RANGE).alias("ndvi"))


# ---------------------------------------------------------------------------
# Backtest
# ---------------------------------------------------------------------------

def plan_hit_rate(day_features: DataFrame, n: int = DEFAULT_PLAN_SIZE) -> DataFrame:
    """Per day: planned retailers, those that ordered within seven days, and the base rate.

    ``day_features`` holds point-in-time features and the forward order label
    for every retailer on each backtest day. The plan of a day is its top n by
    the stand-in score, ties to the lower id.
    """
    scored = with_standin_score(day_features)
    plan = ranking.top_n_per_group(scored, "date", n, "priority_score", "retailer_id")
    label = F.col("label_order_next_7d")
    hits = plan.groupBy("date").agg(F.count(F.lit(1)).alias("planned"),
                                    F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("hits"))
    base = day_features.groupBy("date").agg(F.avg(label.cast("double")).alias("base_rate"))
    return (hits.join(base, "date")
            .select(F.col("date").alias("as_of"), "planned", "hits",
                    F.coalesce(F.try_divide(F.col("hits"), F.col("planned")), F.lit(0.0)).cast("double")
                    .alias("hit_rate"),
                    "base_rate"))
