"""Runnable jobs over one input folder.

Every function here takes ``(spark, source_dir)``, where ``source_dir`` holds
the feeds as ``<table>.parquet``, applies the production defaults (as-of day,
plan size, model settings) and returns the job's result as a DataFrame. Jobs
that publish tables write them under the warehouse folder of the session
(see :mod:`fieldrank.session`), keyed by the input folder. Jobs that need the
order model load the newest one saved for that input folder, training and saving
one first when none exists.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldrank.operators import metrics, signals
from fieldrank.operators import visits as visit_ops
from fieldrank.plans import features as fx
from fieldrank.plans import model as order_model_lib
from fieldrank.plans import accounts, cross_sell, explain, impact, monitoring, refresh, reports, reps, retraining
from fieldrank.plans.features import DEFAULT_AS_OF, LABEL
from fieldrank.session import checkpoint_root, job_dir
from fieldrank.sources import ingest
from fieldrank.sources.feeds import Feeds
from fieldrank.sources.sinks import export_csv, write_table
from fieldrank.streaming import jobs as streams
from fieldrank.streaming.upserts import nothing_written

# Backfill days: every Friday from 2026-03-06 to 2026-05-22.
BACKFILL_DAYS = [dt.date(2026, 3, 6) + dt.timedelta(weeks=i) for i in range(12)]
# Backtest days: every Friday from 2026-03-06 to 2026-05-15.
BACKTEST_DAYS = BACKFILL_DAYS[:11]
# Days of the walk-forward test: every fourth Friday from 2026-03-20 to 2026-05-15.
WALK_FORWARD_DAYS = BACKFILL_DAYS[2::4]
# First day merged by the incremental training-table job.
INCREMENTAL_START = dt.date(2026, 3, 24)

# Session setting that names the model folder all scoring jobs use, instead of the newest trained one.
MODEL_CONF = "spark.fieldrank.model"

_model_lock = threading.Lock()
_models: dict[str, order_model_lib.OrderModel] = {}


# ---------------------------------------------------------------------------
# Model and scored snapshot
# ---------------------------------------------------------------------------

def _versions(spark: SparkSession, source_dir: str) -> str:
    """The table that names every completely saved model version."""
    return job_dir(spark, source_dir, "order_models", "complete")


def model_path(spark: SparkSession, source_dir: str) -> str | None:
    """Folder of the model named by the session, else of the newest completely saved one, or None."""
    if chosen := spark.conf.get(MODEL_CONF, None):
        return chosen
    try:
        newest = spark.read.schema("version string").parquet(_versions(spark, source_dir)).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return None
    return newest and job_dir(spark, source_dir, "order_models", newest)


def train_new_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> str:
    """Train on the current feeds, save a new version and return its folder.

    The version is named complete only after everything in it has been written, so
    scoring never meets half a model.
    """
    version = f"{time.time_ns():020d}"
    path = job_dir(spark, source_dir, "order_models", version)
    order_model_lib.train_and_save(training_features_rows(spark, source_dir, as_of), path, f"{path}/importance")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(_versions(spark, source_dir))
    return path


def training_features_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           drop_censored: bool = False) -> DataFrame:
    f = Feeds(spark, source_dir)
    rows = fx.training_features_for(f.retailers, f.weather, f.pest_reports, f.visits, f.ndvi, as_of)
    return fx.with_complete_labels(rows, as_of) if drop_censored else rows


def order_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> order_model_lib.OrderModel:
    """The newest saved order model of this input folder; trained for ``as_of`` only if there is none."""
    with _model_lock:
        path = model_path(spark, source_dir) or train_new_model(spark, source_dir, as_of)
        if path not in _models:
            _models[path] = order_model_lib.load(spark, path)
        return _models[path]


def today_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's serving feature snapshot, one row per retailer."""
    f = Feeds(spark, source_dir)
    return fx.today_features(f.retailers, f.weather, f.ndvi, f.pest_reports, as_of)


def scored_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's features with the model's probability and priority_score."""
    return order_model_lib.score(order_model(spark, source_dir, as_of), today_features(spark, source_dir, as_of))


# ---------------------------------------------------------------------------
# Feature snapshots and signals
# ---------------------------------------------------------------------------

def today_features_point_in_time(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return fx.today_features_point_in_time(f.retailers, f.weather, f.ndvi, f.pest_reports, f.visits, as_of)


def training_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      drop_censored: bool = False) -> DataFrame:
    """Model-ready rows; ``drop_censored`` leaves out the last seven days, whose labels are incomplete."""
    return training_features_rows(spark, source_dir, as_of, drop_censored)


def district_weather_snapshot(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return signals.weather_snapshot(signals.latest_weather(f.weather, signals.SIGNAL_VALUES), as_of)


def district_pest_pressure(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return signals.pest_pressure_snapshot(Feeds(spark, source_dir).pest_reports, as_of)


def latest_ndvi(spark: SparkSession, source_dir: str) -> DataFrame:
    return signals.latest_ndvi(Feeds(spark, source_dir).ndvi)


def order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return visit_ops.order_events(Feeds(spark, source_dir).visits)


def clamp_weather_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.clamp_weather_readings(signals.latest_weather(Feeds(spark, source_dir).weather))


def clamp_ndvi_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.clamp_ndvi_readings(signals.distinct_ndvi(Feeds(spark, source_dir).ndvi))


def tier_band_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.tier_band_audit(Feeds(spark, source_dir).retailers)


def retailer_crop_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return reports.retailer_crop_catalog(f.retailers, f.crop_catalog)


def pest_activity_recent(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return signals.pest_activity(Feeds(spark, source_dir).pest_reports, as_of)


def rolling_weather_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing seven-day weather for every district-day the feed has a reading for."""
    wx = signals.rolling_weather(signals.latest_weather(Feeds(spark, source_dir).weather, signals.SIGNAL_VALUES))
    return wx.where(F.col("has_weather")).select("district", "date", "rain_7d_mm", "humidity_7d_pct", "n_days")


def _retailer_district_grid(f: Feeds, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, dt.date, dt.date]:
    start, end = fx.training_range(as_of)
    return signals.day_grid(f.retailers.select("district").distinct(), start, end), start, end


def pest_pressure_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    grid, start, end = _retailer_district_grid(f, as_of)
    daily = signals.pest_pressure_daily(f.pest_reports, start, end)
    return (grid.join(daily, ["district", "date"], "left")
            .select("district", "date",
                    F.coalesce(F.col("pest_pressure_14d"), F.lit(0)).cast("long").alias("pest_pressure_14d")))


def ndvi_asof_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    grid, start, end = _retailer_district_grid(f, as_of)
    daily = signals.ndvi_asof_daily(f.ndvi, start, end)
    return (grid.join(daily, ["district", "date"], "left")
            .select("district", "date", "week_start",
                    F.coalesce(F.col("ndvi"), F.lit(signals.NDVI_FALLBACK)).alias("ndvi")))


def days_since_visit_daily(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    start, end = fx.training_range(as_of)
    return fx.retailer_days(f.retailers, f.visits, start, end).select("retailer_id", "date", "days_since_visit")


def order_label_next_7d(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    start, end = fx.training_range(as_of)
    return fx.retailer_days(f.retailers, f.visits, start, end).select("retailer_id", "date", LABEL)


def retailer_day_spine(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return fx.retailer_day_spine(f.retailers, f.weather, as_of)


def weather_gap_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return fx.weather_gap_report(f.retailers, f.weather, as_of)


def district_day_signals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes the district-day signal table and returns it."""
    f = Feeds(spark, source_dir)
    table = fx.district_day_signals(f.retailers, f.weather, f.ndvi, f.pest_reports, as_of)
    return write_table(table, job_dir(spark, source_dir, "district_day_signals", f"as_of={as_of}"))


# ---------------------------------------------------------------------------
# Training tables
# ---------------------------------------------------------------------------

def build_training_table(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes the training table and its CSV export, and returns the table."""
    f = Feeds(spark, source_dir)
    table = fx.build_training_table(f.retailers, f.weather, f.pest_reports, f.visits, as_of)
    out = job_dir(spark, source_dir, "training", f"as_of={as_of}")
    published = write_table(table, f"{out}/table")
    export_csv(published, f"{out}/csv")
    return published


def label_balance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return fx.label_balance(fx.build_training_table(f.retailers, f.weather, f.pest_reports, f.visits, as_of))


def backfill_training_tables(spark: SparkSession, source_dir: str, days=None) -> DataFrame:
    """Writes the training tables of the listed as-of days, partitioned by as_of, and returns them."""
    f = Feeds(spark, source_dir)
    days = days or BACKFILL_DAYS
    table = fx.backfill_training_tables(f.retailers, f.weather, f.pest_reports, f.visits, days)
    return write_table(table, job_dir(spark, source_dir, "training_backfill"), partition_by=["as_of"], open_files=len(days))


def training_table_incremental_merge(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                     start_day=INCREMENTAL_START) -> DataFrame:
    """Brings the stored training table from start_day up to as_of, one day per run, and returns it."""
    return refresh.incremental_training_table(spark, source_dir, start_day, as_of,
                                              job_dir(spark, source_dir, "training_incremental", f"start={start_day}"))


# ---------------------------------------------------------------------------
# Model
# ---------------------------------------------------------------------------

def stratified_holdout_split(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The side of every training row; keys and labels are stored once, as the split counts them before it numbers them.

    Each call stores its own copy, so an earlier call's result can still be read.
    """
    keys = training_features_rows(spark, source_dir, as_of).select(*order_model_lib.KEY_COLUMNS, LABEL)
    rows = write_table(keys, job_dir(spark, source_dir, "split_keys", f"as_of={as_of}", f"{time.time_ns():020d}"))
    split = metrics.stratified_split(rows, LABEL, order_model_lib.KEY_COLUMNS, order_model_lib.HOLDOUT_FRACTION, order_model_lib.SEED)
    return split.select("retailer_id", "date", LABEL, "split")


def train_order_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trains and saves a new version of the model and returns its training summary record."""
    with _model_lock:
        path = train_new_model(spark, source_dir, as_of)
    meta = spark.read.schema(order_model_lib.META_SCHEMA).json(f"{path}/meta")
    return meta.select("train_rows", "holdout_rows", "positive_rate", "holdout_auc", "n_trees",
                       "max_depth", "features")


def _scored_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The holdout rows the newest model was evaluated on, scored by it."""
    model = order_model(spark, source_dir)
    return order_model_lib.score(model, spark.read.parquet(f"{model_path(spark, source_dir)}/holdout"))


def holdout_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored_holdout(spark, source_dir), LABEL, "probability")


def binned_holdout_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.binned_roc_auc(_scored_holdout(spark, source_dir), LABEL, "probability")


def holdout_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_report(_scored_holdout(spark, source_dir), LABEL, "probability")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importances of the saved model (also written as JSON records, largest first)."""
    order_model(spark, source_dir)
    return spark.read.schema("feature string, importance double, rank int").json(
        f"{model_path(spark, source_dir)}/importance")


def score_retailers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scored_snapshot(spark, source_dir, as_of).select("retailer_id", "probability", "priority_score")


def score_explanations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How much each feature raised or lowered each retailer's score, by the saved model."""
    model = order_model(spark, source_dir, as_of)
    trees = explain.forest(spark, model, model_path(spark, source_dir))
    return explain.score_explanations(today_features(spark, source_dir, as_of), model, trees)


def training_serving_skew(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where today's served features differ from the same features by the training rules."""
    f = Feeds(spark, source_dir)
    training = fx.today_features_point_in_time(f.retailers, f.weather, f.ndvi, f.pest_reports, f.visits, as_of, rounded=False)
    return monitoring.training_serving_skew(today_features(spark, source_dir, as_of), training)


def walk_forward_model_backtest(spark: SparkSession, source_dir: str, days=None, **params) -> DataFrame:
    """Trains a model for each past day on what was known then, and tests it on the week after."""
    def rows_of(day: dt.date) -> DataFrame:
        return write_table(training_features_rows(spark, source_dir, day), job_dir(spark, source_dir, "walk_forward", f"as_of={day}"))

    return monitoring.walk_forward_backtest(rows_of, days or WALK_FORWARD_DAYS, **params)


def retrain_order_model(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, live: str | None = None, **params) -> DataFrame:
    """Retrains the model; it takes over only if it predicts the latest complete week better than the live one.

    ``live`` is the folder of the model in use. By default one is fitted as this job would
    have done four weeks earlier. Both models are kept, and the decision is recorded:
    :func:`live_model_path` names the model in use, :func:`restore_replaced_model` undoes it.
    """
    day = signals.as_date(as_of)

    def rows_of(past: dt.date) -> DataFrame:
        return write_table(training_features_rows(spark, source_dir, past), job_dir(spark, source_dir, "retraining", f"as_of={past}"))

    folder = job_dir(spark, source_dir, "order_models", "retrained", f"{time.time_ns():020d}")
    return retraining.retrain(rows_of, day, folder, _decisions(spark, source_dir), live, **params)


def _decisions(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, source_dir, "order_models", "decisions")


def live_model_path(spark: SparkSession, source_dir: str) -> str | None:
    """Folder of the model that the last retraining left in use; set ``spark.fieldrank.model`` to it to score with it."""
    return retraining.last_decision(spark, _decisions(spark, source_dir))["live"]


def restore_replaced_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Puts the model that was last replaced back in use and returns the new record."""
    return retraining.restore(spark, _decisions(spark, source_dir))


def _standin_rows(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.with_standin_score(training_features_rows(spark, source_dir, as_of))


def baseline_roc_auc(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.roc_auc(_standin_rows(spark, source_dir, as_of), LABEL, "probability")


def baseline_classification_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics.classification_report(_standin_rows(spark, source_dir, as_of), LABEL, "probability")


# ---------------------------------------------------------------------------
# Plans and reports
# ---------------------------------------------------------------------------

def daily_visit_plan(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = reports.DEFAULT_PLAN_SIZE,
                     state: str | None = None, district: str | None = None, crop: str | None = None) -> DataFrame:
    """Loads the saved model, writes the day's plan for the scope, and returns it."""
    plan = reports.daily_visit_plan(scored_snapshot(spark, source_dir, as_of), n, state, district, crop)
    scope = "/".join(f"{k}={quote(str(v), safe='')}"
                     for k, v in (("state", state), ("district", district), ("crop", crop), ("n", n))
                     if v is not None)
    return write_table(plan, job_dir(spark, source_dir, "plans", f"as_of={as_of}", scope))


def plan_cards(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's plan as display cards (title, place, crop-tier-sales line, score label, chips)."""
    plan = reports.daily_visit_plan(scored_snapshot(spark, source_dir, as_of))
    return reports.plan_cards(plan, Feeds(spark, source_dir).retailers, as_of)


def pipeline_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retailers tracked, districts covered and the saved model's holdout AUC."""
    model = order_model(spark, source_dir)
    return reports.pipeline_health(Feeds(spark, source_dir).retailers, model.meta.get("holdout_auc"))


def baseline_visit_plan(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        n: int = reports.DEFAULT_PLAN_SIZE, state: str | None = None,
                        district: str | None = None, crop: str | None = None) -> DataFrame:
    return reports.baseline_visit_plan(today_features(spark, source_dir, as_of), n, state, district, crop)


def top_visits_per_district(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            n: int = reports.DEFAULT_PLAN_SIZE) -> DataFrame:
    return reports.top_visits_per_district(scored_snapshot(spark, source_dir, as_of), n)


def ranked_retailers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full ranking; the ranking passes over the scores several times, so they are
    checkpointed once instead of re-scoring every retailer on each pass."""
    checkpoint_root(spark)
    return reports.ranked_retailers(scored_snapshot(spark, source_dir, as_of).checkpoint())


def plan_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = reports.DEFAULT_PLAN_SIZE,
              state: str | None = None, district: str | None = None, crop: str | None = None) -> DataFrame:
    return reports.plan_kpis(today_features(spark, source_dir, as_of), n, state, district, crop)


def reason_chips(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.reason_chip_table(today_features(spark, source_dir, as_of))


def retailer_card_labels(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.retailer_card_labels(Feeds(spark, source_dir).retailers, as_of)


def scope_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.scope_filter_options(Feeds(spark, source_dir).retailers)


def coverage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.coverage_counts(Feeds(spark, source_dir).retailers)


def approx_coverage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_coverage_counts(Feeds(spark, source_dir).retailers)


def regional_risk_heatmap(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.regional_risk_heatmap(scored_snapshot(spark, source_dir, as_of))


def district_risk_rollup(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.district_risk_rollup(scored_snapshot(spark, source_dir, as_of))


def retailer_360(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.retailer_360(scored_snapshot(spark, source_dir, as_of), Feeds(spark, source_dir).sell_out)


def retailer_profile_lookup(spark: SparkSession, source_dir: str, name: str | None = None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile of a shop name; by default the one the picker shows first, the top-ranked retailer's."""
    scored = scored_snapshot(spark, source_dir, as_of)
    if name is not None:
        return reports.retailer_profile_lookup(scored, name)
    first = (scored.orderBy(F.col("priority_score").desc(), "retailer_id")
             .select("retailer_name").first())
    return reports.retailer_profile_lookup(scored, first[0] if first else "")


def monthly_sales_trend(spark: SparkSession, source_dir: str, retailer_id: str | None = None) -> DataFrame:
    return reports.monthly_sales_trend(Feeds(spark, source_dir).sell_out, retailer_id)


def product_totals(spark: SparkSession, source_dir: str, retailer_id: str | None = None) -> DataFrame:
    return reports.product_totals(Feeds(spark, source_dir).sell_out, retailer_id)


def product_share_of_best(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_share_of_best(reports.product_totals(Feeds(spark, source_dir).sell_out))


def recommended_products(spark: SparkSession, source_dir: str) -> DataFrame:
    totals = reports.product_totals(Feeds(spark, source_dir).sell_out)
    return reports.recommended_products(reports.product_share_of_best(totals))


def plan_hit_rate_backtest(spark: SparkSession, source_dir: str, days=None,
                           n: int = reports.DEFAULT_PLAN_SIZE) -> DataFrame:
    days = days or BACKTEST_DAYS
    f = Feeds(spark, source_dir)
    rows = fx.point_in_time_features(f.retailers, f.visits, f.weather, f.pest_reports, f.ndvi,
                                     min(days), max(days), days=days)
    return reports.plan_hit_rate(fx.with_encodings(rows), n)


def morning_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refresh.morning_refresh(spark, source_dir, job_dir(spark, source_dir, "refresh"),
                                   order_model(spark, source_dir, as_of), as_of)


# ---------------------------------------------------------------------------
# Field force
# ---------------------------------------------------------------------------

def rep_daily_route(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = reports.DEFAULT_PLAN_SIZE) -> DataFrame:
    """Writes each rep's route for the day and returns all routes."""
    f = Feeds(spark, source_dir)
    routes = reps.rep_daily_route(scored_snapshot(spark, source_dir, as_of), f.rep_assignments, f.reps, as_of, n)
    return write_table(routes, job_dir(spark, source_dir, "routes", f"as_of={as_of}", f"n={n}"))


def plan_outcome_log(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Writes what came of every published plan by as_of, and returns it."""
    f = Feeds(spark, source_dir)
    return write_table(reps.plan_outcome_log(f.plan_history, f.visits, as_of),
                       job_dir(spark, source_dir, "plan_outcomes", f"as_of={as_of}"))


def rep_scorecard(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    f = Feeds(spark, source_dir)
    return reps.rep_scorecard(f.visits, f.retailers, f.rep_assignments, as_of)


def plan_impact_weekly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders of planned and other visits, stale accounts and answered pest alerts, week by week."""
    f = Feeds(spark, source_dir)
    return impact.plan_impact_weekly(f.visits, f.plan_history, f.retailers, f.pest_reports, as_of)


def pest_call_list(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retailers nobody has visited since a severe pest report on their crop, with rep and products."""
    f = Feeds(spark, source_dir)
    return accounts.pest_call_list(f.pest_reports, f.retailers, f.visits, f.rep_assignments, f.crop_catalog, as_of)


def assign_open_accounts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Proposes a rep for every retailer without one; the search reads the joined accounts several times."""
    f = Feeds(spark, source_dir)
    joined = accounts.covered_retailers(f.retailers, f.rep_assignments, as_of)
    return accounts.assign_open_accounts(write_table(joined, job_dir(spark, source_dir, "coverage", f"as_of={as_of}")))


def slipping_accounts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each retailer's sell-out moved against its district; changes are stored once and then compared."""
    f = Feeds(spark, source_dir)
    changes = accounts.sales_change(f.sell_out, f.retailers, as_of)
    return accounts.slipping_accounts(write_table(changes, job_dir(spark, source_dir, "sales_change", f"as_of={as_of}")))


def cross_sell_products(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    f = Feeds(spark, source_dir)
    return cross_sell.cross_sell_products(f.retailers, f.sell_out, f.crop_catalog, k)


# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------

def _ingest_dir(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, source_dir, "ingest")


def ingest_retailer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_retailer_master(spark, source_dir, _ingest_dir(spark, source_dir))


def ingest_weather_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_weather_feed(spark, source_dir, _ingest_dir(spark, source_dir))


def ingest_ndvi_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_ndvi_feed(spark, source_dir, _ingest_dir(spark, source_dir))


def ingest_pest_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_pest_reports(spark, source_dir, _ingest_dir(spark, source_dir))


def ingest_visit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_visit_log(spark, source_dir, _ingest_dir(spark, source_dir))


def ingest_sell_out(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_sell_out(spark, source_dir, _ingest_dir(spark, source_dir))


def import_csv_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the CSV feeds of a folder as typed tables and returns the load report."""
    return ingest.import_csv_feeds(spark, source_dir, job_dir(spark, source_dir, "imported"))


# ---------------------------------------------------------------------------
# Streams (each processes everything that has arrived, then stops)
# ---------------------------------------------------------------------------

# Layout version of stream outputs and checkpoints; a stream whose state layout
# changes gets a new version, so it never resumes from an incompatible checkpoint.
STREAM_LAYOUT = "v2"


def _stream_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return job_dir(spark, source_dir, "streams", STREAM_LAYOUT, name)


def sell_out_monthly_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.sell_out_monthly_upsert(spark, streams.stream_path(source_dir, "sell_out"),
                                           _stream_dir(spark, source_dir, "sell_out_monthly"))


def visit_recency_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.visit_recency_stream(spark, streams.stream_path(source_dir, "visits"),
                                        _stream_dir(spark, source_dir, "visit_recency"))


def pest_pressure_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.pest_pressure_stream(spark, streams.stream_path(source_dir, "pest_reports"),
                                        _stream_dir(spark, source_dir, "pest_pressure"))


def order_events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.order_events_stream(spark, streams.stream_path(source_dir, "visits"),
                                       _stream_dir(spark, source_dir, "order_events"))


def weather_signal_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.weather_signal_stream(spark, streams.stream_path(source_dir, "weather"),
                                         _stream_dir(spark, source_dir, "weather_signals"))
