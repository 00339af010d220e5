"""Physical plans: no Python UDFs, no Cartesian products, account tables never windowed by district,
filters and column pruning reaching the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from fieldrank import jobs
from fieldrank.plans import features as fx
from fieldrank.sources.feeds import Feeds


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["today_features", "today_features_point_in_time", "training_features",
                                  "baseline_visit_plan", "plan_kpis", "retailer_360", "monthly_sales_trend",
                                  "recommended_products", "days_since_visit_daily", "baseline_roc_auc",
                                  "plan_hit_rate_backtest", "district_day_signals"])
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_training_table_never_windows_accounts(spark, sf001):
    f = Feeds(spark, sf001)
    text = plan_text(fx.build_training_table(f.retailers, f.weather, f.pest_reports, f.visits))
    assert "Window" not in text
    assert "BroadcastHashJoin" in text


def test_filters_and_pruning_reach_the_scans(spark, sf001):
    text = plan_text(jobs.today_features(spark, sf001))
    assert "GreaterThanOrEqual(date,2026-05-15)" in text
    assert "In(severity, [high,medium])" in text
    assert "ReadSchema: struct<report_date:date,district:string,severity:string>" in text
    assert "temp_c" not in text


def test_per_district_plan_limits_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_visits_per_district(spark, sf001))
    assert "WindowGroupLimit" in text
