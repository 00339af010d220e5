"""Medians, nearest sites and account lists on small rows made up for these tests."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fieldrank.operators.nearest import nearest_site
from fieldrank.plans import accounts, impact
from fieldrank.sources.schemas import FEEDS
from tests.test_reps import DAY, at, km


def shop(name, lat=None, lon=None, district="D", crop="rice"):
    return (name, name, district, "S", lat, lon, crop, None, None, None, None)


def test_nearest_site_equals_comparing_all(spark):
    rng = random.Random(9)
    city = [(20 + rng.gauss(0, 0.02), 75 + rng.gauss(0, 0.02)) for _ in range(300)]
    world = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    odd = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -179.999), (20.0, 75.0)]
    sites = [(f"S{k:03d}", *place) for k, place in enumerate(city + world[:30] + odd + city[:5])]
    points = city[:3] + [(20 + rng.gauss(0, 0.05), 75 + rng.gauss(0, 0.05)) for _ in range(60)] + world[30:] + [(89.9, 170.0), (0.0, 179.9995)]
    got = nearest_site(spark.createDataFrame(points * 2, "lat double, lon double"), spark.createDataFrame(sites, "site_id string, lat double, lon double"))
    got = {(r.lat, r.lon): (r.site_id, r.distance_km) for r in got.collect()}
    assert len(got) == len(set(points))
    for p in points:
        distance, name = min((km(p, s[1:]), s[0]) for s in sites)
        assert got[p][0] == name and got[p][1] == pytest.approx(distance, abs=1e-6)


def test_open_accounts_without_any_located_neighbour_get_no_proposal(spark):
    shops = [shop("A", 10.0, 70.0), shop("B", None, 70.0), shop("C", float("nan"), 70.0), shop("D", 10.0, 71.0)]
    later = DAY + dt.timedelta(1)

    def proposals(assignments):
        table = accounts.covered_retailers(spark.createDataFrame(shops, FEEDS["retailers"]), spark.createDataFrame(assignments, FEEDS["rep_assignments"]), DAY)
        return {r.retailer_id: (r.rep_id, r.nearest_retailer_id) for r in accounts.assign_open_accounts(table).collect()}

    assert proposals([("B", "P1", DAY), ("D", "P2", later)]) == {"A": (None, None), "C": (None, None), "D": (None, None)}
    assert proposals([("D", "P2", DAY), ("D", "P2", DAY), ("D", "P3", later)]) == {"A": ("P2", "D"), "B": (None, None), "C": (None, None)}


def test_call_list_counts_reports_since_the_last_visit(spark):
    def report(days_ago, severity="high", crop="rice"):
        return (DAY - dt.timedelta(days_ago), "D", crop, "borer", severity, 1, at(DAY))

    def visit(name, days_ago):
        return (DAY - dt.timedelta(days_ago), name, "P9", 5, 0, 0, at(DAY))

    reports = [report(14), report(5), report(5), report(15), report(3, "low"), report(-1), report(1, crop="wheat")]
    shops = [shop("none"), shop("early"), shop("same day"), shop("today"), shop("wheat", crop="wheat"), shop("away", district="E")]
    visits = [visit("early", 6), visit("early", -2), visit("same day", 5), visit("today", 0)]
    got = accounts.pest_call_list(
        spark.createDataFrame(reports, FEEDS["pest_reports"]), spark.createDataFrame(shops, FEEDS["retailers"]), spark.createDataFrame(visits * 2, FEEDS["visits"]),
        spark.createDataFrame([("none", "P1", DAY)] * 2, FEEDS["rep_assignments"]), spark.createDataFrame([("rice", "borer", ["X"])], FEEDS["crop_catalog"]), DAY)
    assert sorted(map(tuple, got.collect())) == [
        ("early", None, "rice", 2, DAY - dt.timedelta(5), "borer", ["X"]), ("none", "P1", "rice", 3, DAY - dt.timedelta(14), "borer", ["X"]),
        ("wheat", None, "wheat", 1, DAY - dt.timedelta(1), None, None)]


def test_weekly_impact_ignores_repeats_and_unfinished_weeks(spark):
    monday = dt.date(2026, 5, 11)
    sunday = monday + dt.timedelta(6)

    def visit(day, name, converted, hour=6):
        return (day, name, "P1", 5, converted, 0, at(day, hour))

    visits = [visit(monday, "A", 1), visit(monday, "A", 1, 9), visit(monday, "A", None), visit(monday, "unknown", 1), visit(sunday + dt.timedelta(1), "B", 1)]
    plans = [(monday, "A", "P7", 1, 1.0, at(monday))]
    reports = [(sunday, "D", "rice", "borer", "medium", 1, at(sunday)), (monday, "D", "rice", "borer", "low", 1, at(monday))]
    shops = [shop("A"), shop("B"), shop("C", crop="wheat")]
    for times in (1, 2):
        got = impact.plan_impact_weekly(spark.createDataFrame(visits * times, FEEDS["visits"]), spark.createDataFrame(plans * times, FEEDS["plan_history"]),
                                        spark.createDataFrame(shops, FEEDS["retailers"]), spark.createDataFrame(reports * times, FEEDS["pest_reports"]), DAY)
        assert [tuple(r) for r in got.collect()] == [(monday, 2, 0.5, 1, 1.0, 2 / 3, 2, 0.5)]
    assert got.where(F.col("week_start") > monday).count() == 0
