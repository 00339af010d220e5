"""Rep routes, outcomes and scorecards on small feeds made up for these tests."""

import datetime as dt
import math
import random

from fieldrank.plans import reps
from fieldrank.sources.schemas import FEEDS

DAY = dt.date(2026, 5, 22)


def at(day, hour=6):
    return dt.datetime.combine(day, dt.time(hour), tzinfo=dt.timezone.utc)


def km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def missing(*xs):
    return any(x is None or math.isnan(x) for x in xs)


def plain_routes(shops, assignments, homes, n):
    """(rep, stop, retailer, rank, score, leg) by loops over each rep's retailers."""
    rep_of = {}
    for shop, rep, since in sorted(assignments, key=lambda a: a[2]):
        if since <= DAY:
            rep_of[shop] = rep
    out = []
    for rep in set(rep_of.values()):
        plan = sorted([s for s in shops if rep_of.get(s[0]) == rep], key=lambda s: (-s[1], s[0]))[:n]
        ranks = {s[0]: k for k, s in enumerate(plan, 1)}
        left, here = [s for s in plan if not missing(*s[2:])], homes.get(rep)
        here, stop = (None if here is None or missing(*here) else here), 0
        while left:
            following = min(left, key=lambda s: (km(here, s[2:]), s[0])) if here else left[0]
            stop += 1
            out.append((rep, stop, following[0], ranks[following[0]], following[1], here and km(here, following[2:])))
            left.remove(following)
            here = following[2:]
        for s in [s for s in plan if missing(*s[2:])]:
            stop += 1
            out.append((rep, stop, s[0], ranks[s[0]], s[1], None))
    return sorted(out)


def test_routes_match_plain_loops(spark):
    rng = random.Random(3)
    shops = [(f"R{k:03d}", float(rng.randrange(30)), round(15 + rng.random(), 2), round(78 + rng.random(), 2)) for k in range(260)]
    shops += [("S1", 99.0, None, None), ("S2", 98.0, float("nan"), 78.0), ("S3", 50.0, 15.5, 78.5), ("S4", 50.0, 15.5, 78.5), ("S5", 1.0, 0.0, 0.0)]
    assignments = [(s[0], f"P{rng.randrange(12)}", DAY - dt.timedelta(rng.randrange(-5, 40))) for s in shops for _ in range(2)]
    assignments = list({(a[0], a[2]): a for a in assignments}.values())
    homes = {f"P{k}": (15.5, 78.5 + k / 20) for k in range(8)} | {"P8": (None, None), "P9": (float("nan"), 78.0)}
    got = reps.rep_daily_route(
        spark.createDataFrame(shops, "retailer_id string, priority_score double, lat double, lon double"),
        spark.createDataFrame(assignments * 2, FEEDS["rep_assignments"]),
        spark.createDataFrame([(k, *v) for k, v in homes.items()], FEEDS["reps"]), DAY, 9)
    got, want = sorted(map(tuple, got.collect())), plain_routes(shops, assignments, homes, 9)
    assert [r[:5] for r in got] == [r[:5] for r in want] and len(want) > 80
    assert all((a[5] is None) == (b[5] is None) and (a[5] is None or abs(a[5] - b[5]) < 1e-6) for a, b in zip(got, want, strict=True))


def test_outcomes_stay_open_for_a_week_and_ignore_repeats(spark):
    old, new = DAY - dt.timedelta(10), DAY - dt.timedelta(2)
    plans = [(old, "R1", "P1", 1, 9.0, at(old)), (old, "R1", "P2", 4, 7.0, at(old, 9)), (old, "R2", "P1", 2, 8.0, at(old)),
             (new, "R1", "P1", 1, 9.0, at(new)), (new, "R2", "P1", 2, 8.0, at(new)), (DAY + dt.timedelta(1), "R1", "P1", 1, 1.0, at(DAY))]
    visits = [(old, "R1", "P1", 5, 1, 10, at(old)), (old + dt.timedelta(7), "R2", None, 5, 1, 10, at(old)), (new, "R2", None, 5, None, 0, at(new)),
              (DAY, "R1", "P9", 5, 1, 3, at(DAY)), (DAY + dt.timedelta(1), "R2", "P1", 5, 1, 3, at(DAY))]
    for times in (1, 3):
        got = reps.plan_outcome_log(spark.createDataFrame(plans * times, FEEDS["plan_history"]),
                                    spark.createDataFrame(visits * times, FEEDS["visits"]), DAY)
        assert sorted(map(tuple, got.collect()), key=str) == [
            (old, "R1", "P2", 4, 7.0, False, True, True, False), (old, "R2", "P1", 2, 8.0, False, False, False, True),
            (new, "R1", "P1", 1, 9.0, False, False, False, True), (new, "R2", "P1", 2, 8.0, False, True, False, None)]


def test_scorecard_counts_visits_once_and_finds_stale_accounts(spark):
    shops = [(f"R{k}", "n", "D", None, None, None, None, None, None, 1, None) for k in range(4)]
    assignments = [("R0", "P1", DAY), ("R1", "P1", DAY), ("R2", "P2", dt.date(2026, 1, 1)), ("R2", "P1", DAY + dt.timedelta(1)), ("R9", "P5", DAY)]
    first = DAY - dt.timedelta(29)
    visits = [(first, "R0", "P3", 5, 1, None, at(DAY)), (first, "R0", "P3", 5, 1, None, at(DAY, 9)), (DAY, "R9", "P3", 5, 1, 40, at(DAY)),
              (DAY, "R9", "P3", 5, None, 40, at(DAY)), (first - dt.timedelta(1), "R1", "P4", 5, 1, 9, at(DAY)), (DAY, "R2", None, 5, 1, 9, at(DAY))]
    got = reps.rep_scorecard(spark.createDataFrame(visits, FEEDS["visits"]), spark.createDataFrame(shops, FEEDS["retailers"]),
                             spark.createDataFrame(assignments * 2, FEEDS["rep_assignments"]), DAY)
    assert sorted(map(tuple, got.collect())) == [("P1", 0, 0, None, 0, 2, 1), ("P2", 0, 0, None, 0, 1, 0), ("P3", 3, 2, 2 / 3, 40, 0, 0)]
