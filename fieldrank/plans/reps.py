"""The field force: who covers which retailer, where each rep drives today, and what came of it.

Everything that repeats in the feeds (re-sent visits, plans published again, repeated
assignments) is settled by an aggregation that Spark combines before the shuffle, so a
retailer or rep with a large share of the rows reaches no task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.functions import geo
from fieldrank.operators.ranking import top_n_per_group
from fieldrank.operators.signals import DateLike, lit_date
from fieldrank.operators.visits import LABEL_HORIZON_DAYS, is_order

SCORECARD_DAYS = 30


def current_assignments(assignments: DataFrame, as_of: DateLike) -> DataFrame:
    """(retailer_id, rep_id): the rep of each retailer's latest assignment that has begun by as_of."""
    return (assignments.where(F.col("assigned_from") <= lit_date(as_of))
            .groupBy("retailer_id").agg(F.max_by("rep_id", "assigned_from").alias("rep_id")))


# ---------------------------------------------------------------------------
# Routes
# ---------------------------------------------------------------------------

def _route(stops: Column, home: Column) -> Column:
    """Order stops (by rank, all with coordinates) so that each is the nearest one left, and add leg_km."""
    def step(state: Column, _: Column) -> Column:
        def leg(stop: Column) -> Column:
            return geo.great_circle_km(state["at"]["lat"], state["at"]["lon"], stop["lat"], stop["lon"])

        def go(stop: Column) -> Column:
            rest = F.filter(state["left"], lambda s: s["retailer_id"] != stop["retailer_id"])
            return F.struct(rest.alias("left"), F.struct(stop["stop"]["lat"].alias("lat"), stop["stop"]["lon"].alias("lon")).alias("at"),
                            F.concat(state["route"], F.array(F.struct(stop["stop"].alias("stop"), stop["leg_km"].alias("leg_km")))).alias("route"))

        # from an unknown home the best-ranked stop comes first
        choices = F.transform(state["left"], lambda s: F.struct(
            F.coalesce(leg(s), s["rank"].cast("double")).alias("order"), s["retailer_id"].alias("retailer_id"), leg(s).alias("leg_km"), s.alias("stop")))
        return F.transform(F.array(F.array_min(choices)), go)[0]

    no_route = F.transform(F.slice(stops, 1, 0), lambda s: F.struct(s.alias("stop"), F.lit(None).cast("double").alias("leg_km")))
    start = F.struct(stops.alias("left"), home.alias("at"), no_route.alias("route"))
    return F.aggregate(stops, start, step, lambda state: state["route"])


def rep_daily_route(scored: DataFrame, assignments: DataFrame, reps: DataFrame, as_of: DateLike, n: int = 10) -> DataFrame:
    """Each rep's n best-scored retailers in driving order.

    ``scored`` holds every retailer with priority_score, lat and lon. A route starts at
    the rep's home and goes on to the nearest retailer left, ties to the lower id; from
    an unknown home it starts at the best-ranked retailer, without a first leg_km.
    Retailers without coordinates come last, by rank. A route has at most n stops, so it
    is worked out inside one row.
    """
    own = scored.select("retailer_id", "priority_score", "lat", "lon").join(current_assignments(assignments, as_of), "retailer_id")
    best = top_n_per_group(own, "rep_id", n, "priority_score", "retailer_id")
    stops = best.groupBy("rep_id").agg(F.array_sort(F.collect_list(F.struct("rank", "retailer_id", "priority_score", "lat", "lon"))).alias("stops"))
    homes = reps.select("rep_id", "home_lat", "home_lon")
    home = F.when(geo.known(F.col("home_lat"), F.col("home_lon")), F.struct(F.col("home_lat").alias("lat"), F.col("home_lon").alias("lon")))
    placed = stops.join(homes, "rep_id", "left").select(
        "rep_id", home.alias("home"), F.filter("stops", lambda s: geo.known(s["lat"], s["lon"])).alias("located"),
        F.filter("stops", lambda s: ~geo.known(s["lat"], s["lon"])).alias("others"))
    others = F.transform("others", lambda s: F.struct(s.alias("stop"), F.lit(None).cast("double").alias("leg_km")))
    routes = placed.select("rep_id", F.posexplode(F.concat(_route(F.col("located"), F.col("home")), others)).alias("place", "at"))
    return routes.select("rep_id", (F.col("place") + 1).alias("stop"), "at.stop.retailer_id", "at.stop.rank", "at.stop.priority_score", "at.leg_km")


# ---------------------------------------------------------------------------
# Outcomes
# ---------------------------------------------------------------------------

def latest_plans(plan_history: DataFrame) -> DataFrame:
    """One row per planned retailer and day: what was published last."""
    return (plan_history.groupBy("plan_date", "retailer_id")
            .agg(F.max_by(F.struct("rep_id", "rank", "priority_score"), "published_at").alias("plan"))
            .select("plan_date", "retailer_id", "plan.*"))


def plan_outcome_log(plan_history: DataFrame, visits: DataFrame, as_of: DateLike) -> DataFrame:
    """For every planned retailer and day: was it visited, and did an order follow?

    Plans and visits dated after as_of are ignored. ``ordered_next_7d`` follows the
    training label and stays null while its seven days have not passed without an order.
    A visit tells about its own day and, if it is an order, about the plans of the seven
    days before; these facts are added up by retailer and day and then joined once.
    """
    day = F.col("visit_date")
    told = F.when(is_order(), F.sequence(F.lit(0), F.lit(LABEL_HORIZON_DAYS))).otherwise(F.array(F.lit(0)))
    facts = visits.where(day <= lit_date(as_of)).select("retailer_id", "rep_id", day, is_order().alias("ordered"), F.explode(told).alias("after"))
    same = F.col("after") == 0
    facts = facts.groupBy("retailer_id", F.date_sub(day, F.col("after")).alias("plan_date")).agg(
        F.collect_set(F.when(same, F.col("rep_id"))).alias("visitors"), F.max(same).alias("seen"),
        F.max(same & F.col("ordered")).alias("ordered_same_day"), F.max(~same).alias("ordered_later"))
    plans = latest_plans(plan_history.where(F.col("plan_date") <= lit_date(as_of)))
    closed = F.date_add("plan_date", LABEL_HORIZON_DAYS) <= lit_date(as_of)

    def happened(fact: str | Column) -> Column:
        return F.coalesce(F.col(fact) if isinstance(fact, str) else fact, F.lit(False))

    return plans.join(facts, ["plan_date", "retailer_id"], "left").select(
        "plan_date", "retailer_id", "rep_id", "rank", "priority_score",
        happened(F.array_contains("visitors", F.col("rep_id"))).alias("visited"), happened("seen").alias("visited_by_any"),
        happened("ordered_same_day").alias("ordered_same_day"),
        F.when(happened("ordered_later"), True).when(closed, False).alias("ordered_next_7d"))


def rep_scorecard(visits: DataFrame, retailers: DataFrame, assignments: DataFrame, as_of: DateLike,
                  days: int = SCORECARD_DAYS) -> DataFrame:
    """Per rep: visits, orders and order value of the last ``days`` days, and how many assigned retailers nobody visited.

    A rep appears with a visit in the period or with an assigned retailer of the master.
    Visits that differ only in when they were received are one visit.
    """
    recent = visits.where(F.col("visit_date").between(F.date_sub(lit_date(as_of), days - 1), lit_date(as_of)))
    work = recent.drop("received_at").distinct().where(F.col("rep_id").isNotNull()).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count(F.when(is_order(), 1)).alias("orders"),
        F.sum(F.when(is_order(), F.col("order_value_inr"))).alias("order_value_inr"))
    seen = recent.select("retailer_id").distinct().withColumn("seen", F.lit(True))
    beats = (retailers.select("retailer_id").join(current_assignments(assignments, as_of), "retailer_id")
             .join(seen, "retailer_id", "left").groupBy("rep_id")
             .agg(F.count(F.lit(1)).alias("assigned_retailers"), F.count(F.when(F.col("seen").isNull(), 1)).alias("stale_retailers")))

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return work.join(beats, "rep_id", "full").select(
        "rep_id", count("visits"), count("orders"), (F.col("orders") / F.col("visits")).alias("conversion_rate"),
        count("order_value_inr"), count("assigned_retailers"), count("stale_retailers"))
