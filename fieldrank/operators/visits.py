"""Visit-log operators: order events, recency and forward order labels.

Point-in-time recency and labels are answered per retailer from a compact
visit history: the latest visit before the range, plus the distinct visit and
order dates inside it. Those sets are bounded by the length of the date range,
not by how many visits a retailer has, and they are built with one
map-side-combined aggregation, so a retailer holding a large share of the log
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.operators.signals import DateLike, lit_date

LABEL_HORIZON_DAYS = 7


def is_order(converted: str = "converted") -> Column:
    """A visit is an order when converted is exactly 1; null is not an order."""
    return F.coalesce(F.col(converted) == 1, F.lit(False))


def order_events(visits: DataFrame) -> DataFrame:
    """Distinct (retailer_id, order_date) of converted visits; ids kept as written."""
    return (visits.where(is_order())
            .select("retailer_id", F.col("visit_date").alias("order_date"))
            .distinct())


def visit_history(visits: DataFrame, first_day: DateLike, last_day: DateLike,
                  horizon_days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Per retailer: what recency and labels over days first_day..last_day need.

    prior_visit: latest visit_date before first_day; visit_dates: sorted
    distinct visit dates in [first_day, last_day]; order_dates: sorted distinct
    order dates in [first_day + 1, last_day + horizon_days].
    """
    first, last = lit_date(first_day), lit_date(last_day)
    vd = F.col("visit_date")
    relevant = visits.where(vd <= F.date_add(last, horizon_days))
    return (relevant.groupBy("retailer_id")
            .agg(F.max(F.when(vd < first, vd)).alias("prior_visit"),
                 F.array_sort(F.collect_set(F.when(vd.between(first, last), vd))).alias("visit_dates"),
                 F.array_sort(F.collect_set(
                     F.when(is_order() & vd.between(F.date_add(first, 1), F.date_add(last, horizon_days)), vd)
                 )).alias("order_dates")))


def days_since_visit(day: Column, history_prefix: str = "") -> Column:
    """Days from the latest visit on or before ``day``; null when there is none.

    Needs the columns of :func:`visit_history` on the row.
    """
    in_range = F.array_max(F.filter(F.col(f"{history_prefix}visit_dates"), lambda x: x <= day))
    latest = F.coalesce(in_range, F.col(f"{history_prefix}prior_visit"))
    return F.datediff(day, latest).cast("long")


def order_within(day: Column, horizon_days: int = LABEL_HORIZON_DAYS,
                 history_prefix: str = "") -> Column:
    """1 when an order falls 1..horizon_days after ``day``, else 0; same-day orders do not count."""
    hit = F.exists(F.col(f"{history_prefix}order_dates"),
                   lambda o: F.datediff(o, day).between(1, horizon_days))
    return F.coalesce(hit, F.lit(False)).cast("int")


def visit_recency(visits: DataFrame) -> DataFrame:
    """Per retailer: latest visit, latest order, and counts of distinct visits and orders.

    Rows equal in every column but received_at (nulls equal) are one visit.
    """
    key_cols = [c for c in visits.columns if c != "received_at"]
    distinct_visits = visits.select(*key_cols).distinct()
    return (distinct_visits.groupBy("retailer_id")
            .agg(F.max("visit_date").alias("last_visit_date"),
                 F.max(F.when(is_order(), F.col("visit_date"))).alias("last_order_date"),
                 F.count(F.lit(1)).alias("visits"),
                 F.count(F.when(is_order(), F.lit(1))).alias("orders")))
