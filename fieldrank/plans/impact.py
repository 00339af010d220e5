"""Week by week: does the visit plan pay off?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrank.operators.signals import DateLike, lit_date, pressure_reports
from fieldrank.operators.visits import is_order

STALE_DAYS = 30


def _monday(day: str | Column) -> Column:
    return F.trunc(day, "week").alias("week_start")


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.coalesce(F.col(part), F.lit(0)) / F.col(whole))


def plan_impact_weekly(visits: DataFrame, plan_history: DataFrame, retailers: DataFrame, pest_reports: DataFrame,
                       as_of: DateLike) -> DataFrame:
    """One row per week, Monday to Sunday, that ended before as_of and has visits.

    Planned visits are those on a day and to a retailer that some plan named. A retailer
    is stale if nobody visited it in the 30 days up to the Sunday. A pest alert is a
    retailer and day with a medium or high report on its crop in its district; it is
    reached by a visit on that day or the next. Alerts are counted from the number of
    retailers by district and crop, and reached ones from the visits, so retailers are
    never paired with report days.
    """
    once = visits.drop("received_at").distinct()
    days = once.groupBy("retailer_id", "visit_date").agg(F.count(F.lit(1)).alias("visits"), F.count_if(is_order()).alias("orders"))
    planned = plan_history.select("retailer_id", F.col("plan_date").alias("visit_date")).distinct().withColumn("planned", F.lit(True))
    is_planned = F.col("planned").isNotNull()

    def total(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    weeks = (days.where(F.date_add(_monday("visit_date"), 6) < lit_date(as_of)).join(planned, ["retailer_id", "visit_date"], "left")
             .groupBy(_monday("visit_date")).agg(
                 total("visits", is_planned).alias("planned_visits"), total("orders", is_planned).alias("planned_orders"),
                 total("visits", ~is_planned).alias("other_visits"), total("orders", ~is_planned).alias("other_orders")))

    shops = retailers.select("retailer_id", "district", F.col("primary_crop").alias("crop"))
    known_days = visits.select("retailer_id", "visit_date").distinct().join(shops, "retailer_id")
    # the Sundays whose 30 days hold the visit
    sunday = F.date_add(_monday("visit_date"), 6)
    sundays = F.sequence(sunday, F.date_add("visit_date", STALE_DAYS - 1), F.expr("interval 7 days"))
    sundays = F.when(sunday <= F.date_add("visit_date", STALE_DAYS - 1), sundays)
    seen = (known_days.select("retailer_id", F.explode(sundays).alias("sunday")).distinct()
            .groupBy(_monday("sunday")).agg(F.count(F.lit(1)).alias("seen")))

    reports = pressure_reports(pest_reports).select("district", "crop", "report_date").distinct()
    beats = shops.groupBy("district", "crop").agg(F.count(F.lit(1)).alias("shops"))
    alerts = reports.join(beats, ["district", "crop"]).groupBy(_monday("report_date")).agg(F.sum("shops").alias("pest_alerts"))
    answered = known_days.select("retailer_id", "district", "crop", F.explode(
        F.array("visit_date", F.date_sub("visit_date", 1))).alias("report_date")).distinct()
    reached = (answered.join(reports, ["district", "crop", "report_date"], "left_semi")
               .groupBy(_monday("report_date")).agg(F.count(F.lit(1)).alias("reached")))

    n_shops = retailers.select(F.count(F.lit(1))).scalar()
    joined = weeks.join(seen, "week_start", "left").join(alerts, "week_start", "left").join(reached, "week_start", "left")
    stale = joined.withColumn("shops", n_shops).withColumn("stale", F.col("shops") - F.coalesce("seen", F.lit(0)))
    return stale.select(
        "week_start", "planned_visits", _share("planned_orders", "planned_visits").alias("planned_conversion"),
        "other_visits", _share("other_orders", "other_visits").alias("other_conversion"), _share("stale", "shops").alias("stale_share"),
        F.coalesce("pest_alerts", F.lit(0)).alias("pest_alerts"), _share("reached", "pest_alerts").alias("pest_reached"))
