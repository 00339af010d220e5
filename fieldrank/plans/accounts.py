"""Accounts that need somebody's attention: losing business, waiting after a pest report, or without a rep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.functions import geo
from fieldrank.operators.nearest import nearest_site
from fieldrank.operators.ranking import group_median
from fieldrank.operators.signals import DateLike, lit_date, pressure_reports
from fieldrank.plans.reports import parsed_sell_out
from fieldrank.plans.reps import current_assignments

#: Reports of this many days, as_of included, call for a visit.
CALL_DAYS = 15


def sales_change(sell_out: DataFrame, retailers: DataFrame, as_of: DateLike, months: int = 3) -> DataFrame:
    """Each retailer's units in the last full ``months`` months against the months before, if it sold any then."""
    this_month = F.trunc(lit_date(as_of), "month")
    recent = F.col("month_start") >= F.add_months(this_month, -months)
    lines = parsed_sell_out(sell_out).where(
        (F.col("month_start") >= F.add_months(this_month, -2 * months)) & (F.col("month_start") < this_month))
    units = lines.groupBy("retailer_id").agg(
        F.coalesce(F.sum(F.when(~recent, F.col("units_sold"))), F.lit(0)).alias("earlier_units"),
        F.coalesce(F.sum(F.when(recent, F.col("units_sold"))), F.lit(0)).alias("recent_units"))
    return (retailers.select("retailer_id", "district").join(units.where(F.col("earlier_units") > 0), "retailer_id")
            .withColumn("change", F.col("recent_units") / F.col("earlier_units")))


def slipping_accounts(changes: DataFrame) -> DataFrame:
    """Compare each retailer's change (see :func:`sales_change`) with the median of its district.

    Below 1, relative_change says that the shop did worse than its neighbours; it is null
    where the median is 0 or less.
    """
    medians = group_median(changes, "district", "change").withColumnRenamed("median", "district_change")
    relative = F.when(F.col("district_change") > 0, F.col("change") / F.col("district_change"))
    return changes.join(medians, "district").select(
        "retailer_id", "district", "earlier_units", "recent_units", "change", "district_change", relative.alias("relative_change"))


def pest_call_list(pest_reports: DataFrame, retailers: DataFrame, visits: DataFrame, assignments: DataFrame,
                   catalogue: DataFrame, as_of: DateLike) -> DataFrame:
    """Retailers that nobody visited since a recent medium or high report on their crop in their district.

    A visit settles all reports up to its day, so a retailer's latest visit tells which are
    open. Reports are counted by day first: a district and crop has at most one entry a
    day, and retailers are joined to that short list, not to reports.
    """
    first, last = F.date_sub(lit_date(as_of), CALL_DAYS - 1), lit_date(as_of)
    days = (pressure_reports(pest_reports).where(F.col("report_date").between(first, last))
            .groupBy("district", F.col("crop").alias("primary_crop"), "report_date").agg(F.count(F.lit(1)).alias("reports")))
    alerts = days.groupBy("district", "primary_crop").agg(F.collect_list(F.struct("report_date", "reports")).alias("alerts"))
    seen = visits.where(F.col("visit_date").between(first, last)).groupBy("retailer_id").agg(F.max("visit_date").alias("seen"))
    waiting = F.filter("alerts", lambda a: F.col("seen").isNull() | (a["report_date"] > F.col("seen")))
    called = (retailers.select("retailer_id", "district", "primary_crop").join(alerts, ["district", "primary_crop"])
              .join(seen, "retailer_id", "left").withColumn("waiting", waiting).where(F.size("waiting") > 0))
    crops = catalogue.select(F.col("crop").alias("primary_crop"), "pest", "products")
    return (called.join(current_assignments(assignments, as_of), "retailer_id", "left").join(crops, "primary_crop", "left")
            .select("retailer_id", "rep_id", "primary_crop",
                    F.aggregate("waiting", F.lit(0).cast("long"), lambda n, a: n + a["reports"]).alias("open_reports"),
                    F.array_min(F.transform("waiting", lambda a: a["report_date"])).alias("waiting_since"), "pest", "products"))


def covered_retailers(retailers: DataFrame, assignments: DataFrame, as_of: DateLike) -> DataFrame:
    """(retailer_id, lat, lon, rep_id, covered, located) of every retailer in the master."""
    reps = current_assignments(assignments, as_of).withColumn("covered", F.lit(True))
    return retailers.select("retailer_id", "lat", "lon").join(reps, "retailer_id", "left").select(
        "retailer_id", "lat", "lon", "rep_id", F.coalesce("covered", F.lit(False)).alias("covered"),
        geo.known(F.col("lat"), F.col("lon")).alias("located"))


def assign_open_accounts(accounts: DataFrame) -> DataFrame:
    """For each retailer without a rep, propose the one who covers the nearest retailer.

    ``accounts`` comes from :func:`covered_retailers`. Without coordinates, or with no
    covered retailer that has them, there is no proposal and the columns are null.
    """
    covered = accounts.where(F.col("covered") & F.col("located"))
    waiting = accounts.where(~F.col("covered"))
    found = nearest_site(waiting.where("located"), covered.select("lat", "lon", F.col("retailer_id").alias("site_id")))
    proposals = found.join(covered.select(F.col("retailer_id").alias("site_id"), "rep_id"), "site_id")
    return waiting.drop("rep_id").join(proposals, ["lat", "lon"], "left").select(
        "retailer_id", "rep_id", F.col("site_id").alias("nearest_retailer_id"), "distance_km")
