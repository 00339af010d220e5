"""Products that similar shops nearby sell and a retailer does not carry yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_key(name: str | Column) -> Column:
    """Product names are the same when they differ only in case and outer spaces."""
    return F.lower(F.trim(name))


def catalogue_products(catalogue: DataFrame) -> DataFrame:
    """(crop, product, key, place): each crop's products in catalogue order; of equal names the first."""
    listed = catalogue.select("crop", F.posexplode("products").alias("place", "product")).where(F.col("product").isNotNull())
    return listed.groupBy("crop", product_key("product").alias("key")).agg(
        F.min(F.struct("place", "product")).alias("first")).select("crop", "key", "first.*")


def cross_sell_products(retailers: DataFrame, sell_out: DataFrame, catalogue: DataFrame, k: int = 3) -> DataFrame:
    """Up to k products to pitch to each retailer, those that most peers carry first.

    Peers are the other retailers of the same district and crop. A retailer carries a
    product when the units of all its lines sum to more than 0. No retailer is compared
    with another: carriers are counted by district, crop and product, which gives one
    short list per district and crop, and each retailer takes from its list what it
    doesn't carry. A retailer's own sales can't count for a product it doesn't carry, so
    the count is that of its peers.
    """
    products = catalogue_products(catalogue)
    shops = retailers.select("retailer_id", "district", F.col("primary_crop").alias("crop"))
    carried = (sell_out.groupBy("retailer_id", product_key("product").alias("key")).agg(F.sum("units_sold").alias("units"))
               .where(F.col("units") > 0).select("retailer_id", "key"))
    own = shops.join(carried, "retailer_id").join(products, ["crop", "key"])
    lists = own.groupBy("district", "crop", "key").agg(
        F.count(F.lit(1)).alias("carriers"), F.first("place").alias("place"), F.first("product").alias("product"))
    lists = lists.groupBy("district", "crop").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("carriers")).alias("order"), "place", "key", "product", "carriers"))).alias("offers"))
    groups = shops.groupBy("district", "crop").agg((F.count(F.lit(1)) - 1).alias("peers"))
    carries = own.groupBy("retailer_id").agg(F.collect_set("key").alias("keys"))
    offered = shops.join(lists.join(groups, ["district", "crop"]), ["district", "crop"]).join(carries, "retailer_id", "left")
    new = F.filter("offers", lambda o: ~F.coalesce(F.array_contains("keys", o["key"]), F.lit(False)))
    return offered.select("retailer_id", "peers", F.posexplode(F.slice(new, 1, k)).alias("place", "offer")).select(
        "retailer_id", (F.col("place") + 1).alias("rank"), "offer.product", "peers", F.col("offer.carriers").alias("peers_carrying"))
