"""Evidence for asking prices: the closed sales of homes most like an offered one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.plans.reports import closed_deals, price_per_sqft

ALIKE = ["neighborhood_name", "city_id", "property_type"]
SALE_SERVICES = ["Sell", "Buy"]


def _homes_for_sale(listings: DataFrame, homes: DataFrame) -> DataFrame:
    return (listings.filter(F.col("service_type").isin(SALE_SERVICES)).select("listing_id", "property_id", "status")
            .join(homes.filter("sqft > 0").select("property_id", *ALIKE, "sqft"), "property_id"))


def comparable_sales(listings: DataFrame, homes: DataFrame, deals: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` closed sales for each active sale listing: those of other homes nearest in area.

    Homes compare within one neighborhood, city and property type. Ties go to
    the later closing date, then to the smaller transaction id.

    Sales never meet listings pairwise. Each area keeps its newest sales, and
    the areas of a neighborhood are numbered in order, so the sales nearest to
    an area lie within ``k`` numbers of it. At most ``k`` sales of one home are
    kept, so among the nearest ``2k`` there are ``k`` of other homes.
    """
    offered = _homes_for_sale(listings, homes)
    newest = [F.col("closing_date").desc_nulls_last(), F.col("transaction_id")]
    sales = (closed_deals(deals, "transaction_id", "listing_id", "agreed_price", "closing_date")
             .join(offered.drop("status"), "listing_id")
             .withColumn("n", F.row_number().over(Window.partitionBy("property_id").orderBy(*newest))).filter(F.col("n") <= k)
             .withColumn("n", F.row_number().over(Window.partitionBy(*ALIKE, "sqft").orderBy(*newest))).filter(F.col("n") <= 2 * k))
    sale = F.struct("n", "closing_date", "transaction_id", "property_id", F.round(price_per_sqft(), 2).cast("decimal(14,2)").alias("price_per_sqft"))
    by_area = sales.groupBy(*ALIKE, "sqft").agg(F.collect_list(sale).alias("sales"))

    subjects = offered.filter(F.col("status") == "Active").drop("status")
    areas = (by_area.select(*ALIKE, "sqft", F.lit(1).alias("sold"))
             .unionByName(subjects.select(*ALIKE, "sqft", F.lit(0).alias("sold")))
             .groupBy(*ALIKE, "sqft").agg(F.max("sold").alias("sold"), F.min("sold").alias("also_offered"))
             .withColumn("place", F.sum("sold").over(Window.partitionBy(*ALIKE).orderBy("sqft"))))
    sold = (by_area.join(areas.filter("sold = 1").select(*ALIKE, "sqft", "place"), [*ALIKE, "sqft"])
            .withColumnRenamed("sqft", "sold_sqft"))
    # Undated sales come after dated ones of the same difference.
    order = lambda s: F.struct(F.abs(F.col("sqft") - F.col("sold_sqft")).alias("difference"),
                               F.coalesce(-F.unix_date(s["closing_date"]), F.lit(2 ** 31 - 1)).alias("age"),
                               s["transaction_id"].alias("transaction_id"), s["property_id"].alias("property_id"),
                               s["price_per_sqft"].alias("price_per_sqft"))
    nearest = (areas.filter("also_offered = 0").select(*ALIKE, "sqft", F.explode(F.sequence(F.col("place") - k, F.col("place") + k)).alias("place"))
               .join(sold, [*ALIKE, "place"])
               .groupBy(*ALIKE, "sqft").agg(F.flatten(F.collect_list(F.transform("sales", order))).alias("found"))
               .select(*ALIKE, "sqft", F.slice(F.array_sort("found"), 1, 2 * k).alias("found")))
    others = F.filter("found", lambda s: s["property_id"] != F.col("property_id"))
    return (subjects.join(nearest, [*ALIKE, "sqft"])
            .select("listing_id", F.posexplode(F.slice(others, 1, k)).alias("position", "sale"))
            .select("listing_id", (F.col("position") + 1).alias("comp_rank"), "sale.transaction_id",
                    F.col("sale.difference").alias("sqft_difference"), "sale.price_per_sqft"))
