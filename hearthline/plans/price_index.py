"""Price index from repeat sales: how prices move when the mix of homes stays the same.

Each home sold more than once gives pairs of consecutive sales. A quarter's
value is the one that explains the pairs' price changes best (least squares on
log prices). Spark adds up the pairs by their two quarters; only these sums,
whose number is bounded by the calendar and not by the sales, are solved in one
place.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.plans.pricing import SALE_SERVICES

INDEX_DDL = "quarter string, price_index double, pair_count long"


def sale_pairs(deals: DataFrame, listings: DataFrame) -> DataFrame:
    """(earlier, later, change) of each home's consecutive closed sales in different quarters, numbered from year 0."""
    sales = (deals.filter("status = 'Closed' AND agreed_price > 0")
             .join(listings.filter(F.col("service_type").isin(*SALE_SERVICES)).select("listing_id", "property_id"), "listing_id")
             .select("property_id", "closing_date", "transaction_id", F.log(F.col("agreed_price").cast("double")).alias("price"),
                     (F.year("closing_date") * 4 + F.quarter("closing_date") - 1).alias("earlier")))
    following = Window.partitionBy("property_id").orderBy("closing_date", "transaction_id")
    return (sales.select("earlier", F.lead("earlier").over(following).alias("later"), (F.lead("price").over(following) - F.col("price")).alias("change"))
            .filter("later != earlier"))


def linked_quarters(pairs: list, base: int) -> list[int]:
    """The quarters that pairs link to ``base``, in order."""
    beside = defaultdict(set)
    for p in pairs:
        beside[p.earlier].add(p.later)
        beside[p.later].add(p.earlier)
    found, waiting = {base}, [base]
    while waiting:
        new = beside[waiting.pop()] - found
        found |= new
        waiting.extend(new)
    return sorted(found)


def repeat_sales_index(deals: DataFrame, listings: DataFrame) -> DataFrame:
    """(quarter, price_index, pair_count): 100 in the first quarter of any pair.

    Quarters that no chain of pairs links to the first one have no comparable
    value and are left out. Without any pair the result is empty.
    """
    spark = deals.sparkSession
    pairs = sale_pairs(deals, listings).groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change")).collect()
    if not pairs:
        return spark.createDataFrame([], INDEX_DDL)
    quarters = linked_quarters(pairs, min(p.earlier for p in pairs))
    place = {quarter: i for i, quarter in enumerate(quarters)}
    weights, changes, counts = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters)), np.zeros(len(quarters), int)
    for p in pairs:
        if p.earlier in place:
            i, j = place[p.earlier], place[p.later]
            weights[[i, j], [i, j]] += p.n
            weights[[i, j], [j, i]] -= p.n
            changes[[i, j]] += -p.change, p.change
            counts[[i, j]] += p.n
    values = np.r_[0.0, np.linalg.solve(weights[1:, 1:], changes[1:])]
    return spark.createDataFrame([(f"{q // 4:04d}-Q{q % 4 + 1}", float(100 * np.exp(value)), int(count))
                                  for q, value, count in zip(quarters, values, counts, strict=True)], INDEX_DDL)
