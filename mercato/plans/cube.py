"""Sales totals for every level of place, category and month in one table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.reports import cents
from mercato.plans.views import Tables, regional_sales

PLACES = {"all": [], "region": ["region"], "state": ["region", "abbreviation"]}
SPLITS = ["region", "abbreviation", "product_category_name", "date_truncated"]


def sales_cube(t: Tables) -> DataFrame:
    """Items, orders, buyers and revenue at twelve levels: everywhere, by region or by state, each with
    and without a split by category and by month.

    Columns that a level doesn't split by are NULL; so is an unknown region, state or category, which
    is a group of its own. Items are added up per order first, and then once for every level.
    """
    people = t["customers"].select("customer_id", "customer_unique_id")
    orders = (regional_sales(t).join(people, "customer_id", "left")
              .groupBy(*SPLITS, "order_id", "customer_unique_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("price")).alias("cents")))
    levels = F.array(*(F.struct(
        F.lit(place).alias("place_level"), F.lit(category).alias("by_category"),
        F.lit(month).alias("by_month"),
        *((F.col(c) if c in PLACES[place] or category and c == "product_category_name"
           or month and c == "date_truncated" else F.lit(None).cast(orders.schema[c].dataType))
          .alias(c) for c in SPLITS)) for place, category, month in product(
              PLACES, (False, True), (False, True))))
    group = ["place_level", "by_category", "by_month", *SPLITS]
    return (orders.select(F.explode(levels).alias("level"), "order_id", "customer_unique_id", "n",
                          "cents")
            .select("level.*", "order_id", "customer_unique_id", "n", "cents").groupBy(*group)
            .agg(F.sum("n").alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("customer_unique_id").alias("n_buyers"),
                 F.sum("cents").alias("revenue_cents")))
