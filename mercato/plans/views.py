"""The dashboard views over the stored tables.

Each function takes ``t``, a mapping from stored table name to DataFrame (see
:func:`mercato.plans.loader.stored_tables`), and returns a DataFrame. Many
sides are aggregated to one row per key before they are joined, so a join
never multiplies fact rows and the shuffles carry pre-aggregated data.
Dimensions with a proven size bound (states, zip prefixes, sellers when
counted small) are broadcast; the growing tables are left to the optimizer,
whose adaptive execution broadcasts or splits skewed keys at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import month_end, seconds_between
from mercato.functions.geo import haversine_km
from mercato.operators.joins import known_rows, small_side

Tables = dict  # stored table name -> DataFrame

REGIONS = ["Center West", "North", "Northeast", "Southeast", "South"]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                "price", "freight_value"]


def is_live(status_col: str = "order_status"):
    """Status present and not exactly 'canceled'."""
    return F.col(status_col).isNotNull() & (F.col(status_col) != F.lit("canceled"))


def zip_places(t: Tables) -> DataFrame:
    """zip prefix -> (state, region, lat, lng), at most one row per prefix.

    Bounded by the number of 5-digit prefixes, checked before broadcasting.
    """
    states = small_side(t["brazil_states"].select("abbreviation", "region"),
                        known_rows=known_rows(t["brazil_states"]))
    geo = t["geolocation"]
    places = (geo.join(states, geo["geolocation_state"] == states["abbreviation"], "left")
              .select("geolocation_zip_code_prefix", "geolocation_state", "region",
                      "geolocation_lat", "geolocation_lng"))
    # A left join on the states' key: never more rows than the zip table.
    return small_side(places, known_rows=known_rows(geo))


def places_for(t: Tables, prefix: str, cols: dict[str, str]) -> DataFrame:
    """``zip_places`` with the zip column and chosen columns renamed for one party."""
    p = zip_places(t)
    return p.select(F.col("geolocation_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
                    *[F.col(src).alias(dst) for src, dst in cols.items()])


def order_scores(t: Tables) -> DataFrame:
    """Mean review score per order (one row per reviewed order)."""
    return (t["order_reviews"].groupBy("order_id")
            .agg(F.avg("review_score").alias("score_moy")))


# ----------------------------------------------------------------- Q1 ---
def item_details(t: Tables, categories: bool = True, scores: bool = True) -> DataFrame:
    """Every stored item with category, both parties' zip and coordinates,
    the distance between them in km and the order's mean review score.

    Without ``categories`` or ``scores`` these are NULL and their joins are left out."""
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(places_for(t, "customer", {"geolocation_lat": "customer_lat",
                                                   "geolocation_lng": "customer_lng"}),
                       "customer_zip_code_prefix", "left"))
    orders = (t["market_orders"].select("order_id", "customer_id")
              .join(customers, "customer_id", "left").drop("customer_id"))
    orders = (orders.join(order_scores(t), "order_id", "left") if scores
              else orders.withColumn("score_moy", F.lit(None).cast("double")))
    sellers = small_side(
        t["sellers"].select("seller_id", "seller_zip_code_prefix")
        .join(places_for(t, "seller", {"geolocation_lat": "seller_lat",
                                        "geolocation_lng": "seller_lng"}),
              "seller_zip_code_prefix", "left"), known_rows=known_rows(t["sellers"]))
    items = t["order_items"].select(*ITEM_COLUMNS)
    out = (_with_category(items, t, categories)
           .join(sellers, "seller_id", "left")
           .join(orders, "order_id", "left"))
    return out.select(
        *ITEM_COLUMNS, "product_category_name", "seller_zip_code_prefix", "seller_lat",
        "seller_lng", "customer_zip_code_prefix", "customer_lat", "customer_lng",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias("distance"),
        "score_moy")


# ----------------------------------------------------------------- Q2 ---
def order_summary(t: Tables) -> DataFrame:
    """Orders with both items and payments: item count, payment count and
    total item price. Both sides are aggregated per order before the join."""
    items = (t["order_items"].groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("nb_items"), F.sum("price").alias("price")))
    payments = t["order_payments"].groupBy("order_id").agg(F.count(F.lit(1)).alias("nb_payments"))
    return items.join(payments, "order_id", "inner") \
        .select("order_id", "nb_items", "nb_payments", "price")


# ----------------------------------------------------------------- Q3 ---
def customer_spending(t: Tables) -> DataFrame:
    """Per person with at least one order: orders (any status), item rows and
    item spend across all of the person's customer ids."""
    per_order = (t["order_items"].groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("spend")))
    orders = (t["market_orders"].select("order_id", "customer_id")
              .join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id")
              .join(per_order, "order_id", "left"))
    return (orders.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("nb_order"),
                 F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("total_product"),
                 F.sum("spend").alias("total_sum")))


# ----------------------------------------------------------------- Q4 ---
def customer_first_order(t: Tables) -> DataFrame:
    """Per person: order count, approved order count (NULL when none) and the
    earliest approved order; orders tied at that time each give a row.

    Aggregates per person, then joins the person's orders back on the
    earliest approval time, instead of ranking all orders of a person in one
    task.
    """
    orders = (t["market_orders"].select("order_id", "customer_id", "order_approved_at")
              .join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id"))
    people = (orders.groupBy("customer_unique_id")
              .agg(F.count(F.lit(1)).alias("nb_order"),
                   F.count("order_approved_at").alias("n_approved"),
                   F.min("order_approved_at").alias("first_order_timestamp")))
    firsts = orders.select("customer_unique_id", F.col("order_id").alias("first_order_id"),
                           F.col("order_approved_at").alias("first_order_timestamp"))
    out = people.join(firsts, ["customer_unique_id", "first_order_timestamp"], "left")
    return out.select(
        "customer_unique_id", "nb_order",
        F.when(F.col("n_approved") > 0, F.col("n_approved")).alias("nb_order_approved"),
        "first_order_id", "first_order_timestamp")


# ----------------------------------------------------------------- Q5 ---
def order_lead_times(t: Tables) -> DataFrame:
    """Five signed durations per stored order, in whole seconds, with the
    state of the customer's zip."""
    first_review = (t["order_reviews"].groupBy("order_id")
                    .agg(F.min("review_creation_date").alias("first_review")))
    states = places_for(t, "customer", {"geolocation_state": "geolocation_state"})
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(states, "customer_zip_code_prefix", "left"))
    o = (t["market_orders"].join(customers, "customer_id", "left")
         .join(first_review, "order_id", "left"))
    p = "order_purchase_timestamp"
    d = "order_delivered_customer_date"
    return o.select(
        "order_id", "geolocation_state", p,
        seconds_between("order_approved_at", p).alias("approvement_time"),
        seconds_between("order_delivered_carrier_date", p).alias("carrier_deliver_time"),
        seconds_between(d, p).alias("customer_deliver_time"),
        seconds_between("first_review", d).alias("first_review_after_delivery"),
        seconds_between(d, "order_estimated_delivery_date").alias("gap_estimated_delivery"))


# ----------------------------------------------------------------- Q6 ---
def live_orders(t: Tables) -> DataFrame:
    """Stored orders whose status is present and not canceled."""
    return t["market_orders"].where(is_live())


def _with_category(items: DataFrame, t: Tables, categories: bool) -> DataFrame:
    """Items with their product's category. Spark can't drop a join that nobody reads, so reports
    that don't use the category leave it out."""
    if not categories:
        return items.withColumn("product_category_name", F.lit(None).cast("string"))
    return items.join(t["products"].select("product_id", "product_category_name"), "product_id",
                      "left")


def regional_sales(t: Tables, categories: bool = True) -> DataFrame:
    """Items of live orders with category, the customer's zip, state and
    region, and the last day of the purchase month."""
    places = places_for(t, "customer", {"geolocation_state": "abbreviation", "region": "region"})
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(places, "customer_zip_code_prefix", "left"))
    orders = (live_orders(t).select("order_id", "customer_id", "order_status",
                                    "order_purchase_timestamp")
              .join(customers, "customer_id", "left"))
    out = _with_category(t["order_items"].join(orders, "order_id", "inner"), t, categories)
    return out.select(
        "order_id", "order_item_id", "product_id", "product_category_name", "seller_id",
        "shipping_limit_date", "price", "freight_value", "customer_id", "order_status",
        "order_purchase_timestamp", "customer_zip_code_prefix", "abbreviation", "region",
        month_end("order_purchase_timestamp").alias("date_truncated"))


# ----------------------------------------------------------------- Q7 ---
def product_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Per region and product: item rows, distinct orders and revenue."""
    return (sales.where(F.col("region").isNotNull())
            .groupBy("region", "product_id")
            .agg(F.count(F.lit(1)).alias("volume"),
                 F.count_distinct("order_id").alias("commandes"),
                 F.sum("price").alias("chiffre_aff")))


def top_products_by_region(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each region; equal
    revenue is ordered by product id. ``row_number() <= k`` lets Spark apply
    the limit within each partition before the window's shuffle."""
    revenue = product_revenue_by_region(regional_sales(t, categories=False))
    w = Window.partitionBy("region").orderBy(F.desc("chiffre_aff"), F.asc("product_id"))
    return (revenue.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") <= k)
            .orderBy("region", F.desc("chiffre_aff"), "product_id")
            .select("product_id", "region", "volume", "commandes", "chiffre_aff"))


def top_products_for_region(t: Tables, region: str = "Southeast", k: int = 10) -> DataFrame:
    """The top ``k`` products of one region (exact match); the region filter
    reaches the sales rows before aggregation."""
    sales = regional_sales(t, categories=False).where(F.col("region") == F.lit(region))
    revenue = product_revenue_by_region(sales)
    return (revenue.orderBy(F.desc("chiffre_aff"), F.asc("product_id")).limit(k)
            .select("product_id", "region", "volume", "commandes", "chiffre_aff"))


# ----------------------------------------------------------------- Q8 ---
def regional_flows(t: Tables, categories: bool = True, live: bool = True) -> DataFrame:
    """Items with both parties' state and region and whether the sale stays
    within one region ('intra'; unknown regions are 'inter'). ``live`` leaves
    out the items of canceled orders and of orders without a status."""
    cplaces = places_for(t, "customer", {"geolocation_state": "customer_state",
                                          "region": "customer_region"})
    splaces = places_for(t, "seller", {"geolocation_state": "seller_state",
                                        "region": "seller_region"})
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(cplaces, "customer_zip_code_prefix", "left"))
    sellers = small_side(t["sellers"].select("seller_id", "seller_zip_code_prefix")
                         .join(splaces, "seller_zip_code_prefix", "left"),
                         known_rows=known_rows(t["sellers"]))
    orders = ((live_orders(t) if live else t["market_orders"]).select("order_id", "customer_id", "order_status",
                                    "order_purchase_timestamp")
              .join(customers, "customer_id", "left"))
    out = _with_category(t["order_items"].join(orders, "order_id", "inner")
                         .join(sellers, "seller_id", "left"), t, categories)
    same = (F.col("customer_region").isNotNull() & F.col("seller_region").isNotNull()
            & (F.col("customer_region") == F.col("seller_region")))
    return out.select(
        "order_id", "order_item_id", "product_id", "product_category_name", "seller_id",
        "price", "freight_value", "customer_id", "order_status", "customer_state",
        "customer_region", "seller_state", "seller_region",
        month_end("order_purchase_timestamp").alias("date_truncated"),
        F.when(same, F.lit("intra")).otherwise(F.lit("inter")).alias("intra_inter_region"))


# ----------------------------------------------------------------- Q9 ---
def listing_quality(t: Tables) -> DataFrame:
    """Each stored product's description length and photo count against its
    item rows sold (0 when none), best sellers first, ties by product id."""
    sold = t["order_items"].groupBy("product_id").agg(F.count(F.lit(1)).alias("nb_order"))
    return (t["products"].select("product_id", "product_description_lenght", "product_photos_qty")
            .join(sold, "product_id", "left")
            .withColumn("nb_order", F.coalesce(F.col("nb_order"), F.lit(0)).cast("bigint"))
            .orderBy(F.desc("nb_order"), F.asc("product_id")))
