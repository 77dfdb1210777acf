"""Reports derived from the dashboard views, for the sales, delivery,
customer and catalogue dashboards. Each takes the stored tables ``t``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import month_end, month_start, seconds_between
from mercato.operators.joins import known_rows, small_side
from mercato.plans import views as V

Tables = dict


def _n() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------- sales ----
def monthly_regional_revenue(t: Tables) -> DataFrame:
    """Revenue, freight, items and distinct orders per customer region and month."""
    return (V.regional_sales(t, categories=False).groupBy("region", "date_truncated")
            .agg(_n().alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                 F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")))


def regional_flow_matrix(t: Tables) -> DataFrame:
    """Items, orders, revenue and freight per (customer region, seller region)."""
    out = (V.regional_flows(t, categories=False).groupBy("customer_region", "seller_region")
           .agg(_n().alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")))
    return out.withColumn("intra", F.coalesce(
        F.col("customer_region") == F.col("seller_region"), F.lit(False)))


def category_revenue_english(t: Tables) -> DataFrame:
    """Revenue and items per category with its English label, best first."""
    by_cat = (V.regional_sales(t).groupBy("product_category_name")
              .agg(_n().alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                   F.sum("price").alias("revenue")))
    cats = t["product_category_name_translation"]
    labels = small_side(cats.select("product_category_name",
                                    F.col("product_category_name_english").alias("category_english")),
                        known_rows=known_rows(cats))
    return (by_cat.join(labels, "product_category_name", "left")
            .select("product_category_name", "category_english", "n_items", "n_orders", "revenue")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("product_category_name")))


def freight_share_by_region(t: Tables) -> DataFrame:
    """Freight as a share of item price per customer region."""
    out = (V.regional_sales(t, categories=False).groupBy("region")
           .agg(_n().alias("n_items"), F.sum("price").alias("revenue"),
                F.sum("freight_value").alias("freight")))
    return out.withColumn("freight_share", F.when(F.col("revenue") != 0,
                                                  F.col("freight") / F.col("revenue")))


def intra_region_share_by_month(t: Tables) -> DataFrame:
    """Share of items and revenue that stay within one region, per month."""
    intra = F.col("intra_inter_region") == F.lit("intra")
    out = (V.regional_flows(t, categories=False).groupBy("date_truncated")
           .agg(_n().alias("n_items"), F.count(F.when(intra, 1)).alias("n_intra"),
                F.sum("price").alias("revenue"),
                F.coalesce(F.sum(F.when(intra, F.col("price"))), F.lit(0.0)).alias("revenue_intra")))
    return out.withColumn("intra_share", F.col("n_intra") / F.col("n_items"))


def seller_revenue_ranking(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` sellers with the highest revenue in each seller state."""
    by_seller = (V.regional_flows(t, categories=False).where(F.col("seller_state").isNotNull())
                 .groupBy("seller_state", "seller_id")
                 .agg(_n().alias("n_items"), F.count_distinct("order_id").alias("n_orders"),
                      F.sum("price").alias("revenue")))
    w = Window.partitionBy("seller_state").orderBy(F.desc("revenue"), F.asc("seller_id"))
    return (by_seller.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("seller_state", "seller_id", "rank", "n_items", "n_orders", "revenue"))


def distance_by_state_pair(t: Tables) -> DataFrame:
    """Mean and largest seller-to-customer distance, items and mean freight
    per (seller state, customer state)."""
    details = V.item_details(t, categories=False, scores=False).where(F.col("distance").isNotNull())
    places = V.zip_places(t)
    s = places.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                      F.col("geolocation_state").alias("seller_state"))
    c = places.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                      F.col("geolocation_state").alias("customer_state"))
    return (details.join(s, "seller_zip_code_prefix", "left")
            .join(c, "customer_zip_code_prefix", "left")
            .groupBy("seller_state", "customer_state")
            .agg(_n().alias("n_items"), F.avg("distance").alias("mean_km"),
                 F.max("distance").alias("max_km"), F.avg("freight_value").alias("mean_freight")))


# ---------------------------------------------------------- delivery ----
def delivery_performance_by_state(t: Tables) -> DataFrame:
    """Delivered orders, mean delivery days and late deliveries per state."""
    lt = V.order_lead_times(t).where(F.col("customer_deliver_time").isNotNull())
    return (lt.groupBy("geolocation_state")
            .agg(_n().alias("n_delivered"),
                 (F.avg("customer_deliver_time") / 86400).alias("mean_delivery_days"),
                 F.count(F.when(F.col("gap_estimated_delivery") > 0, 1)).alias("n_late"),
                 (F.avg("gap_estimated_delivery") / 86400).alias("mean_gap_days")))


def seller_delivery_lateness(t: Tables) -> DataFrame:
    """Per seller: distinct delivered orders and how many arrived late."""
    orders = (t["market_orders"].where(F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", (F.col("order_delivered_customer_date")
                                   > F.col("order_estimated_delivery_date")).alias("late")))
    pairs = t["order_items"].select("seller_id", "order_id").distinct()
    out = (pairs.join(orders, "order_id", "inner").groupBy("seller_id")
           .agg(_n().alias("n_orders"), F.count(F.when(F.col("late"), 1)).alias("n_late")))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_orders"))


def daily_order_status_counts(t: Tables) -> DataFrame:
    """Orders per purchase day and status, with approved and delivered counts."""
    return (t["market_orders"]
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
            .agg(_n().alias("n_orders"), F.count("order_approved_at").alias("n_approved"),
                 F.count("order_delivered_customer_date").alias("n_delivered")))


def order_completeness_by_status(t: Tables) -> DataFrame:
    """Per status: orders, and those without items, payments or reviews."""
    def present(name: str, flag: str) -> DataFrame:
        return t[name].select("order_id").distinct().withColumn(flag, F.lit(True))

    o = (t["market_orders"].select("order_id", "order_status")
         .join(present("order_items", "has_items"), "order_id", "left")
         .join(present("order_payments", "has_payments"), "order_id", "left")
         .join(present("order_reviews", "has_reviews"), "order_id", "left"))
    return (o.groupBy("order_status")
            .agg(_n().alias("n_orders"),
                 F.count(F.when(F.col("has_items").isNull(), 1)).alias("n_without_items"),
                 F.count(F.when(F.col("has_payments").isNull(), 1)).alias("n_without_payments"),
                 F.count(F.when(F.col("has_reviews").isNull(), 1)).alias("n_without_reviews")))


# ------------------------------------------------------------ reviews ---
def review_score_by_category(t: Tables) -> DataFrame:
    """Mean order review score over the items of each category."""
    return (V.item_details(t).groupBy("product_category_name")
            .agg(_n().alias("n_items"), F.count("score_moy").alias("n_scored"),
                 F.avg("score_moy").alias("mean_score")))


def review_response_time(t: Tables) -> DataFrame:
    """Reviews per score and the mean time to answer them, in hours."""
    r = t["order_reviews"]
    return (r.groupBy("review_score")
            .agg(_n().alias("n_reviews"), F.count("review_answer_timestamp").alias("n_answered"),
                 (F.avg(seconds_between("review_answer_timestamp", "review_creation_date"))
                  / 3600).alias("mean_answer_hours"),
                 F.count("review_comment_message").alias("n_with_message")))


# ----------------------------------------------------------- payments ---
def payment_type_mix_by_month(t: Tables) -> DataFrame:
    """Payments, value, distinct orders and mean installments per type and month."""
    months = t["market_orders"].select(
        "order_id", month_end("order_purchase_timestamp").alias("date_truncated"))
    return (t["order_payments"].join(months, "order_id", "inner")
            .groupBy("date_truncated", "payment_type")
            .agg(_n().alias("n_payments"), F.sum("payment_value").alias("total_value"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.avg("payment_installments").alias("mean_installments")))


def cents(c: str) -> F.Column:
    """Money to whole cents, half away from zero."""
    return F.round(F.col(c) * 100).cast("bigint")


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments differ from item price plus freight, in cents."""
    items = (t["order_items"].groupBy("order_id")
             .agg(F.sum(cents("price") + cents("freight_value")).alias("items_cents"),
                  _n().alias("n_items")))
    paid = (t["order_payments"].groupBy("order_id")
            .agg(F.sum(cents("payment_value")).alias("paid_cents"), _n().alias("n_payments")))
    both = items.join(paid, "order_id", "full")
    out = both.select("order_id",
                      F.coalesce("items_cents", F.lit(0)).cast("bigint").alias("items_cents"),
                      F.coalesce("paid_cents", F.lit(0)).cast("bigint").alias("paid_cents"),
                      F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                      F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"))
    return out.where(F.col("items_cents") != F.col("paid_cents"))


# ---------------------------------------------------------- customers ---
def customer_order_frequency(t: Tables) -> DataFrame:
    """How many people placed one, two, three or more orders."""
    return (V.customer_spending(t).groupBy("nb_order")
            .agg(_n().alias("n_people"), F.sum("total_sum").alias("total_sum")))


def person_orders(t: Tables, live_only: bool = False) -> DataFrame:
    orders = V.live_orders(t) if live_only else t["market_orders"]
    return orders.join(t["customers"].select("customer_id", "customer_unique_id",
                                             "customer_zip_code_prefix"), "customer_id")


def customer_cohort_retention(t: Tables) -> DataFrame:
    """People per cohort (month of first purchase) buying in each later month."""
    o = person_orders(t, live_only=True).select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
    cohorts = o.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    months = (F.year("month") * 12 + F.month("month")
              - F.year("cohort_month") * 12 - F.month("cohort_month"))
    return (o.join(cohorts, "customer_unique_id")
            .select("customer_unique_id", "cohort_month", months.cast("int").alias("month_offset"))
            .groupBy("cohort_month", "month_offset")
            .agg(F.count_distinct("customer_unique_id").alias("n_people")))


def customer_value_by_state(t: Tables) -> DataFrame:
    """People, orders, revenue and spend per person per customer state."""
    spend = t["order_items"].groupBy("order_id").agg(F.sum("price").alias("spend"))
    states = V.places_for(t, "customer", {"geolocation_state": "geolocation_state"})
    o = (person_orders(t).join(states, "customer_zip_code_prefix", "left")
         .join(spend, "order_id", "left"))
    out = (o.groupBy("geolocation_state")
           .agg(F.count_distinct("customer_unique_id").alias("n_people"),
                _n().alias("n_orders"),
                F.coalesce(F.sum("spend"), F.lit(0.0)).alias("revenue")))
    return out.withColumn("spend_per_person", F.col("revenue") / F.col("n_people"))


# ---------------------------------------------------------- catalogue ---
def listing_quality_by_category(t: Tables) -> DataFrame:
    """Sold and unsold products per category: counts, description, photos."""
    q = V.listing_quality(t).join(
        t["products"].select("product_id", "product_category_name"), "product_id", "left")
    return (q.groupBy("product_category_name")
            .agg(_n().alias("n_products"),
                 F.count(F.when(F.col("nb_order") == 0, 1)).alias("n_unsold"),
                 F.sum("nb_order").cast("bigint").alias("items_sold"),
                 F.avg("product_description_lenght").alias("mean_description"),
                 F.avg("product_photos_qty").alias("mean_photos")))


# ------------------------------------------------- distance and repeat ---
def delivery_days_by_distance_band(t: Tables) -> DataFrame:
    """Delivery time and lateness per band of seller-to-customer distance.

    An order counts once in each band in which it has an item."""
    km = F.col("distance")
    band = (F.when(km < 100, "0-100").when(km < 500, "100-500").when(km < 1000, "500-1000")
            .when(km.isNotNull(), "1000+"))
    placed = (V.item_details(t, categories=False, scores=False)
              .select("order_id", band.alias("distance_band")).distinct())
    done = "order_delivered_customer_date"
    orders = t["market_orders"].where(F.col(done).isNotNull()).select(
        "order_id", (seconds_between(done, "order_purchase_timestamp") / 86400).alias("days"),
        (F.col(done) > F.col("order_estimated_delivery_date")).cast("int").alias("late"))
    return (placed.join(orders, "order_id").groupBy("distance_band")
            .agg(_n().alias("n_orders"), F.avg("days").alias("mean_delivery_days"),
                 F.sum("late").alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_orders")))


def repeat_buyer_categories(t: Tables, days: int = 90) -> DataFrame:
    """Per category, the share of its buyers who buy again, anything, within ``days``."""
    people = t["customers"].select("customer_id", F.col("customer_unique_id").alias("person"))
    orders = (V.live_orders(t).select("order_id", "customer_id",
                                      F.col("order_purchase_timestamp").alias("at"))
              .join(people, "customer_id"))
    bought = t["order_items"].select("order_id", "product_id").join(orders, "order_id")
    times = bought.select("person", "at").distinct()
    # One person's purchase times are few; the next one tells whether any follows in time.
    following = F.lead("at").over(Window.partitionBy("person").orderBy("at"))
    times = times.select("person", "at", F.coalesce(
        following <= F.col("at") + F.make_dt_interval(F.lit(days)), F.lit(False)).alias("again"))
    products = t["products"].select("product_id", "product_category_name")
    return (bought.join(products, "product_id", "left").join(times, ["person", "at"])
            .groupBy("product_category_name", "person").agg(F.max("again").alias("again"))
            .groupBy("product_category_name")
            .agg(_n().alias("n_buyers"), F.sum(F.col("again").cast("int")).alias("n_repeat"))
            .withColumn("repeat_share", F.col("n_repeat") / F.col("n_buyers")))


def payment_installments_by_value(t: Tables) -> DataFrame:
    """Orders and mean installments per band of order value and payment type."""
    cents = F.round(F.col("payment_value") * 100).cast("long")
    value = t["order_payments"].groupBy("order_id").agg(F.sum(cents).alias("cents"))
    band = F.lit("1000+")
    for limit, name in ((1000, "500-1000"), (500, "200-500"), (200, "100-200"), (100, "50-100"),
                        (50, "under 50")):
        band = F.when(F.col("cents") < 100 * limit, name).otherwise(band)
    return (t["order_payments"].join(value, "order_id").groupBy(band.alias("value_band"), "payment_type")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.avg("payment_installments").alias("mean_installments")))


def seller_region_reach(t: Tables) -> DataFrame:
    """Customer states and regions that each seller reaches, and its share of sales elsewhere."""
    inter = (F.col("intra_inter_region") == "inter").cast("int")
    return (V.regional_flows(t, categories=False).groupBy("seller_id")
            .agg(_n().alias("n_items"), F.count_distinct("customer_state").alias("n_states"),
                 F.count_distinct("customer_region").alias("n_regions"),
                 F.avg(inter).alias("inter_share")))
