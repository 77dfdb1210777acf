"""Single operations the views are built from, each as a job over the stored
tables: projections and filters, join shapes, aggregations, sorts, scalar
functions and table sinks. They show each operation on its own and let it be
checked on its own; the views in :mod:`mercato.plans.views` compose them.

Every function takes ``(spark, raw_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import month_end as _month_end
from mercato.functions.dates import seconds_between
from mercato.functions.geo import haversine_m
from mercato.functions.text import slug_to_words, words_to_slug
from mercato.operators.cleaning import group_mode as _group_mode
from mercato.plans import views as V
from mercato.plans.loader import output_store, read_inputs, stored_tables
from mercato.tables import MARKETPLACE, SPECS


def _t(spark: SparkSession, raw_dir: str) -> dict:
    return stored_tables(spark, raw_dir)


# ------------------------------------------------- projections, filters ---
def project_rename(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Select and rename columns: sellers as (id, zip, city, state)."""
    return _t(spark, raw_dir)["sellers"].withColumnsRenamed(
        {"seller_id": "id", "seller_zip_code_prefix": "zip", "seller_city": "city",
         "seller_state": "state"})


def exclude_canceled(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose status is present and not 'canceled'."""
    return V.live_orders(_t(spark, raw_dir))


def filter_region(spark: SparkSession, raw_dir: str, region: str = "Southeast") -> DataFrame:
    """Regional sales rows of one region, matched exactly."""
    return V.regional_sales(_t(spark, raw_dir)).where(F.col("region") == F.lit(region))


def filter_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews with a comment message."""
    return _t(spark, raw_dir)["order_reviews"].where(F.col("review_comment_message").isNotNull())


def drop_incomplete(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with no NULL in any column."""
    return _t(spark, raw_dir)["products"].na.drop("any")


# ----------------------------------------------------------------- joins ---
def left_join_chain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders enriched through customer, zip and state, unmatched kept."""
    t = _t(spark, raw_dir)
    places = V.places_for(t, "customer", {"geolocation_state": "state", "region": "region"})
    return (t["market_orders"].select("order_id", "customer_id")
            .join(t["customers"].select("customer_id", "customer_zip_code_prefix"),
                  "customer_id", "left")
            .join(places, "customer_zip_code_prefix", "left")
            .select("order_id", "customer_id", "customer_zip_code_prefix", "state", "region"))


def inner_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items joined to their product's category; only matching rows."""
    t = _t(spark, raw_dir)
    return (t["order_items"].select("order_id", "order_item_id", "product_id")
            .join(t["products"].select("product_id", "product_category_name"), "product_id")
            .select("order_id", "order_item_id", "product_id", "product_category_name"))


def role_playing_join(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each item with the state of the seller's and of the customer's zip."""
    f = V.regional_flows(_t(spark, raw_dir), categories=False, live=False)
    return f.select("order_id", "order_item_id", "seller_state", "customer_state")


def join_on_minimum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each person's orders approved at their earliest approval time, ties kept."""
    return V.customer_first_order(_t(spark, raw_dir)).where(F.col("first_order_id").isNotNull()) \
        .select("customer_unique_id", "first_order_id", "first_order_timestamp")


def align_aggregates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item and payment aggregates per order side by side (full outer join)."""
    t = _t(spark, raw_dir)
    items = t["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    pays = t["order_payments"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"))
    return items.join(pays, "order_id", "full").select("order_id", "n_items", "n_payments")


# ---------------------------------------------------------- aggregations ---
def group_count_sum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: item rows, non-NULL sellers and price total."""
    return (_t(spark, raw_dir)["order_items"].groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("seller_id").alias("n_sellers"),
                 F.sum("price").alias("price")))


def group_count_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders per product."""
    return (_t(spark, raw_dir)["order_items"].groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("n_orders")))


def group_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score per order."""
    return V.order_scores(_t(spark, raw_dir))


def group_min_max(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest review creation per order."""
    return (_t(spark, raw_dir)["order_reviews"].groupBy("order_id")
            .agg(F.min("review_creation_date").alias("first_review"),
                 F.max("review_creation_date").alias("last_review")))


def group_filtered_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: orders and approved orders, NULL when none is approved."""
    t = _t(spark, raw_dir)
    o = t["market_orders"].join(t["customers"].select("customer_id", "customer_unique_id"),
                                "customer_id")
    return (o.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(F.when(F.col("order_approved_at").isNotNull(), 1)).alias("n_approved")))


def two_level_aggregate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items to orders, then orders to people."""
    return V.customer_spending(_t(spark, raw_dir))


def group_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Most frequent raw state per zip prefix, ties to the first seen."""
    pts = read_inputs(spark, raw_dir, [SPECS["geolocation"]])["geolocation"]
    return _group_mode(pts, ["geolocation_zip_code_prefix"], "geolocation_state", "seq")


# ------------------------------------------------------------ sort, top ---
def sort_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category labels in ascending English order, NULL last."""
    return (_t(spark, raw_dir)["product_category_name_translation"]
            .orderBy(F.asc_nulls_last("product_category_name_english"), "product_category_name"))


def top_k(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest priced items, ties by key."""
    return (_t(spark, raw_dir)["order_items"]
            .orderBy(F.desc("price"), "order_id", "order_item_id").limit(k))


def union_parent_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order ids of the stored orders and of the stored reviews, repeats kept."""
    t = _t(spark, raw_dir)
    return t["market_orders"].select("order_id").unionByName(t["order_reviews"].select("order_id"))


# -------------------------------------------------------------- scalars ---
def haversine_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Metres between the seller's and the customer's location of each item."""
    d = V.item_details(_t(spark, raw_dir), categories=False, scores=False)
    return d.select("order_id", "order_item_id",
                    haversine_m("seller_lat", "seller_lng", "customer_lat", "customer_lng")
                    .alias("metres"))


def month_end(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Last day of each order's purchase month."""
    return _t(spark, raw_dir)["market_orders"].select(
        "order_id", _month_end("order_purchase_timestamp").alias("date_truncated"))


def timestamp_difference(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seconds from purchase to delivery per order; NULL when undelivered."""
    return _t(spark, raw_dir)["market_orders"].select(
        "order_id", seconds_between("order_delivered_customer_date",
                                    "order_purchase_timestamp").alias("seconds"))


def classify_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """'intra' or 'inter' per item, unknown regions being 'inter'."""
    return V.regional_flows(_t(spark, raw_dir), categories=False, live=False).select(
        "order_id", "order_item_id", "intra_inter_region")


def slug_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """English category slugs as words, and back."""
    c = _t(spark, raw_dir)["product_category_name_translation"]
    words = slug_to_words(F.col("product_category_name_english"))
    return c.select("product_category_name", words.alias("words"),
                    words_to_slug(words).alias("slug"))


# ---------------------------------------------------------------- sinks ---
def create_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create every declared table, empty, where it does not exist yet."""
    store = output_store(spark, raw_dir)
    root = store.new_data_path("declared_tables")
    from mercato.store import TableStore
    fresh = TableStore(spark, root)
    for s in MARKETPLACE:
        if not fresh.exists(s.name):
            fresh.commit(s.name, "replace", [], s.schema)
    return spark.createDataFrame(
        [(s.name, len(fresh.read(s.name).columns), fresh.read(s.name).count()) for s in MARKETPLACE],
        "table_name string, n_columns int, n_rows bigint")


def table_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored orders appended to a new table in two batches by purchase year."""
    from mercato.store import TableStore
    orders = _t(spark, raw_dir)["market_orders"]
    store = TableStore(spark, output_store(spark, raw_dir).new_data_path("appended"))
    early = F.year("order_purchase_timestamp") < 2018
    store.write("market_orders", orders.where(early))
    store.write("market_orders", orders.where(~early), "append")
    return store.read("market_orders")


def reject_sink(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published reject table of order items; empty when the load
    rejected none (the table is then never created)."""
    from mercato.plans.loader import reject_table, store_for
    _t(spark, raw_dir)
    store, _ = store_for(spark, raw_dir)
    name = reject_table("order_items")
    if not store.exists(name):
        return spark.createDataFrame([], SPECS["order_items"].schema)
    return store.read(name)


def csv_sink(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored sellers written as headered CSV and read back typed."""
    from mercato.sources.csv import read_csv_table, write_csv
    path = output_store(spark, raw_dir).new_data_path("sellers_csv")
    write_csv(_t(spark, raw_dir)["sellers"], path)
    return read_csv_table(spark, path, SPECS["sellers"], multiline=False)
