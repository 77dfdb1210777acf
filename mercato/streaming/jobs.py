"""Streaming versions of the location cleaning, order ingestion, order
summary and daily revenue and review reports.

Each ``*_stream`` function wires a streaming DataFrame to its sink and runs
it over what is available (``availableNow``); run again with the same
checkpoint to pick up new input. ``read_*`` functions return the current
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import fold_name
from mercato.operators.cleaning import LOCATION_COLUMNS, ZIP, pick_mode
from mercato.plans import views as V
from mercato.store import TableStore
from mercato.streaming.sinks import KeyedResult, append_batch, run_available

# ------------------------------------------------------------ locations ---
SPELLING_KEYS = [ZIP, "geolocation_city", "geolocation_state"]


def clean_locations_stream(points: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Keep one clean row per zip prefix current as raw points stream in.

    Spark aggregates points per (zip, raw city, state) in its state store:
    counts, coordinate sums and the earliest ``seq``. Each micro-batch
    records the changed spellings, then recomputes the means and modes of the
    zip prefixes it touched from their spellings (folding each spelling, not
    each point) and records those rows.
    """
    spellings = (points.where(F.col(ZIP).isNotNull())
                 .groupBy(*SPELLING_KEYS)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
                      F.sum("geolocation_lat").alias("sum_lat"),
                      F.count("geolocation_lat").alias("n_lat"),
                      F.sum("geolocation_lng").alias("sum_lng"),
                      F.count("geolocation_lng").alias("n_lng")))
    spell_table = KeyedResult(store, "location_spellings", SPELLING_KEYS, checkpoint)
    clean_table = KeyedResult(store, "clean_locations", [ZIP], checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used twice; without this its stateful plan would run twice
        spell_table.apply(batch, batch_id)
        touched = batch.select(ZIP).distinct()
        sp = (spell_table.read().join(touched, ZIP, "left_semi")
              .withColumn("__city", fold_name("geolocation_city")))
        means = sp.groupBy(ZIP).agg(
            (F.sum("sum_lat") / F.sum("n_lat")).alias("geolocation_lat"),
            (F.sum("sum_lng") / F.sum("n_lng")).alias("geolocation_lng"))
        city = pick_mode(sp.groupBy(ZIP, "__city").agg(F.sum("n").alias("n"),
                                                       F.min("first_seq").alias("f")),
                         [ZIP], "__city", "n", "f", "geolocation_city")
        state = pick_mode(sp.groupBy(ZIP, "geolocation_state").agg(F.sum("n").alias("n"),
                                                                   F.min("first_seq").alias("f")),
                          [ZIP], "geolocation_state", "n", "f")
        rows = means.join(city, ZIP, "left").join(state, ZIP, "left").select(*LOCATION_COLUMNS)
        clean_table.apply(rows, batch_id)
        batch.unpersist()

    run_available(spellings.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", checkpoint))


def read_clean_locations(store: TableStore) -> DataFrame:
    return KeyedResult(store, "clean_locations", [ZIP]).read().select(*LOCATION_COLUMNS)


# ------------------------------------------------------- order ingestion ---
def ingest_orders_stream(orders: DataFrame, customers: DataFrame, store: TableStore,
                         checkpoint: str) -> None:
    """Append streamed order rows to the stored orders table, each distinct
    row once; rows whose customer id is NULL or unknown go to
    ``market_orders_echecs`` once each."""
    distinct = orders.dropDuplicates()
    # Every micro-batch looks customers up, so their ids are gathered once.
    known = customers.select("customer_id").distinct().withColumn("__known", F.lit(True)).persist()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used twice; without this its stateful plan would run twice
        flagged = batch.join(known, "customer_id", "left")
        cols = batch.columns
        append_batch(store, "market_orders",
                     flagged.where(F.col("__known").isNotNull()).select(*cols), batch_id,
                     checkpoint)
        append_batch(store, "market_orders_echecs",
                     flagged.where(F.col("__known").isNull()).select(*cols), batch_id, checkpoint)
        batch.unpersist()

    try:
        run_available(distinct.writeStream.foreachBatch(apply)
                      .option("checkpointLocation", checkpoint))
    finally:
        known.unpersist()


# ---------------------------------------------------------- order summary ---
def order_summary_stream(items: DataFrame, payments: DataFrame, store: TableStore,
                         checkpoint: str) -> None:
    """Per-order distinct item and payment rows and item totals, kept current
    from two streams; rows may arrive in any order."""
    it = items.select("order_id", F.lit("item").alias("kind"),
                      F.to_json(F.struct(*items.columns)).alias("row"), F.col("price"))
    pay = payments.select("order_id", F.lit("payment").alias("kind"),
                          F.to_json(F.struct(*payments.columns)).alias("row"),
                          F.lit(None).cast("double").alias("price"))
    rows = it.unionByName(pay).dropDuplicates(["kind", "row"])
    summary = rows.groupBy("order_id").agg(
        F.count(F.when(F.col("kind") == "item", 1)).alias("nb_items"),
        F.count(F.when(F.col("kind") == "payment", 1)).alias("nb_payments"),
        F.sum("price").alias("price"))
    result = KeyedResult(store, "order_summary", ["order_id"], checkpoint)
    run_available(summary.writeStream.outputMode("update").foreachBatch(result.apply)
                  .option("checkpointLocation", checkpoint))


def read_order_summary(store: TableStore) -> DataFrame:
    s = KeyedResult(store, "order_summary", ["order_id"]).read()
    return (s.where((F.col("nb_items") > 0) & (F.col("nb_payments") > 0))
            .select("order_id", "nb_items", "nb_payments", "price"))


# ------------------------------------------------------ daily revenue -----
def daily_regional_revenue_stream(items: DataFrame, t: dict, store: TableStore,
                                  checkpoint: str) -> None:
    """Daily item revenue per customer region from streamed items joined to
    the fixed stored orders. No watermark: a row arriving months late still
    updates its day."""
    places = V.places_for(t, "customer", {"region": "region"})
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(places, "customer_zip_code_prefix", "left"))
    orders = (V.live_orders(t).select("order_id", "customer_id",
                                      F.to_date("order_purchase_timestamp").alias("purchase_date"))
              .join(customers, "customer_id", "left").select("order_id", "purchase_date", "region")
              .persist())  # every micro-batch looks orders up
    daily = (items.dropDuplicates().join(orders, "order_id", "inner")
             .groupBy("purchase_date", "region")
             .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("revenue")))
    result = KeyedResult(store, "daily_regional_revenue", ["purchase_date", "region"], checkpoint)
    try:
        run_available(daily.writeStream.outputMode("update").foreachBatch(result.apply)
                      .option("checkpointLocation", checkpoint))
    finally:
        orders.unpersist()


def read_daily_regional_revenue(store: TableStore) -> DataFrame:
    return KeyedResult(store, "daily_regional_revenue", ["purchase_date", "region"]).read() \
        .select("purchase_date", "region", "n_items", "revenue")


# --------------------------------------------------------- daily reviews ---
def review_scores_daily_stream(reviews: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Daily distinct reviews, mean score and low scores (1 or 2)."""
    daily = (reviews.dropDuplicates()
             .groupBy(F.to_date("review_creation_date").alias("review_date"))
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("mean_score"),
                  F.count(F.when(F.col("review_score") <= 2, 1)).alias("n_low")))
    result = KeyedResult(store, "review_scores_daily", ["review_date"], checkpoint)
    run_available(daily.writeStream.outputMode("update").foreachBatch(result.apply)
                  .option("checkpointLocation", checkpoint))


def read_review_scores_daily(store: TableStore) -> DataFrame:
    return KeyedResult(store, "review_scores_daily", ["review_date"]).read() \
        .select("review_date", "n_reviews", "mean_score", "n_low")
