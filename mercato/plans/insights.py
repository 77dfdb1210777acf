"""Quick dashboard tiles: approximate counts and quantiles, heavy hitters,
a stratified sample, and groups of orders linked through shared reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.graph import connected_components
from mercato.operators.sampling import bernoulli_sample
from mercato.plans import views as V

Tables = dict


def _orders_with_state(t: Tables, live_only: bool) -> DataFrame:
    orders = V.live_orders(t) if live_only else t["market_orders"]
    states = V.places_for(t, "customer", {"geolocation_state": "geolocation_state"})
    customers = (t["customers"].select("customer_id", "customer_unique_id",
                                       "customer_zip_code_prefix")
                 .join(states, "customer_zip_code_prefix", "left"))
    return orders.join(customers, "customer_id", "left")


def approx_distinct_buyers_by_state(t: Tables, lg_k: int = 12) -> DataFrame:
    """Distinct buying people per customer state from mergeable HLL sketches.

    With ``lg_k`` 12 the relative error is about 1.6%; small sets are counted
    almost exactly because the sketch keeps individual hashes until it fills.
    """
    o = _orders_with_state(t, live_only=True)
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_unique_id"), lg_k))
    return (o.groupBy("geolocation_state")
            .agg(F.round(est).cast("double").alias("approx_people")))


def approx_lead_time_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery seconds per state."""
    lt = V.order_lead_times(t).where(F.col("customer_deliver_time").isNotNull())
    q = F.percentile_approx("customer_deliver_time", [0.5, 0.9], accuracy)
    return (lt.groupBy("geolocation_state")
            .agg(F.count(F.lit(1)).alias("n_delivered"), q.alias("__q"))
            .select("geolocation_state", "n_delivered",
                    F.col("__q")[0].cast("double").alias("p50_seconds"),
                    F.col("__q")[1].cast("double").alias("p90_seconds")))


def heavy_sellers(t: Tables, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all stored item rows.

    Counts per seller are combined map-side, so the shuffle carries one row
    per seller and task; the total is one scalar.
    """
    items = t["order_items"]
    total = items.count()
    return (items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= F.lit(share * total))
            .select("seller_id", F.col("n").cast("double").alias("approx_items")))


def stratified_order_sample(t: Tables, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each stored order kept with probability ``fraction``, by a hash of its
    id, so every customer state is sampled at the same rate and the sample is
    the same on every run."""
    o = _orders_with_state(t, live_only=False).select("order_id", "geolocation_state")
    return bernoulli_sample(o, "order_id", fraction, seed)


def review_linked_order_groups(t: Tables) -> DataFrame:
    """Orders linked, directly or through a chain, by sharing a review id."""
    cc = connected_components(t["order_reviews"], "review_id", "order_id")
    return cc.select(F.col("node").alias("order_id"), F.col("component").alias("group_id"),
                     F.col("size").alias("group_size"))
