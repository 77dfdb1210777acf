"""Reports on orders under way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import known_rows, small_side
from mercato.operators.sweeps import busiest_moment
from mercato.plans.views import Tables, places_for


def orders_in_transit_peak(t: Tables) -> DataFrame:
    """Per seller state, the most orders that were with the carrier at one moment, and when first.

    An order counts once in each state that one of its items comes from."""
    sellers = small_side(t["sellers"].select("seller_id", "seller_zip_code_prefix").join(
        places_for(t, "seller", {"geolocation_state": "seller_state"}), "seller_zip_code_prefix",
        "left"), known_rows=known_rows(t["sellers"]))
    start, end = "order_delivered_carrier_date", "order_delivered_customer_date"
    orders = t["market_orders"].where(F.col(start) < F.col(end)).select("order_id", start, end)
    sent = (t["order_items"].select("order_id", "seller_id").join(sellers, "seller_id", "left")
            .select("order_id", "seller_state").distinct().join(orders, "order_id"))
    return busiest_moment(sent, "seller_state", start, end).select(
        "seller_state", F.col("peak").alias("peak_orders"), F.col("at").alias("peak_start"))
