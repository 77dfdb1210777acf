"""Scores of buyers for marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import epoch_micros
from mercato.operators.ranks import even_scores
from mercato.plans.reports import cents
from mercato.plans.views import Tables, live_orders
from mercato.session import written


def customer_value_scores(t: Tables) -> DataFrame:
    """Every person with a live order, scored from 1 to 5 by how recently, how often and for how much
    they bought."""
    spend = (t["order_items"].groupBy("order_id").agg(F.sum(cents("price")).alias("cents")))
    orders = (live_orders(t).select("order_id", "customer_id", "order_purchase_timestamp")
              .join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id")
              .join(spend, "order_id", "left"))
    people = written(orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("nb_order"),
        F.coalesce(F.sum("cents"), F.lit(0)).alias("spend_cents"))
        .withColumn("last_micros", epoch_micros("last_purchase")))
    scores = even_scores(people, ["last_micros", "nb_order", "spend_cents"])
    return people.select(
        "customer_unique_id", "last_purchase", "nb_order", "spend_cents",
        scores["last_micros"].alias("recency_score"), scores["nb_order"].alias("frequency_score"),
        scores["spend_cents"].alias("spend_score"))
