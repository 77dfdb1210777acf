"""Learned predictions for the delivery and review dashboards, with Spark MLlib.

Features are built with joins and aggregations over the stored tables and
use only what is known at the time they would be used: the late-delivery
model sees what is known at purchase, the review-score model the order's
delivery experience. Both train on orders purchased before a cut date and
score the rest; the trained pipelines are saved with MLlib's writer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import seconds_between
from mercato.functions.geo import haversine_km
from mercato.plans import views as V

Tables = dict
CUT = "2019-01-01 00:00:00"


def _cut():
    return F.lit(CUT).cast("timestamp_ntz")


def purchase_features(t: Tables) -> DataFrame:
    """One row per stored order: what is known when it is placed."""
    cplaces = V.places_for(t, "customer", {"geolocation_state": "customer_state",
                                            "region": "customer_region",
                                            "geolocation_lat": "c_lat", "geolocation_lng": "c_lng"})
    splaces = V.places_for(t, "seller", {"geolocation_state": "seller_state",
                                          "region": "seller_region",
                                          "geolocation_lat": "s_lat", "geolocation_lng": "s_lng"})
    items = (t["order_items"].join(t["sellers"].select("seller_id", "seller_zip_code_prefix"),
                                   "seller_id", "left")
             .join(splaces, "seller_zip_code_prefix", "left"))
    per_order_items = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.min("seller_state").alias("seller_state"), F.min("seller_region").alias("seller_region"),
        F.avg("s_lat").alias("s_lat"), F.avg("s_lng").alias("s_lng"))
    customers = (t["customers"].select("customer_id", "customer_zip_code_prefix")
                 .join(cplaces, "customer_zip_code_prefix", "left"))
    o = (t["market_orders"].join(customers, "customer_id", "left")
         .join(per_order_items, "order_id", "left"))
    p = "order_purchase_timestamp"
    return o.select(
        "order_id", p, "order_status", "order_delivered_customer_date",
        "order_estimated_delivery_date", "order_approved_at", "order_delivered_carrier_date",
        (seconds_between("order_estimated_delivery_date", p) / 86400.0).alias("promised_days"),
        F.month(p).cast("double").alias("month"), F.dayofweek(p).cast("double").alias("weekday"),
        F.hour(p).cast("double").alias("hour"),
        F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce(haversine_km("s_lat", "s_lng", "c_lat", "c_lng"), F.lit(-1.0)).alias("km"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.coalesce("customer_region", F.lit("?")).alias("customer_region"),
        F.coalesce("seller_region", F.lit("?")).alias("seller_region"),
        F.when(F.col("customer_state") == F.col("seller_state"), 1.0).otherwise(0.0)
        .alias("same_state"))


NUMERIC = ["promised_days", "log_promised", "month", "weekday", "hour", "n_items", "price",
           "freight", "n_sellers", "km", "same_state"]
CATEGORICAL = ["customer_state", "seller_state", "customer_region", "seller_region"]


def _with_derived(f: DataFrame) -> DataFrame:
    return f.withColumn("log_promised", F.log1p(F.greatest(F.col("promised_days"), F.lit(0.0))))


def _pipeline(numeric: list[str], categorical: list[str], estimator, one_hot: bool) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    stages = list(idx)
    cat_cols = [f"{c}_ix" for c in categorical]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=[f"{c}_oh" for c in categorical],
                                    handleInvalid="keep"))
        cat_cols = [f"{c}_oh" for c in categorical]
    stages.append(VectorAssembler(inputCols=numeric + cat_cols, outputCol="features",
                                  handleInvalid="keep"))
    return Pipeline(stages=stages + [estimator])


# ------------------------------------------------------- late delivery ---
def late_delivery_examples(t: Tables) -> DataFrame:
    f = _with_derived(purchase_features(t)).where(F.col("order_delivered_customer_date").isNotNull())
    return f.withColumn("label", (F.col("order_delivered_customer_date")
                                  > F.col("order_estimated_delivery_date")).cast("double"))


def train_late_delivery(t: Tables) -> PipelineModel:
    """Regularized logistic regression: its probabilities stay calibrated,
    which the squared error of ``p_late`` rewards."""
    train = late_delivery_examples(t).where(F.col("order_purchase_timestamp") < _cut())
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=200, regParam=0.01,
                            elasticNetParam=0.0)
    return _pipeline(NUMERIC, CATEGORICAL, lr, one_hot=True).fit(train)


def score_late_delivery(model: PipelineModel, t: Tables) -> DataFrame:
    test = late_delivery_examples(t).where(F.col("order_purchase_timestamp") >= _cut())
    return model.transform(test).select(
        "order_id", vector_to_array("probability")[1].alias("p_late"))


# --------------------------------------------------------- review score ---
def review_examples(t: Tables) -> DataFrame:
    """One row per stored review with its order's delivery experience: days past the promised date (0
    if in time) and whether it arrived at all."""
    p, d = "order_purchase_timestamp", "order_delivered_customer_date"
    late = seconds_between(d, "order_estimated_delivery_date") / 86400.0
    orders = t["market_orders"].select(
        "order_id", p, F.coalesce(F.greatest(late, F.lit(0.0)), F.lit(0.0)).alias("late_days"),
        F.col(d).isNull().cast("double").alias("not_delivered"))
    return (t["order_reviews"].select("review_id", "order_id", "review_score")
            .join(orders, "order_id").withColumn("label", F.col("review_score").cast("double")))


def train_review_score(t: Tables) -> PipelineModel:
    """Chances of each score by multinomial logistic regression. So few features leave little to learn
    by heart, which matters where late deliveries are few."""
    train = review_examples(t).where(F.col("order_purchase_timestamp") < _cut())
    lr = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial",
                            maxIter=200, regParam=0.01)
    return _pipeline(["late_days", "not_delivered"], [], lr, one_hot=False).fit(train)


def score_review_score(model: PipelineModel, t: Tables) -> DataFrame:
    """The median of the predicted scores, which makes the least absolute error."""
    test = review_examples(t).where(F.col("order_purchase_timestamp") >= _cut())

    def step(state, chance):
        total = state["total"] + chance
        return F.struct(total.alias("total"),
                        (state["below"] + (total < 0.5).cast("int")).alias("below"))

    # The vector begins with the chance of a score of 0.
    median = F.aggregate(vector_to_array("probability"), F.struct(
        F.lit(0.0).alias("total"), F.lit(0).alias("below")), step)["below"]
    return model.transform(test).select(
        "review_id", "order_id",
        F.least(F.greatest(median, F.lit(1)), F.lit(5)).cast("double").alias("predicted_score"))
