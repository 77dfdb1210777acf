"""Held-out quality of the learned predictions on the sf0.01 tables."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import models as M
from mercato.plans.loader import stored_tables


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_late_delivery_ranks_and_is_calibrated(spark, mid_dir):
    t = stored_tables(spark, mid_dir)
    p = jobs.late_delivery_model(spark, mid_dir)
    ex = M.late_delivery_examples(t)
    labels = ex.where(F.col("order_purchase_timestamp") >= M._cut()).select("order_id", "label")
    rows = [(r.p_late, r.label) for r in p.join(labels, "order_id").collect()]
    assert rows and all(0.0 <= x <= 1.0 for x, _ in rows)
    assert p.count() == labels.count()
    share = ex.where(F.col("order_purchase_timestamp") < M._cut()).agg(F.avg("label")).first()[0]
    neg = sorted(x for x, y in rows if y == 0)
    pos = [x for x, y in rows if y == 1]
    auc = sum(bisect.bisect_left(neg, x) + 0.5 * (bisect.bisect_right(neg, x)
                                                  - bisect.bisect_left(neg, x)) for x in pos)
    auc /= len(pos) * len(neg)
    mse = sum((x - y) ** 2 for x, y in rows) / len(rows)
    base = sum((share - y) ** 2 for _, y in rows) / len(rows)
    assert auc >= 0.75 and mse < base


def test_review_score_beats_the_median(spark, mid_dir):
    t = stored_tables(spark, mid_dir)
    pred = jobs.review_score_model(spark, mid_dir)
    ex = M.review_examples(t)
    median = ex.where(F.col("order_purchase_timestamp") < M._cut()).approxQuantile("label", [0.5], 0)[0]
    rows = pred.join(ex.select("review_id", "order_id", "label"), ["review_id", "order_id"]).collect()
    assert rows and all(1.0 <= r.predicted_score <= 5.0 for r in rows)
    mae = sum(abs(r.predicted_score - r.label) for r in rows) / len(rows)
    base = sum(abs(median - r.label) for r in rows) / len(rows)
    assert mae <= 0.98 * base


def test_revenue_forecast_beats_last_year(spark, mid_dir):
    """Its error against that of repeating last year's months, with an allowance for chance."""
    got = {(r.date_truncated, r.region): r.forecast_revenue
           for r in jobs.regional_revenue_forecast(spark, mid_dir).collect()}
    assert len(got) == 30 and all(0 <= x < math.inf for x in got.values())
    actual = {(r.date_truncated, r.region): (r.total, r.squares) for r in jobs.regional_sales(
        spark, mid_dir).groupBy("date_truncated", "region").agg(
        F.sum("price").alias("total"), F.sum(F.col("price") ** 2).alias("squares")).collect()}
    of = lambda key: actual.get(key, (0.0, 0.0))
    error = sum(abs(x - of(key)[0]) for key, x in got.items())
    plain = sum(abs(of((m.replace(year=2018), r))[0] - of((m, r))[0]) for m, r in got)
    assert error <= 0.75 * plain + 0.5 * sum(math.sqrt(of(key)[1]) for key in got)
