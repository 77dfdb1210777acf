"""Order statistics, nearest places and busiest moments against plain versions."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from mercato.operators.ranks import even_scores, nth_smallest
from mercato.operators.sweeps import busiest_moment
from mercato.plans.forecast import fit_revenue


def test_order_statistics_and_scores(spark):
    rng = Random(4)
    rows = [(rng.choice((3, 3, 7, -2)), rng.randrange(-10 ** 15, 10 ** 15)) for _ in range(999)]
    rows += [(3, 5)] * 50
    df = spark.createDataFrame(rows, "a int, b long").repartition(7)
    places = [1, 2, 500, 1048, 1049]
    assert nth_smallest(df, {"a": places, "b": places}) == {
        c: [sorted(r[i] for r in rows)[n - 1] for n in places] for i, c in enumerate("ab")}
    scores = even_scores(df, ["a", "b"])
    for i, c in enumerate("ab"):
        for value, score in {tuple(r) for r in df.select(c, scores[c]).collect()}:
            assert score == 1 + 5 * sum(r[i] < value for r in rows) // len(rows)
    assert df.limit(0).select(even_scores(df.limit(0), ["a"])["a"]).count() == 0


def test_busiest_moment(spark):
    rng, start = Random(6), datetime(2018, 1, 1)
    hours = lambda n: start + timedelta(hours=n)
    rows = [(g, hours(a), hours(a + rng.randrange(-2, 60))) for g in ("x", "y", None)
            for a in (rng.randrange(200) for _ in range(60))]
    rows += [("z", hours(1), hours(2)), ("z", hours(2), hours(3)), ("none", hours(5), hours(5)),
             ("none", None, hours(5)), ("none", hours(5), None)]
    df = spark.createDataFrame(rows, "place string, a timestamp_ntz, b timestamp_ntz").repartition(4)
    want = {}
    for group in ("x", "y", None, "z"):
        own = [r for r in rows if r[0] == group and r[1] < r[2]]
        peak, at = max(((sum(a <= t < b for _, a, b in own), t) for _, t, _ in own),
                       key=lambda x: (x[0], start - x[1]))
        want[group] = (peak, at)
    assert {r.place: (r.peak, r.at) for r in busiest_moment(df, "place", "a", "b").collect()} == want


def made_up_shop(spark, baskets):
    """Orders of one item each, by buyer and product."""
    pairs = [(f"o{i}", buyer, product) for i, (buyer, product) in enumerate(
        (b, p) for b, products in baskets.items() for p in products)]
    rows = spark.createDataFrame(pairs, "order_id string, customer_id string, product_id string")
    return {"order_items": rows.drop("customer_id"),
            "market_orders": rows.drop("product_id").withColumn("order_status", F.lit("delivered")),
            "customers": rows.select("customer_id", F.col("customer_id").alias("customer_unique_id"))
            .distinct(),
            "products": rows.select("product_id", F.lit("cat").alias("product_category_name")).distinct()}


def test_forecast_follows_trend_season_and_shares():
    start = datetime(2019, 1, 1).date()
    sums = {}
    for k in range(36):  # 100 a day and 10 more each month; December sells half as much again
        year, month = 2016 + k // 12, k % 12 + 1
        first = datetime(year, month, 1).date()
        days = (datetime(year + month // 12, month % 12 + 1, 1).date() - first).days
        total = (100 + 10 * k) * days * (1.5 if month == 12 else 1)
        sums |= {(first, "north"): total / 4, (first, "south"): total * 3 / 4}
    model = fit_revenue(sums, ["north", "south", "west"], start)
    end, revenue = model.forecast(1)
    assert str(end) == "2019-02-28" and revenue["south"] == pytest.approx(3 * revenue["north"])
    assert sum(revenue.values()) == pytest.approx(28 * 470, rel=0.1) and revenue["west"] == 0
    assert model.season[12] > 1.1 > max(v for m, v in model.season.items() if m < 12)
    assert fit_revenue({}, ["north"], start).forecast(5)[1] == {"north": 0.0}
