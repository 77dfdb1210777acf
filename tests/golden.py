"""A hand-made marketplace small enough to check every result by hand.

The rows are invented for the tests. They pin the tricky cases: a person with
two customer ids, an unknown zip, a canceled order, an order whose customer
does not exist, tied first orders, an order without items, a leap-year month
and city spellings that fold together.
"""

from __future__ import annotations

from datetime import datetime as dt

from pyspark.sql import SparkSession

from mercato.tables import SPECS


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    spec = SPECS[name]
    cols = spec.column_names
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, spec.schema)


def raw_points(spark: SparkSession):
    rows = [(1, 1001, -23.0, -46.0, "São Paulo", "SP"),
            (2, 1001, -24.0, -47.0, " SAO PAULO ", "SP"),
            (3, 1001, -23.5, -46.5, "Osasco", "SP"),
            (4, 20010, -22.0, -43.0, "Rio", "RJ"),
            (5, 20010, -23.0, -43.0, "Niterói", "RJ"),
            (6, 69005, -3.0, -60.0, "Manaus", "AM"),
            (7, 69005, -4.0, -60.0, "Manaus", "AM")]
    return spark.createDataFrame(
        [(z, la, lo, c, s, q) for q, z, la, lo, c, s in rows],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string, seq bigint")


def raw_tables(spark: SparkSession) -> dict:
    states = [dict(abbreviation=a, state=n, capitol_city="x", region=r, size_km2=1,
                   population_2007=1, perc_pop_urb=0.5, municipal_districts=1, per_capita_gnp=1,
                   life_expectancy=70.0)
              for a, n, r in [("SP", "Sao Paulo", "Southeast"), ("RJ", "Rio de Janeiro", "Southeast"),
                              ("AM", "Amazonas", "North")]]
    customers = [dict(customer_id=c, customer_unique_id=u, customer_zip_code_prefix=z,
                      customer_city="city", customer_state="SP")
                 for c, u, z in [("c1", "u1", 1001), ("c2", "u1", 20010), ("c3", "u2", 99999),
                                 ("c4", "u3", 69005), ("c5", "u4", 1001)]]
    sellers = [dict(seller_id=s, seller_zip_code_prefix=z, seller_city="city", seller_state="SP")
               for s, z in [("s1", 1001), ("s2", 69005)]]
    products = [dict(product_id=p, product_category_name=f"cat_{p}", product_name_lenght=10,
                     product_description_lenght=d, product_photos_qty=k)
                for p, d, k in [("p1", 100, 1), ("p2", 200, 2), ("p3", 300, 3)]]
    orders = [
        dict(order_id="o1", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=dt(2018, 1, 31, 10), order_approved_at=dt(2018, 2, 1, 10),
             order_delivered_carrier_date=dt(2018, 2, 2, 10),
             order_delivered_customer_date=dt(2018, 2, 5, 10),
             order_estimated_delivery_date=dt(2018, 2, 10)),
        dict(order_id="o2", customer_id="c2", order_status="canceled",
             order_purchase_timestamp=dt(2018, 2, 1, 9), order_approved_at=dt(2018, 2, 1, 10),
             order_estimated_delivery_date=dt(2018, 2, 20)),
        dict(order_id="o3", customer_id="c3", order_status="shipped",
             order_purchase_timestamp=dt(2016, 2, 3, 8), order_estimated_delivery_date=dt(2016, 3, 1)),
        dict(order_id="o4", customer_id="c4", order_status="created",
             order_purchase_timestamp=dt(2018, 3, 1, 0), order_approved_at=dt(2018, 3, 1, 1),
             order_estimated_delivery_date=dt(2018, 3, 20)),
        dict(order_id="o5", customer_id="c9", order_status="delivered",
             order_purchase_timestamp=dt(2018, 3, 2, 0), order_estimated_delivery_date=dt(2018, 3, 20)),
    ]
    items = [dict(order_id=o, order_item_id=n, product_id=p, seller_id=s,
                  shipping_limit_date=dt(2018, 2, 1), price=float(v), freight_value=1.0)
             for o, n, p, s, v in [("o1", 1, "p1", "s1", 10), ("o1", 2, "p1", "s1", 10),
                                   ("o1", 3, "p2", "s2", 30), ("o2", 1, "p1", "s1", 5),
                                   ("o3", 1, "p2", "s1", 7), ("o5", 1, "p1", "s1", 99)]]
    payments = [dict(order_id=o, payment_sequential=n, payment_type="boleto",
                     payment_installments=1, payment_value=1.0)
                for o, n in [("o1", 1), ("o1", 2), ("o2", 1), ("o4", 1)]]
    reviews = [dict(review_id=r, order_id=o, review_score=s, review_creation_date=d)
               for r, o, s, d in [("r1", "o1", 5, dt(2018, 2, 5)), ("r2", "o1", 2, dt(2018, 2, 7))]]
    labels = [dict(product_category_name=f"cat_{p}", product_category_name_english=f"cat {p}")
              for p in ("p1", "p2", "p3")]
    return {
        "brazil_states": _frame(spark, "brazil_states", states),
        "geolocation": raw_points(spark),
        "customers": _frame(spark, "customers", customers),
        "sellers": _frame(spark, "sellers", sellers),
        "products": _frame(spark, "products", products),
        "market_orders": _frame(spark, "market_orders", orders),
        "order_items": _frame(spark, "order_items", items),
        "order_reviews": _frame(spark, "order_reviews", reviews),
        "order_payments": _frame(spark, "order_payments", payments),
        "product_category_name_translation": _frame(spark, "product_category_name_translation",
                                                    labels),
    }
