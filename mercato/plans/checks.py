"""Checks and repairs of raw tables: key violations, orphan quarantine and
repair, row counts and text width profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.integrity import (KeyCheck, check_keys, fk_violations, nullify_orphans,
                                         pk_violations)
from mercato.tables import MARKETPLACE

Raw = dict  # raw table name -> DataFrame

# Raw keyed tables (the location points are keyed only once cleaned).
KEYED_TABLES = ["brazil_states", "customers", "sellers", "products", "market_orders",
                "order_items", "order_reviews", "order_payments",
                "product_category_name_translation"]

# (child table, child column, parent table, parent column) of the raw tables.
RAW_FOREIGN_KEYS = [
    ("geolocation", "geolocation_state", "brazil_states", "abbreviation"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_pk_violations(raw: Raw) -> DataFrame:
    """Primary-key values that are NULL or repeated, for every keyed table."""
    specs = {s.name: s for s in MARKETPLACE}
    return _union([pk_violations(raw[n], n, specs[n].primary_key) for n in KEYED_TABLES])


def all_fk_violations(raw: Raw) -> DataFrame:
    """Non-NULL foreign-key values with no parent, for every raw foreign key."""
    return _union([fk_violations(raw[c], c, col, raw[p], pcol)
                   for c, col, p, pcol in RAW_FOREIGN_KEYS])


def item_key_checks(raw: Raw) -> list[KeyCheck]:
    return [KeyCheck(("order_id",), raw["market_orders"], ("order_id",)),
            KeyCheck(("product_id",), raw["products"], ("product_id",)),
            KeyCheck(("seller_id",), raw["sellers"], ("seller_id",))]


def quarantine_items(raw: Raw) -> DataFrame:
    """Every raw item with ``accepted`` and ``failed_key`` (first failing key
    among order, product and seller)."""
    return check_keys(raw["order_items"], item_key_checks(raw))


def nullify_customer_zips(raw: Raw) -> DataFrame:
    """Every raw customer; zip set to NULL where no location point has it."""
    return nullify_orphans(raw["customers"], "customer_zip_code_prefix", raw["geolocation"],
                           "geolocation_zip_code_prefix")


def quarantine_customer_places(customers: DataFrame, clean_locations: DataFrame) -> DataFrame:
    """Every customer with ``accepted``: its (zip, state) pair equals the
    (zip, state) of a clean location row, both parts, exactly."""
    chk = KeyCheck(("customer_zip_code_prefix", "customer_state"), clean_locations,
                   ("geolocation_zip_code_prefix", "geolocation_state"))
    return check_keys(customers, [chk]).drop("failed_key")


def row_counts(raw: Raw, names: list[str]) -> DataFrame:
    """Rows of each table, repeats counted."""
    return _union([raw[n].agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(n).alias("table_name"), "n_rows") for n in names])


def string_widths(raw: Raw, names: list[str]) -> DataFrame:
    """Largest UTF-8 byte length of every string column holding a value."""
    frames = []
    for n in names:
        df = raw[n]
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        widths = df.agg(*[F.max(F.octet_length(F.col(c))).cast("bigint").alias(c) for c in cols])
        frames.append(widths.unpivot([], cols, "column_name", "max_bytes")
                      .select(F.lit(n).alias("table_name"), "column_name", "max_bytes"))
    return _union(frames).where(F.col("max_bytes").isNotNull())
