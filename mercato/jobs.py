"""Ready-to-run jobs: each takes a session and the folder of raw tables.

The first job that needs the stored tables loads them (once per input) into
the shared work folder; later jobs read the published tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.cleaning import clean_locations, dedupe_keep_first, fold_city_names
from mercato.plans import categories as C
from mercato.plans import forecast, insights
from mercato.plans import cube
from mercato.plans import deliveries as D
from mercato.plans import models as M
from mercato.plans import people as B
from mercato.plans import products as P
from mercato.plans import recovery
from mercato.plans import reports as R
from mercato.plans import views as V
from mercato.plans.catalog import register_dashboard_views, snapshot, view_row_counts
from mercato.plans.checks import (all_fk_violations, all_pk_violations, nullify_customer_zips,
                                  quarantine_customer_places, quarantine_items, string_widths)
from mercato.plans.checks import row_counts as counts
from mercato.plans.loader import load_dataset as _load_dataset
from mercato.plans.loader import (output_store, read_inputs, read_table, snapshot_store,
                                  stored_tables)
from mercato.sources.csv import write_csv
from mercato.sources.json import write_json_lines


def _on_stored(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(stored_tables(spark, raw_dir))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def load_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the raw tables of ``raw_dir`` and report counts per table."""
    return _load_dataset(spark, raw_dir)


item_details = _on_stored(V.item_details)
order_summary = _on_stored(V.order_summary)
customer_spending = _on_stored(V.customer_spending)
order_lead_times = _on_stored(V.order_lead_times)
regional_sales = _on_stored(V.regional_sales)
top_products_by_region = _on_stored(V.top_products_by_region)
top_products_for_region = _on_stored(V.top_products_for_region)
regional_flows = _on_stored(V.regional_flows)
listing_quality = _on_stored(V.listing_quality)

monthly_regional_revenue = _on_stored(R.monthly_regional_revenue)
regional_flow_matrix = _on_stored(R.regional_flow_matrix)
category_revenue_english = _on_stored(R.category_revenue_english)
freight_share_by_region = _on_stored(R.freight_share_by_region)
intra_region_share_by_month = _on_stored(R.intra_region_share_by_month)
seller_revenue_ranking = _on_stored(R.seller_revenue_ranking)
distance_by_state_pair = _on_stored(R.distance_by_state_pair)
delivery_performance_by_state = _on_stored(R.delivery_performance_by_state)
seller_delivery_lateness = _on_stored(R.seller_delivery_lateness)
daily_order_status_counts = _on_stored(R.daily_order_status_counts)
order_completeness_by_status = _on_stored(R.order_completeness_by_status)
review_score_by_category = _on_stored(R.review_score_by_category)
review_response_time = _on_stored(R.review_response_time)
payment_type_mix_by_month = _on_stored(R.payment_type_mix_by_month)
payment_reconciliation = _on_stored(R.payment_reconciliation)
customer_order_frequency = _on_stored(R.customer_order_frequency)
customer_cohort_retention = _on_stored(R.customer_cohort_retention)
customer_value_by_state = _on_stored(R.customer_value_by_state)
listing_quality_by_category = _on_stored(R.listing_quality_by_category)
delivery_days_by_distance_band = _on_stored(R.delivery_days_by_distance_band)
repeat_buyer_categories = _on_stored(R.repeat_buyer_categories)
payment_installments_by_value = _on_stored(R.payment_installments_by_value)
seller_region_reach = _on_stored(R.seller_region_reach)

customer_value_scores = _on_stored(B.customer_value_scores)
products_bought_together = _on_stored(P.products_bought_together)
nearest_seller_alternatives = _on_stored(P.nearest_seller_alternatives)
price_change_since_last_sale = _on_stored(P.price_change_since_last_sale)
orders_in_transit_peak = _on_stored(D.orders_in_transit_peak)
review_words_by_category = _on_stored(P.review_words_by_category)


# ------------------------------------------------------------ snapshots ---
def customer_first_order(spark: SparkSession, raw_dir: str, refresh: bool = False) -> DataFrame:
    """First approved order per person, kept as a stored snapshot that only
    changes on ``refresh``."""
    store = snapshot_store(spark, raw_dir)
    return snapshot(store, "customer_first_order",
                    lambda: V.customer_first_order(stored_tables(spark, raw_dir)), refresh)


def register_analytics_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the dashboard views and the distance function for SQL users
    and return each view's row count."""
    t = stored_tables(spark, raw_dir)
    names = register_dashboard_views(spark, t, customer_first_order(spark, raw_dir))
    return view_row_counts(spark, names)


# ----------------------------------------------------------- categories ---
def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_table(spark, raw_dir, name)


def list_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories with an English label, sorted by it."""
    return C.list_categories(_raw(spark, raw_dir, "product_category_name_translation"))


def category_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The category records named by the label update requests."""
    return C.lookup(_raw(spark, raw_dir, "product_category_name_translation"),
                    _raw(spark, raw_dir, "category_updates"))


def update_category_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply the requested French labels; publish the new category table and
    the rejected requests."""
    store = output_store(spark, raw_dir)
    new, rejected = C.apply_label_updates(
        _raw(spark, raw_dir, "product_category_name_translation"),
        _raw(spark, raw_dir, "category_updates"))
    store.write("category_updates_rejected", rejected, "replace")
    store.write("categories_updated", new, "replace")
    return store.read("categories_updated")


def fill_missing_translations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Translate missing French labels with the glossary; publish the new
    version of the category table."""
    store = output_store(spark, raw_dir)
    new = C.fill_missing_translations(_raw(spark, raw_dir, "product_category_name_translation"),
                                      _raw(spark, raw_dir, "translation_glossary"))
    store.write("categories_translated", new, "replace")
    return store.read("categories_translated")


def json_export_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each category record as a JSON object, also written as JSON lines."""
    cats = _raw(spark, raw_dir, "product_category_name_translation")
    path = output_store(spark, raw_dir).new_data_path("categories_json")
    write_json_lines(C.with_french(cats), path)
    return C.categories_as_json(cats)


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories in use that lack an English label."""
    return C.untranslated_categories(_raw(spark, raw_dir, "products"),
                                     _raw(spark, raw_dir, "product_category_name_translation"))


# ---------------------------------------------------------- raw checks ----
def _inputs(spark: SparkSession, raw_dir: str) -> dict:
    return read_inputs(spark, raw_dir)


def pk_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL or repeated primary-key values of every raw keyed table."""
    return all_pk_violations(_inputs(spark, raw_dir))


def fk_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Foreign-key values of raw child tables with no raw parent."""
    return all_fk_violations(_inputs(spark, raw_dir))


def fk_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw items split by whether their order, product and seller exist;
    accepted rows and rejects are published as tables."""
    store = output_store(spark, raw_dir)
    checked = quarantine_items(_inputs(spark, raw_dir))
    path = store.new_data_path("order_items_checked")
    checked.write.partitionBy("accepted").parquet(path)
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
            "price", "freight_value"]
    schema = spark.read.parquet(path).select(*cols).schema
    for name, part in (("order_items", "accepted=true"), ("order_items_echecs", "accepted=false")):
        sub = f"{path}/{part}"
        store.commit(name, "replace", [sub] if store.fs.exists(sub) else [], schema)
    out = spark.read.parquet(path)
    return out.select(*cols, F.col("accepted").cast("boolean").alias("accepted"), "failed_key")


def fk_nullify(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw customers with unknown zip prefixes set to NULL."""
    return nullify_customer_zips(_inputs(spark, raw_dir))


def fk_composite_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose (zip, state) does not match their zip's clean location
    are flagged and published as a reject table."""
    raw = _inputs(spark, raw_dir)
    flagged = quarantine_customer_places(raw["customers"], clean_locations(raw["geolocation"]))
    store = output_store(spark, raw_dir)
    store.write("customers_checked", flagged, "replace")
    out = store.read("customers_checked")
    store.write("customers_echecs", out.where(~F.col("accepted")).drop("accepted"), "replace")
    return out


# ------------------------------------------------------------- cleaning ---
def clean_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One clean row per zip prefix, written as headered CSV beside the
    other outputs (the raw input is never touched)."""
    store = output_store(spark, raw_dir)
    store.write("geolocation_clean", clean_locations(_raw(spark, raw_dir, "geolocation")))
    cleaned = store.read("geolocation_clean")
    write_csv(cleaned, store.new_data_path("geolocation_clean_csv"))
    return cleaned.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                          "geolocation_city", "geolocation_state")


def dedupe_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First raw point per (zip, city, state) spelling, written to a new table."""
    store = output_store(spark, raw_dir)
    raw = _raw(spark, raw_dir, "geolocation")
    store.write("geolocation_deduplicated", dedupe_keep_first(
        raw, ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"], "seq"))
    return store.read("geolocation_deduplicated")


def normalize_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw customer and seller city spelling with its folded form."""
    return fold_city_names(_raw(spark, raw_dir, "customers"), _raw(spark, raw_dir, "sellers"))


RAW_TABLES = ["geolocation", "brazil_states", "customers", "sellers", "products",
              "market_orders", "order_items", "order_reviews", "order_payments",
              "product_category_name_translation"]


def row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of every raw table."""
    names = RAW_TABLES + ["category_updates", "translation_glossary"]
    return counts({n: _raw(spark, raw_dir, n) for n in names}, names)


def profile_string_widths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Largest UTF-8 byte width of every text column of every raw table."""
    return string_widths({n: _raw(spark, raw_dir, n) for n in RAW_TABLES}, RAW_TABLES)


# ------------------------------------------------------------- insights ---
def _insight(name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return getattr(insights, name)(stored_tables(spark, raw_dir))
    job.__name__ = name
    return job


approx_distinct_buyers_by_state = _insight("approx_distinct_buyers_by_state")
approx_lead_time_quantiles = _insight("approx_lead_time_quantiles")
approx_top_sellers = _insight("heavy_sellers")
stratified_order_sample = _insight("stratified_order_sample")
review_linked_order_groups = _insight("review_linked_order_groups")


# --------------------------------------------------------------- models ---
def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train the late-delivery model on orders before the cut, save it, and
    score the later delivered orders."""
    t = stored_tables(spark, raw_dir)
    model = M.train_late_delivery(t)
    model.write().save(output_store(spark, raw_dir).new_data_path("late_delivery_model"))
    return M.score_late_delivery(model, t)


def review_score_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train the review-score model on reviews of orders before the cut,
    save it, and score the later reviews."""
    t = stored_tables(spark, raw_dir)
    model = M.train_review_score(t)
    model.write().save(output_store(spark, raw_dir).new_data_path("review_score_model"))
    return M.score_review_score(model, t)


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales totals at every level of place, category and month, stored as one table."""
    store = output_store(spark, raw_dir)
    store.write("sales_cube", cube.sales_cube(stored_tables(spark, raw_dir)))
    return store.read("sales_cube")


def recover_missing_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A zip prefix from their city for customers and sellers whose own is unknown; the customers and
    sellers tables with these prefixes are published beside the other outputs."""
    t, raw, store = stored_tables(spark, raw_dir), _inputs(spark, raw_dir), output_store(spark, raw_dir)
    store.write("recovered_prefixes", recovery.recovered_prefixes(t, raw, "customer").unionByName(
        recovery.recovered_prefixes(t, raw, "seller")))
    found = store.read("recovered_prefixes")
    for party in ("customer", "seller"):
        store.write(f"{party}s", recovery.with_recovered(t, found, party))
    return found


FORECAST_START = date(2019, 1, 1)


def regional_revenue_forecast(spark: SparkSession, raw_dir: str,
                              start: date = FORECAST_START) -> DataFrame:
    """Train the revenue model on orders before ``start``, save it, and forecast the next six months
    of every region."""
    model = forecast.train_revenue_model(stored_tables(spark, raw_dir), start)
    output_store(spark, raw_dir).write("regional_revenue_model", spark.createDataFrame(
        model.rows(), "parameter string, of string, value double"))
    return forecast.forecast_revenue(spark, model)
