"""The loader and every dashboard view on the hand-made marketplace."""

import os
from datetime import date, datetime as dt

import pytest

from golden import raw_points, raw_tables
from mercato.operators.cleaning import clean_locations, dedupe_keep_first
from mercato.plans import views as V
from mercato.plans.loader import load_tables, reject_table
from mercato.store import TableStore
from mercato.tables import MARKETPLACE


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("golden-store")))
    report = {r.table_name: r for r in load_tables(spark, raw_tables(spark), store, "golden").collect()}
    tables = {s.name: store.read(s.name) for s in MARKETPLACE}
    return store, report, tables


def test_clean_locations_first_seen_wins_a_tie(spark):
    rows = sorted(tuple(r) for r in clean_locations(raw_points(spark)).collect())
    assert rows == [(1001, -23.5, -46.5, "sao paulo", "SP"),
                    (20010, -22.5, -43.0, "rio", "RJ"),
                    (69005, -3.5, -60.0, "manaus", "AM")]


def test_dedupe_keeps_first_row_unnormalized(spark):
    df = dedupe_keep_first(raw_points(spark), ["geolocation_zip_code_prefix", "geolocation_city",
                                               "geolocation_state"], "seq")
    assert sorted(r.seq for r in df.collect()) == [1, 2, 3, 4, 5, 6]


def test_load_nullifies_and_cascades(loaded):
    store, report, t = loaded
    c3 = t["customers"].where("customer_id = 'c3'").collect()
    assert len(c3) == 1 and c3[0].customer_zip_code_prefix is None
    assert report["customers"].keys_nullified == 1
    assert [r.order_id for r in store.read(reject_table("market_orders")).collect()] == ["o5"]
    rej_items = store.read(reject_table("order_items")).collect()
    assert [(r.order_id, r.order_item_id) for r in rej_items] == [("o5", 1)]
    assert not store.exists(reject_table("customers"))
    assert report["order_items"].rows_read == 6 and report["order_items"].rows_loaded == 5


def test_item_details(loaded):
    _, _, t = loaded
    rows = {(r.order_id, r.order_item_id): r for r in V.item_details(t).collect()}
    assert len(rows) == 5
    km = {k: (None if r.distance is None else round(r.distance, 3)) for k, r in rows.items()}
    assert km == {("o1", 1): 0.0, ("o1", 2): 0.0, ("o1", 3): 2655.239, ("o2", 1): 375.089,
                  ("o3", 1): None}
    assert {k: r.score_moy for k, r in rows.items()} == {
        ("o1", 1): 3.5, ("o1", 2): 3.5, ("o1", 3): 3.5, ("o2", 1): None, ("o3", 1): None}


def test_order_summary(loaded):
    rows = sorted(tuple(r) for r in V.order_summary(loaded[2]).collect())
    assert rows == [("o1", 3, 2, 50.0), ("o2", 1, 1, 5.0)]


def test_customer_spending(loaded):
    rows = sorted(tuple(r) for r in V.customer_spending(loaded[2]).collect())
    assert rows == [("u1", 2, 4, 55.0), ("u2", 1, 1, 7.0), ("u3", 1, 0, None)]


def test_customer_first_order_keeps_ties_and_nulls(loaded):
    rows = sorted(tuple(r) for r in V.customer_first_order(loaded[2]).collect())
    assert rows == [("u1", 2, 2, "o1", dt(2018, 2, 1, 10)), ("u1", 2, 2, "o2", dt(2018, 2, 1, 10)),
                    ("u2", 1, None, None, None), ("u3", 1, 1, "o4", dt(2018, 3, 1, 1))]


def test_order_lead_times(loaded):
    rows = {r.order_id: tuple(r) for r in V.order_lead_times(loaded[2]).collect()}
    assert len(rows) == 4
    assert rows["o1"][1] == "SP"
    assert rows["o1"][3:] == (86400, 172800, 432000, -36000, -396000)
    assert rows["o3"][1] is None and rows["o3"][3:] == (None,) * 5


def test_regional_sales_month_end(loaded):
    rows = {(r.order_id, r.order_item_id): (r.region, r.date_truncated)
            for r in V.regional_sales(loaded[2]).collect()}
    assert rows == {("o1", 1): ("Southeast", date(2018, 1, 31)),
                    ("o1", 2): ("Southeast", date(2018, 1, 31)),
                    ("o1", 3): ("Southeast", date(2018, 1, 31)),
                    ("o3", 1): (None, date(2016, 2, 29))}


def test_top_products_by_region(loaded):
    rows = [tuple(r) for r in V.top_products_by_region(loaded[2]).collect()]
    assert rows == [("p2", "Southeast", 1, 1, 30.0), ("p1", "Southeast", 2, 1, 20.0)]
    assert [tuple(r) for r in V.top_products_for_region(loaded[2], "Southeast").collect()] == rows
    assert V.top_products_for_region(loaded[2], "southeast").count() == 0


def test_regional_flows_unknown_region_is_inter(loaded):
    rows = {(r.order_id, r.order_item_id): r.intra_inter_region
            for r in V.regional_flows(loaded[2]).collect()}
    assert rows == {("o1", 1): "intra", ("o1", 2): "intra", ("o1", 3): "inter", ("o3", 1): "inter"}


def test_listing_quality_order(loaded):
    rows = [(r.product_id, r.nb_order) for r in V.listing_quality(loaded[2]).collect()]
    assert rows == [("p1", 3), ("p2", 2), ("p3", 0)]


def test_reload_is_a_no_op(spark, loaded):
    store, _, _ = loaded
    before = {s.name: len(store.commits(s.name)) for s in MARKETPLACE}
    load_tables(spark, raw_tables(spark), store, "golden")
    assert before == {s.name: len(store.commits(s.name)) for s in MARKETPLACE}


def test_views_register_and_drop_with_dependants(spark, loaded):
    from mercato.plans.catalog import REGION_VIEWS, ViewCatalog, register_dashboard_views
    _, _, t = loaded
    names = register_dashboard_views(spark, t, V.customer_first_order(t))
    names = register_dashboard_views(spark, t, V.customer_first_order(t))  # rerun replaces
    assert len(names) == 13
    assert spark.table("question1_southeast").count() == 2
    assert round(spark.sql("SELECT distance(0.0, 0.0, 0.0, 1.0) AS m").first().m, 3) == 111194.927
    ViewCatalog(spark).drop("question1_join")
    left = {v.name for v in spark.catalog.listTables() if v.isTemporary}
    assert "question1_join" not in left and not (set(REGION_VIEWS) & left)
    assert "items_info" in left


def test_snapshot_changes_only_on_refresh(spark, tmp_path):
    import shutil
    from mercato import jobs
    # A private copy of the smallest tables whose orders file is then replaced.
    src = tmp_path / "raw"
    src.mkdir()
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(given):  # contents only: the given files may be read-only
        shutil.copyfile(os.path.join(given, name), src / name)
    first = sorted(map(tuple, jobs.customer_first_order(spark, str(src)).collect()), key=str)
    orders = spark.read.parquet(str(src / "market_orders.parquet"))
    orders.limit(orders.count() // 2).write.parquet(str(tmp_path / "half"))
    (src / "market_orders.parquet").unlink()
    shutil.move(str(tmp_path / "half"), str(src / "market_orders.parquet"))
    kept = sorted(map(tuple, jobs.customer_first_order(spark, str(src)).collect()), key=str)
    assert kept == first
    fresh = jobs.customer_first_order(spark, str(src), refresh=True).count()
    assert fresh < len(first)
