"""Later exports merged into stored orders, and the published figures that follow from them."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from golden import raw_tables
from mercato.plans.loader import load_tables, reject_table
from mercato.plans.monthly_sales import (TABLE, monthly_sales, publish_monthly_sales,
                                         restate_monthly_sales)
from mercato.plans.updates import merge_export, rows_with_changes
from mercato.store import TableStore
from mercato.tables import MARKETPLACE, SPECS

ORDERS = SPECS["market_orders"]
LAYOUT = "order_purchase_timestamp"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables(store):
    return {s.name: store.read(s.name) for s in MARKETPLACE}


@pytest.fixture
def store(spark, tmp_path):
    """The hand-made marketplace without order o4; o5 is rejected, its customer is unknown."""
    raw, store = raw_tables(spark), TableStore(spark, str(tmp_path / "store"))
    load_tables(spark, raw | {"market_orders": raw["market_orders"].where("order_id != 'o4'")}, store,
                "first")
    return store


def later_export(spark):
    """o1 canceled, o2 as it was, o3 of an unknown customer, o4 new (twice), o5 of a known one."""
    order = F.col("order_id")
    orders = raw_tables(spark)["market_orders"].withColumns({
        "order_status": F.when(order == "o1", "canceled").otherwise(F.col("order_status")),
        "customer_id": F.when(order == "o3", "c8").when(order == "o5", "c5")
        .otherwise(F.col("customer_id"))})
    return orders.unionByName(orders.where(order == "o4"))


def test_merge_ends_like_a_load_of_the_export(spark, store, tmp_path):
    export = later_export(spark)
    merge = merge_export(store, ORDERS, export, LAYOUT)
    got = {r.order_id: r.change for r in rows_with_changes(store, ORDERS, merge).collect()}
    assert got == {"o1": "updated", "o2": "unchanged", "o4": "inserted", "o5": "inserted"}
    fresh = TableStore(spark, str(tmp_path / "fresh"))
    load_tables(spark, raw_tables(spark) | {"market_orders": export}, fresh, "fresh")
    for name in (ORDERS.name, reject_table(ORDERS.name)):
        assert rows(store.read(name)) == rows(fresh.read(name)), name
    again = merge_export(store, ORDERS, export, LAYOUT)
    assert again.before == again.after == merge.after
    assert {r.change for r in rows_with_changes(store, ORDERS, again).collect()} == {"unchanged"}


def test_rows_that_the_export_leaves_out_stay(spark, store):
    export = later_export(spark)
    merge_export(store, ORDERS, export.where("order_id = 'o4'"), LAYOUT)
    assert {r.order_id for r in store.read(ORDERS.name).collect()} == {"o1", "o2", "o3", "o4"}
    assert {r.order_id for r in store.read(reject_table(ORDERS.name)).collect()} == {"o5"}
    before = store.files(ORDERS.name)
    merge_export(store, ORDERS, export.limit(0), LAYOUT)
    assert store.files(ORDERS.name) == before


def test_only_files_with_changed_rows_are_written_anew(spark, store):
    day = F.make_dt_interval(F.col("id").cast("int"))
    orders = spark.range(400).select(
        F.format_string("k%03d", "id").alias("order_id"), F.lit("c1").alias("customer_id"),
        F.lit("created").alias("order_status"),
        (F.lit(datetime(2018, 1, 1)).cast("timestamp_ntz") + day).alias(LAYOUT),
        *(F.lit(None).cast("timestamp_ntz").alias(c) for c in ORDERS.column_names[4:]))
    path = store.new_data_path(ORDERS.name)
    orders.repartitionByRange(8, LAYOUT).write.parquet(path)
    store.commit(ORDERS.name, "replace", [path], ORDERS.schema)
    before = set(store.files(ORDERS.name))
    merge_export(store, ORDERS, orders.where("order_id >= 'k395'")
                 .withColumn("order_status", F.lit("shipped")), LAYOUT)
    assert len(before) == 8 and len(before & set(store.files(ORDERS.name))) == 7
    stored = store.read(ORDERS.name)
    assert stored.count() == 400 and stored.where("order_status = 'shipped'").count() == 5


def test_a_merge_never_hides_another_commit(store):
    with pytest.raises(RuntimeError, match="another job"):
        store.commit(ORDERS.name, "replace", [], ORDERS.schema, after=7)


def test_restated_figures_equal_fresh_ones(spark, store):
    publish_monthly_sales(store, tables(store), store.commits(ORDERS.name)[-1].seq)
    months = {p.rsplit("month=")[-1]: p for p in store.current(TABLE)[0]}
    assert set(months) == {"2018-01-31", "2016-02-29"}
    export = later_export(spark).where("order_id != 'o3'")
    merge = merge_export(store, ORDERS, export, LAYOUT)
    restated = restate_monthly_sales(store, tables(store), merge)
    # o1 had three items for 50 and was canceled; o5's item was rejected when its order was.
    assert [(str(r[0]), *r[1:]) for r in restated.collect()] == [
        ("2018-01-31", "Southeast", 3, 0, 5000, 0)]
    assert rows(store.read(TABLE)) == rows(monthly_sales(tables(store)))
    assert store.current(TABLE)[0] == [months["2016-02-29"]]
    assert restate_monthly_sales(store, tables(store), merge).count() == 0
    again = merge_export(store, ORDERS, export, LAYOUT)
    assert restate_monthly_sales(store, tables(store), again).count() == 0


def test_figures_of_another_version_are_refused(spark, store):
    publish_monthly_sales(store, tables(store), 99)
    merge = merge_export(store, ORDERS, later_export(spark), LAYOUT)
    with pytest.raises(ValueError, match="another version"):
        restate_monthly_sales(store, tables(store), merge)
