"""Appending a later batch ends with the tables of one whole load."""

from pyspark.sql import functions as F

from golden import raw_tables
from mercato.plans.loader import append_tables, load_tables, reject_table
from mercato.store import TableStore
from mercato.tables import MARKETPLACE

ORDER_SIDE = ["market_orders", "order_items", "order_reviews", "order_payments"]


def _rows(store, name):
    if not store.exists(name):
        return []
    return sorted(tuple(r) for r in store.read(name).collect())


def test_append_matches_whole_load(spark, tmp_path):
    raw = raw_tables(spark)
    whole = TableStore(spark, str(tmp_path / "whole"))
    load_tables(spark, raw, whole, "whole")

    later = F.col("order_id").isin("o2", "o4")
    first = dict(raw)
    # The first batch holds o2's item and payment but not o2 itself, so they
    # are rejected at first and must be stored once o2 arrives.
    first["market_orders"] = raw["market_orders"].where(~later)
    first["order_payments"] = raw["order_payments"].where(F.col("order_id") != "o4")
    second = {
        # o1 again (an exact repeat) with the later orders
        "market_orders": raw["market_orders"].where(later | (F.col("order_id") == "o1")),
        "order_items": raw["order_items"].limit(0),
        "order_reviews": raw["order_reviews"].limit(0),
        "order_payments": raw["order_payments"].where(F.col("order_id") == "o4"),
    }
    inc = TableStore(spark, str(tmp_path / "inc"))
    load_tables(spark, first, inc, "batch-1")
    assert ("o2", 1) in {(r[0], r[1]) for r in _rows(inc, reject_table("order_items"))}
    out = {r.table_name: (r.rows_stored, r.rows_rejected)
           for r in append_tables(spark, second, inc, "batch-2").collect()}
    for name in ORDER_SIDE:
        assert _rows(inc, name) == _rows(whole, name), name
        assert _rows(inc, reject_table(name)) == _rows(whole, reject_table(name)), name
        assert out[name][0] == len(_rows(whole, name))
    assert {s.name for s in MARKETPLACE} >= set(out)
