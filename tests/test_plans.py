"""Plan shape: no cartesian products, no Python evaluation, pruned scans."""

import pytest

from mercato.plans import reports as R
from mercato.plans import views as V
from mercato.plans.loader import stored_tables

VIEWS = [V.item_details, V.order_summary, V.customer_spending, V.customer_first_order,
         V.order_lead_times, V.regional_sales, V.top_products_by_region, V.regional_flows,
         V.listing_quality, R.regional_flow_matrix, R.payment_reconciliation,
         R.customer_cohort_retention]


@pytest.mark.parametrize("fn", VIEWS, ids=lambda f: f.__name__)
def test_plan_has_no_cartesian_or_python(spark, small_dir, fn):
    plan = fn(stored_tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_status_filter_and_columns_reach_the_scan(spark, small_dir):
    t = stored_tables(spark, small_dir)
    plan = V.live_orders(t).select("order_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,canceled))]" in plan
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan
