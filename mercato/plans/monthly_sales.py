"""A published table of monthly sales per region, kept up to date as orders change.

Only the changed orders' items are read again. What they added to a month and region before is taken
off, what they add now is put on, and only the months whose figures differ are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.reports import cents
from mercato.plans.updates import Merge
from mercato.plans.views import regional_sales
from mercato.store import TableStore

TABLE = "monthly_sales"
GROUP = ["date_truncated", "region"]
SCHEMA = "date_truncated date, region string, n_items bigint, revenue_cents bigint"
RESTATED = ("date_truncated date, region string, old_items bigint, new_items bigint, "
            "old_revenue_cents bigint, new_revenue_cents bigint")


def monthly_sales(t: dict) -> DataFrame:
    """Items and revenue in cents per purchase month and customer region, from live orders."""
    return (regional_sales(t, categories=False).groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum(cents("price")).alias("revenue_cents")))


def _month(date: str):
    return F.coalesce(F.col(date).cast("string"), F.lit("unknown"))


def _publish(store: TableStore, figures: DataFrame, kept: list[str], orders: int,
             after: int | None) -> None:
    """Write each month of ``figures`` to a folder of its own, beside the ``kept`` folders."""
    path = store.new_data_path(TABLE)
    # One file per month: a month has a row for each region.
    (figures.withColumn("month", _month("date_truncated")).repartition("month")
     .write.partitionBy("month").parquet(path))
    months = [f"{path}/{n}" for n in store.fs.list_names(path) if n.startswith("month=")]
    store.commit(TABLE, "replace", [*kept, *months], figures.schema, {"orders": orders}, after)


def publish_monthly_sales(store: TableStore, t: dict, orders: int) -> DataFrame:
    """Publish the figures afresh from the tables ``t``, whose orders have the version ``orders``."""
    _publish(store, monthly_sales(t), [], orders, None)
    return store.read(TABLE)


def restate_monthly_sales(store: TableStore, t: dict, merge: Merge) -> DataFrame:
    """Bring the published figures up to date after ``merge`` and return the groups that changed.

    ``t`` holds the other tables, which the merge left as they are. Groups without sales count as 0
    and leave the published table. A merge that the figures already include changes nothing.
    """
    last = store.commits(TABLE)[-1]
    if last.info["orders"] == merge.after:
        return store.spark.createDataFrame([], RESTATED)
    if last.info["orders"] != merge.before:
        raise ValueError("the published figures are those of another version of the orders")
    before = merge.changes.where("old IS NOT NULL").select("old.*")
    now = merge.changes.where("change != 'rejected'").select("new.*")
    difference = (monthly_sales(t | {"market_orders": now}).unionByName(
        monthly_sales(t | {"market_orders": before}).withColumns(
            {c: -F.col(c) for c in ("n_items", "revenue_cents")}))
        .groupBy(*GROUP).agg(F.sum("n_items").alias("n"), F.sum("revenue_cents").alias("c"))
        .where("n != 0 OR c != 0"))
    published = store.read(TABLE)
    old = published.select(F.struct(*GROUP).alias("own"), "n_items", "revenue_cents")
    was = {c: F.coalesce(c, F.lit(0)) for c in ("n_items", "revenue_cents")}
    path = store.new_data_path("monthly_sales_restated")
    (difference.join(old, F.struct(*GROUP).eqNullSafe(F.col("own")), "left")
     .select(*GROUP, was["n_items"].alias("old_items"),
             (was["n_items"] + F.col("n")).alias("new_items"),
             was["revenue_cents"].alias("old_revenue_cents"),
             (was["revenue_cents"] + F.col("c")).alias("new_revenue_cents"))
     .write.parquet(path))
    restated = store.spark.read.schema(RESTATED).parquet(path)

    # A list of months, however many orders there are.
    months = {r.month for r in restated.select(_month("date_truncated").alias("month"))
              .distinct().collect()}
    kept = [p for p in last.paths if p.rsplit("month=", 1)[-1] not in months]
    same = (published.where(_month("date_truncated").isin(*months) if months else F.lit(False))
            .join(restated.select(F.struct(*GROUP).alias("own")),
                  F.struct(*GROUP).eqNullSafe(F.col("own")), "left_anti"))
    changed = restated.where("new_items > 0").select(
        *GROUP, F.col("new_items").alias("n_items"), F.col("new_revenue_cents").alias("revenue_cents"))
    _publish(store, same.unionByName(changed), kept, merge.after, last.seq)
    return restated
