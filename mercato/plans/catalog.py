"""Named views for SQL users, with dependency-aware drops, and stored
snapshots that change only when refreshed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.geo import distance_function_sql
from mercato.plans import views as V
from mercato.store import TableStore

# Per session: view name -> names of the views defined on it.
_DEPENDENTS: dict[tuple[str, int], dict[str, set[str]]] = {}


class ViewCatalog:
    """Temporary views of one session. Registering replaces an existing view;
    dropping a view first drops every view defined on it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.deps = _DEPENDENTS.setdefault((spark.sparkContext.applicationId, id(spark)), {})

    def register(self, name: str, df: DataFrame, depends_on: tuple[str, ...] = ()) -> None:
        df.createOrReplaceTempView(name)
        for d in depends_on:
            self.deps.setdefault(d, set()).add(name)

    def register_sql(self, name: str, query: str, depends_on: tuple[str, ...] = ()) -> None:
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
        for d in depends_on:
            self.deps.setdefault(d, set()).add(name)

    def drop(self, name: str) -> None:
        for child in sorted(self.deps.pop(name, set())):
            self.drop(child)
        for kids in self.deps.values():
            kids.discard(name)
        self.spark.catalog.dropTempView(name)


def snapshot(store: TableStore, name: str, compute, refresh: bool = False) -> DataFrame:
    """A stored result: computed and published the first time, then read as
    stored until ``refresh`` replaces it in one step."""
    if refresh or not store.exists(name):
        store.write(name, compute(), "replace")
    return store.read(name)


# Per-region top-ten views, by the region each one shows.
REGION_VIEWS = {
    "question1_center_west": "Center West",
    "question1_north": "North",
    "question1_northeast": "Northeast",
    "question1_southeast": "Southeast",
    "question1_south": "South",
}


def register_dashboard_views(spark: SparkSession, t: dict, first_orders: DataFrame
                             ) -> list[str]:
    """Register the thirteen dashboard views and the ``distance`` function."""
    cat = ViewCatalog(spark)
    spark.sql(distance_function_sql("distance"))
    cat.register("items_info", V.item_details(t))
    cat.register("order_info", V.order_summary(t))
    cat.register("customer_unique_spending", V.customer_spending(t))
    cat.register("customer_first_order", first_orders)
    cat.register("time_order", V.order_lead_times(t))
    cat.register("question1_join", V.regional_sales(t))
    for view, region in REGION_VIEWS.items():
        cat.register_sql(view, f"""
            SELECT product_id, region, count(*) AS volume, count(DISTINCT order_id) AS commandes,
                   sum(price) AS chiffre_aff
            FROM question1_join WHERE region = '{region}'
            GROUP BY product_id, region
            ORDER BY chiffre_aff DESC, product_id LIMIT 10""", depends_on=("question1_join",))
    cat.register("question6_join", V.regional_flows(t))
    cat.register("quality", V.listing_quality(t))
    return ["items_info", "order_info", "customer_unique_spending", "customer_first_order",
            "time_order", "question1_join", *REGION_VIEWS, "question6_join", "quality"]


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, n_rows) of each registered view, in one job."""
    return reduce(lambda a, b: a.unionByName(b), [
        spark.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(n).alias("view_name"), "n_rows") for n in names])
