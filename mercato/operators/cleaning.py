"""Cleaning operators: most frequent value, keep-first de-duplication, and the
reduction of raw location points to one clean row per zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import fold_name

ZIP = "geolocation_zip_code_prefix"
LOCATION_COLUMNS = [ZIP, "geolocation_lat", "geolocation_lng", "geolocation_city",
                    "geolocation_state"]


def pick_mode(counts: DataFrame, keys: list[str], value: str, n: str, first_seq: str,
              alias: str | None = None) -> DataFrame:
    """From per-(keys, value) counts, keep per key the value with the largest
    count; a tie goes to the value whose earliest occurrence is first."""
    return (counts.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.min_by(F.col(value), F.struct(-F.col(n), F.col(first_seq)))
                 .alias(alias or value)))


def group_mode(df: DataFrame, keys: list[str], value: str, seq: str,
               alias: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value`` per ``keys``; ties go to the value seen
    first (lowest ``seq``). Two partial aggregations, so a hot key never
    gathers its rows in one task."""
    counts = (df.groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias("__n"), F.min(seq).alias("__first")))
    return pick_mode(counts, keys, value, "__n", "__first", alias)


def dedupe_keep_first(df: DataFrame, subset: list[str], seq: str) -> DataFrame:
    """One whole row per ``subset`` value (NULLs equal): the row with the lowest
    ``seq``. Uses ``min_by`` as an aggregate, which combines map-side."""
    cols = df.columns
    picked = (df.groupBy(*[F.col(c).alias(f"__g_{c}") for c in subset])
              .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("__row")))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def clean_locations(points: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per zip prefix: mean coordinates over all points (repeats count
    each time), the most frequent folded city and the most frequent raw state,
    chosen independently, ties to the value seen first.

    Points are first reduced, with a partial aggregation, to one row per
    (zip, raw city, state) holding counts, coordinate sums and the earliest
    ``seq``; the city is folded on that much smaller table rather than per
    point. The table is checkpointed to the shared folder and the means and
    both modes are computed from it, so the raw points are read and shuffled
    once.
    """
    from mercato.session import work_dir
    work_dir(points.sparkSession)
    spellings = (points.where(F.col(ZIP).isNotNull())
                 .groupBy(ZIP, "geolocation_city", "geolocation_state")
                 .agg(F.count(F.lit(1)).alias("__n"),
                      F.min(seq).alias("__first"),
                      F.sum("geolocation_lat").alias("__sum_lat"),
                      F.count("geolocation_lat").alias("__n_lat"),
                      F.sum("geolocation_lng").alias("__sum_lng"),
                      F.count("geolocation_lng").alias("__n_lng"))
                 .withColumn("__city", fold_name("geolocation_city"))
                 .checkpoint())
    means = (spellings.groupBy(ZIP)
             .agg((F.sum("__sum_lat") / F.sum("__n_lat")).alias("geolocation_lat"),
                  (F.sum("__sum_lng") / F.sum("__n_lng")).alias("geolocation_lng")))
    city_counts = (spellings.groupBy(ZIP, "__city")
                   .agg(F.sum("__n").alias("__n"), F.min("__first").alias("__first")))
    state_counts = (spellings.groupBy(ZIP, "geolocation_state")
                    .agg(F.sum("__n").alias("__n"), F.min("__first").alias("__first")))
    city = pick_mode(city_counts, [ZIP], "__city", "__n", "__first", "geolocation_city")
    state = pick_mode(state_counts, [ZIP], "geolocation_state", "__n", "__first")
    return (means.join(city, ZIP, "left").join(state, ZIP, "left")
            .select(*LOCATION_COLUMNS))


def fold_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw city spelling of customers and sellers with
    its folded form (``raw_city``, ``folded_city``)."""
    raw = (customers.select(F.col("customer_city").alias("raw_city"))
           .unionByName(sellers.select(F.col("seller_city").alias("raw_city")))
           .where(F.col("raw_city").isNotNull())
           .distinct())
    return raw.select("raw_city", fold_name("raw_city").alias("folded_city"))


def explode_list(df: DataFrame, column: str, new_name: str | None = None,
                 sep: str = ",") -> DataFrame:
    """One row per element of a delimited list, elements kept exactly as
    written (spaces and empty elements stay). A NULL list gives no row.

    With ``new_name`` the elements go to a new column and the list column is
    dropped; otherwise they replace the list column in place.
    """
    import re
    target = new_name or column
    pattern = re.escape(sep)
    out = df.withColumn(target, F.explode(F.split(F.col(column), pattern, -1)))
    if new_name and new_name != column:
        out = out.drop(column)
    return out
