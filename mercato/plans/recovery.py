"""Locations for customers and sellers whose zip prefix is unknown, taken from their city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import fold_name
from mercato.plans.views import Tables


def _state(c: str):
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def recovered_prefixes(t: Tables, raw: Tables, party: str) -> DataFrame:
    """(party, party_id, old_prefix, new_prefix) of each stored ``party``, 'customer' or 'seller', that
    lost its zip prefix in the load.

    The new prefix is the known one of the same city and state whose number is closest, the lower of
    two. A state after a slash in the city doesn't count. The search runs once per different prefix,
    city and state, however many parties share them.
    """
    key, zip_code = f"{party}_id", f"{party}_zip_code_prefix"
    city = F.substring_index(f"{party}_city", "/", 1)
    lost = (t[f"{party}s"].where(F.col(zip_code).isNull()).select(key)
            .join(raw[f"{party}s"].where(F.col(zip_code).isNotNull()), key)
            .select(F.col(key).alias("party_id"), F.col(zip_code).alias("old_prefix"),
                    fold_name(city).alias("city"), _state(f"{party}_state").alias("state")).distinct())
    known = t["geolocation"].select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        fold_name("geolocation_city").alias("city"), _state("geolocation_state").alias("state"))
    nearest = (lost.select("old_prefix", "city", "state").distinct().join(known, ["city", "state"])
               .groupBy("old_prefix", "city", "state")
               .agg(F.min(F.struct(F.abs(F.col("prefix") - F.col("old_prefix")).alias("gap"), "prefix"))
                    .alias("best")))
    return lost.join(nearest, ["old_prefix", "city", "state"], "left").select(
        F.lit(party).alias("party"), "party_id", "old_prefix", F.col("best.prefix").alias("new_prefix"))


def with_recovered(t: Tables, found: DataFrame, party: str) -> DataFrame:
    """The stored table of the party with the recovered prefixes; known ones stay."""
    table, zip_code = t[f"{party}s"], f"{party}_zip_code_prefix"
    new = found.where(F.col("party") == party).select(F.col("party_id").alias(f"{party}_id"),
                                                      "new_prefix")
    return (table.join(new, f"{party}_id", "left")
            .withColumn(zip_code, F.coalesce(zip_code, "new_prefix")).select(table.columns))
