"""The most intervals that are open at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def busiest_moment(spans: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """(group, peak, at): the largest number of a group's spans open at once and the earliest moment
    at which so many are.

    A span is open from ``start``, included, to ``end``, excluded; it needs both, ``start`` first.
    NULL is a group of its own. Beginnings count 1 and ends -1. A group's days are added up first,
    which gives the number open when each day begins; then every day is swept by itself. So no task
    goes through all moments of a group.
    """
    spans = spans.where(F.col(start) < F.col(end))
    moments = (spans.select(group, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("edge"))
        .groupBy(group, "edge.at").agg(F.sum("edge.step").alias("step"))
        .withColumn("day", F.to_date("at")))
    earlier = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(group, "day").agg(F.sum("step").alias("step"))
            .select(F.col(group).alias("own"), F.col("day").alias("date"),
                    F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("open")))
    today = Window.partitionBy(group, "day").orderBy("at")
    return (moments.withColumn("within", F.sum("step").over(today))
            .join(days, F.col(group).eqNullSafe(F.col("own")) & (F.col("day") == F.col("date")))
            .groupBy(group)
            .agg(F.min(F.struct((-F.col("open") - F.col("within")).alias("n"), "at")).alias("best"))
            .select(group, (-F.col("best.n")).alias("peak"), F.col("best.at").alias("at")))
