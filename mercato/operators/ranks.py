"""Exact order statistics and scores of a whole column, without sorting it in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1000


def nth_smallest(df: DataFrame, ranks: dict[str, list[int]]) -> dict[str, list[int]]:
    """For each whole-number column, its values at these places (from 1) in ascending order.

    Values are counted in up to BUCKETS equal ranges, then only those in the ranges that hold a wanted
    place are counted again in finer ones, until a range is a single value. Each pass is one partial
    aggregation, and the number of passes grows with the digits of the values, not with the rows.
    NULL values are left out; every place must exist.
    """
    ends = df.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ranks for f in (F.min, F.max))).first()
    # (column, place) -> the range that holds it, and how many values lie below the range
    found = {(c, n): (ends[f"min_{c}"], ends[f"max_{c}"], 0) for c in ranks for n in ranks[c]}
    while open_ := sorted({(c, low, high) for (c, _), (low, high, _) in found.items() if low < high}):
        width = [-(-(high - low + 1) // BUCKETS) for _, low, high in open_]
        hits = F.array(*(
            F.when(F.col(c).between(low, high), F.struct(
                F.lit(i).alias("range"), F.floor((F.col(c) - low) / w).alias("bucket")))
            for i, ((c, low, high), w) in enumerate(zip(open_, width))))
        counts: dict[int, list] = {i: [] for i in range(len(open_))}
        for r in (df.select(F.explode(F.array_compact(hits)).alias("hit"))
                  .groupBy("hit.range", "hit.bucket").count().orderBy("range", "bucket").collect()):
            counts[r["range"]].append((r["bucket"], r["count"]))
        for (c, n), (low, high, below) in found.items():
            if low == high:
                continue
            i = open_.index((c, low, high))
            for bucket, count in counts[i]:
                if below + count >= n:
                    start = low + bucket * width[i]
                    found[c, n] = (start, min(high, start + width[i] - 1), below)
                    break
                below += count
    return {c: [found[c, n][0] for n in ranks[c]] for c in ranks}


def even_scores(df: DataFrame, columns: list[str], levels: int = 5) -> dict[str, Column]:
    """For each whole-number column a score from 1 to ``levels``: 1 + levels * L / N rounded down,
    where L of all N rows have a lower value. Equal values get equal scores."""
    n = df.count()
    if not n:
        return {c: F.lit(1) for c in columns}
    # L >= k * N / levels holds just for the values above the one at that place, rounded up.
    places = [-(-k * n // levels) for k in range(1, levels)]
    edges = nth_smallest(df, {c: places for c in columns})
    return {c: reduce(lambda a, b: a + b, ((F.col(c) > F.lit(e)).cast("int") for e in edges[c]),
                      F.lit(1)) for c in columns}
