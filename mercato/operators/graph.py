"""Connected components by alternating star contraction.

Every node points to the smallest node it knows of. A large-star step moves a node's larger
neighbours to its smallest neighbour, a small-star step its smaller ones. A chain of n links settles
in a number of rounds near the logarithm of n. Rounds are joins and partial aggregations, so a node
with very many links never gathers them in one task, and each round's links are written to the
shared folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction of links (a, b) with a > b. `large` relinks larger neighbours, else smaller."""
    if large:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        moved = both.join(least, "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Every node points to one other node, which itself points to none."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.max("end.into").alias("into"))
    return nodes.where((F.col("out") > 1) | (F.col("out") > 0) & (F.col("into") > 0)).isEmpty()


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the links; the component is its smallest node.

    Repeated links, links in both directions and links of a node to itself are fine; links with a
    NULL end are left out.
    """
    pairs = (links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    pairs = written(pairs.distinct())
    alone = pairs.where(F.col("a") == F.col("b")).select("a", "b")
    stars = pairs.where(F.col("a") != F.col("b"))
    while not _settled(stars):
        stars = written(_star(_star(stars, large=True), large=False))
    roots = stars.select("b").distinct().select("b", "b")
    return (stars.union(roots).union(alone).toDF("node", "component")
            .groupBy("node").agg(F.min("component").alias("component")))


def connected_components(links: DataFrame, link_col: str, node_col: str) -> DataFrame:
    """(node, component, size) for nodes joined through a shared link to at
    least one other node. ``component`` is the smallest node of the group."""
    edges = links.select(F.col(link_col).alias("link"), F.col(node_col).alias("node")) \
        .where(F.col("link").isNotNull() & F.col("node").isNotNull()).distinct()
    hubs = edges.groupBy("link").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
    pairs = edges.join(hubs.where(F.col("n") >= 2), "link").select("node", "hub")
    labels = component_roots(pairs.where(F.col("node") != F.col("hub")), "node", "hub")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node"), F.col("component"), F.col("size").cast("bigint"))
