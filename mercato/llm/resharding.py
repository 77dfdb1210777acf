"""Move a sharded table to new shards while moving the fewest bytes.

Rows are grouped into a fixed number of blocks per old shard by a hash of their key, so block sizes
are a small table however large the data. A minimum-cost flow from old shard sizes to new capacities
says how many bytes go where; whole blocks then follow the flow, and the rows are rewritten with one
shuffle.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import read_table, shared_folder


def min_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each old to each new shard at the least total cost.

    Total capacity must not be below total supply. Repeatedly fills a cheapest path that may also
    take back bytes sent earlier; potentials keep path costs non-negative.
    """
    n, m = cost.shape
    flow = np.zeros((n, m), dtype=object)
    left, room = list(supply), list(capacity)
    potential = [0] * (n + m)
    while any(left):
        far, before = [np.inf] * (n + m), [-1] * (n + m)
        queue = [(0, i) for i in range(n) if left[i]]
        for _, i in queue:
            far[i] = 0
        heapq.heapify(queue)
        while queue:
            d, v = heapq.heappop(queue)
            if d > far[v]:
                continue
            steps = ([(n + j, cost[v, j]) for j in range(m)] if v < n else
                     [(i, -cost[i, v - n]) for i in range(n) if flow[i, v - n]])
            for w, c in steps:
                there = d + c + potential[v] - potential[w]
                if there < far[w]:
                    far[w], before[w] = there, v
                    heapq.heappush(queue, (there, w))
        open_ends = [n + j for j in range(m) if room[j] and far[n + j] < np.inf]
        end = min(open_ends, key=lambda v: far[v] + potential[v])
        for v in range(n + m):
            potential[v] += min(far[v], far[end])
        path, v = [], end
        while before[v] >= 0:
            path.append((before[v], v))
            v = before[v]
        sent = min(left[v], room[end - n], *(flow[b, a - n] for a, b in path if a >= n))
        for a, b in path:
            if a < n:
                flow[a, b - n] += sent
            else:
                flow[b, a - n] -= sent
        left[v] -= sent
        room[end - n] -= sent
    return flow


def assign_blocks(old: np.ndarray, size: np.ndarray, n_new: int) -> np.ndarray:
    """New shard of each block, so that shards get near equal bytes and few bytes move.

    Old shard i and new shard i are the same place, so bytes that stay there cost nothing.
    """
    total, n_old = int(size.sum()), int(old.max()) + 1
    supply = [int(size[old == i].sum()) for i in range(n_old)]
    capacity = [total // n_new + (j < total % n_new) for j in range(n_new)]
    cost = np.ones((n_old, n_new), dtype=int) - np.eye(n_old, n_new, dtype=int)
    due = min_cost_flow(supply, capacity, cost).astype(float)
    new = np.empty(len(size), dtype=int)
    for b in np.argsort(-size, kind="stable"):  # large blocks first, small ones level the rest
        new[b] = int(np.argmax(due[old[b]]))
        due[old[b], new[b]] -= size[b]
    held = np.bincount(new, weights=size, minlength=n_new)
    for _ in range(50 * n_new):
        high, low = int(held.argmax()), int(held.argmin())
        gap, own = held[high] - held[low], np.flatnonzero(new == high)
        own = own[size[own] < gap]
        if not len(own):
            break
        b = own[np.abs(size[own] - gap / 2).argmin()]
        new[b] = low
        held[high] -= size[b]
        held[low] += size[b]
    return new


def reshard(rows: DataFrame, key: str, size: Column, old_shard: Column, n_new: int, folder: str,
            blocks: int = 768) -> DataFrame:
    """Write `rows` below `folder` as one subfolder per new shard and return the written table.

    Added columns: shard (0 to n_new - 1) and slot (0, 1, ... within the shard, by block and key);
    columns of these names are replaced. `old_shard` gives whole numbers from 0 on, few in number;
    NULL counts as 0. Every old shard has this many blocks. An empty table gives an empty one.
    """
    spark = rows.sparkSession
    block = (F.coalesce(old_shard, F.lit(0)) * blocks
             + F.pmod(F.xxhash64(F.col(key)), F.lit(blocks))).cast("int")
    sizes = (rows.select(block.alias("block"), size.alias("size")).groupBy("block")
             .agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("block").collect())
    if sizes:
        ids, size_of, n = (np.array([r[i] for r in sizes], dtype=np.int64) for i in range(3))
        new = assign_blocks(ids // blocks, size_of, n_new)
        order = np.lexsort((ids, new))
        before = np.zeros(len(ids), dtype=np.int64)
        before[order] = np.cumsum(n[order]) - n[order]
        first = {s: before[new == s].min() for s in set(new.tolist())}
        place = np.empty(len(ids), dtype=int)
        place[order] = np.arange(len(ids))
        table = [(int(b), int(s), int(o - first[int(s)]), int(p))
                 for b, s, o, p in zip(ids, new, before, place, strict=True)]
    else:
        table = []
    targets = spark.createDataFrame(table, "_block int, shard int, _first long, _place int")
    # Blocks are numbered by new shard, so that a range of them fills few files.
    dealt = (rows.drop("shard", "slot").withColumn("_block", block)
             .join(F.broadcast(targets), "_block").repartitionByRange("_place"))
    within = F.row_number().over(Window.partitionBy("_place").orderBy(key))
    (dealt.withColumn("slot", F.col("_first") + within - 1).drop("_block", "_first", "_place")
     .write.partitionBy("shard").parquet(folder))
    schema = rows.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from 16 shards by source to 24 shards of near equal bytes."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(16)).cast("int")
    moved = reshard(docs.select("doc_id", "text", "source"), "doc_id", size, by_source, 24,
                    shared_folder(spark))
    return moved.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
