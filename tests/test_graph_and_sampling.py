import random

from pyspark.sql import functions as F

from mercato.operators.graph import connected_components
from mercato.operators.sampling import bernoulli_sample


def _brute_force(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for l, n in links:
        by_link.setdefault(l, set()).add(n)
    for nodes in by_link.values():
        nodes = sorted(nodes)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {n for nodes in by_link.values() if len(nodes) > 1 for n in nodes}
    groups = {}
    for n in linked:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    links = [(f"r{rng.randrange(40)}", f"o{rng.randrange(60):02d}") for _ in range(70)]
    links += [("chain1", "o90"), ("chain1", "o91"), ("chain2", "o91"), ("chain2", "o92"),
              ("chain3", "o92"), ("chain3", "o93"), ("dup", "o95"), ("dup", "o95")]
    df = spark.createDataFrame(links, "link string, node string")
    got = {r.node: (r.component, r.size) for r in connected_components(df, "link", "node").collect()}
    assert got == _brute_force(links)


def test_sample_is_deterministic_and_near_rate(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    a = bernoulli_sample(df, "k", 0.1, seed=3)
    b = bernoulli_sample(df.repartition(7), "k", 0.1, seed=3)
    ka = sorted(r.k for r in a.collect())
    assert ka == sorted(r.k for r in b.collect())
    assert abs(len(ka) - 2000) <= 3 * (0.09 * 20000) ** 0.5 + 1
