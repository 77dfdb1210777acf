import random

from mercato.operators.graph import component_roots, connected_components


def test_long_chain_settles(spark):
    """A thousand links in a row, in mixed order and direction, are one component."""
    links = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(1000)]
    random.Random(1).shuffle(links)
    out = component_roots(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {tuple(r) for r in out} == {(i, 0) for i in range(1001)}


def test_random_links_match_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(None, 1), (7, 7)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    out = component_roots(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in out} == {x: find(x) for x in root}


def test_shared_links(spark):
    rows = spark.createDataFrame([("r1", "a"), ("r1", "b"), ("r2", "b"), ("r2", "c"), ("r3", "z")],
                                 "review string, item string")
    assert {tuple(r) for r in connected_components(rows, "review", "item").collect()} == {
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}
