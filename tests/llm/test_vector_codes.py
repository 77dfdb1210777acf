"""Vector codes against a search through all entries."""

import numpy as np
import pytest

from mercato.llm.vector_codes import Codebook, compress_vectors


@pytest.mark.parametrize("width", [1, 3, 6])
def test_search_finds_the_nearest_entry(width):
    rng = np.random.default_rng(width)
    entries = rng.integers(-9, 9, (64, width))  # with equal entries and many ties
    points = rng.integers(-12, 12, (4000, width)).astype(float)
    distance = ((points[:, None] - entries) ** 2).sum(axis=2)
    nearest, error = Codebook(entries).nearest(points)
    assert (nearest == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distance = ((x[:, :, None] - books) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for part in range(parts * (not last)):
            for entry in set(codes[:, part]):
                own = x[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return codes, distance.min(axis=2).sum(axis=1), books


def test_codes_equal_plain_ones(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 12)).round(2) / 3).tolist()
    vectors[40:60] = [vectors[40]] * 20
    odd = [None, [], [0.1] * 11 + [None], [float("nan")] * 12, [0.1] * 11 + [float("-inf")], [0.5] * 8]
    rows = [(i, v, "x", 7) for i, v in enumerate(vectors)] + [(900 + i, v, "x", 7)
                                                             for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "id long, v array<double>, code string, n int").repartition(5)
    found = compress_vectors(df, "id", "v", parts=4, entries=10)
    codes, errors, books = plain_codes(vectors, 4, 10, 2)
    assert found.rows.columns == ["id", "v", "n", "code", "error"]
    assert {r.id: (r.code, r.error) for r in found.rows.collect()} == {
        i: (bytes(c.tolist()).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert (found.codebooks == books).all()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3e38, -3e38])],
                               "vec_id long, embedding array<float>")
    assert [r.error for r in compress_vectors(df, parts=2).rows.collect()] == [0, 0, 0]
    none = compress_vectors(df.limit(0))
    assert none.rows.count() == 0 and none.codebooks.shape[:2] == (16, 0)
