"""Compress vectors to short codes: one byte for each part of a vector.

Every part position has a codebook, learned over all vectors. The nearest entry is found by Orchard's
search: go through the entries in order of their distance from the best one so far, change to the
list of any better one, and stop where a list is past twice the distance to the best. By the triangle
inequality no entry beyond that can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.storage import read_table, stored

PARTS = 16
ENTRIES = 64  # as many as one 64-bit number can mark as visited
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24  # whole components beyond this count as this, which keeps squared distances exact
LEVELS = 4  # a search begins at the entry nearest to the point's cell of a coarse grid


class Codebook:
    """Entries of one part position, each with all entries in order of distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries, n = entries.astype(float), len(entries)
        apart = ((self.entries[:, None] - self.entries) ** 2).sum(axis=2)
        order = np.argsort(apart, axis=1, kind="stable")
        # Each list ends with an entry that is infinitely far, so a search stops there at last.
        self.width = n + 1
        self.order = np.hstack([order, np.zeros((n, 1), dtype=np.int64)]).ravel()
        self.apart = np.hstack([np.take_along_axis(apart, order, axis=1),
                                np.full((n, 1), np.inf)]).ravel()
        rough = self.entries[:, :4]
        self.cuts = np.quantile(rough, np.arange(1, LEVELS) / LEVELS, axis=0)
        middles = np.quantile(rough, (np.arange(LEVELS) + 0.5) / LEVELS, axis=0)
        cells = np.stack(np.meshgrid(*middles.T, indexing="ij"), axis=-1).reshape(-1, rough.shape[1])
        self.first = ((cells[:, None] - rough) ** 2).sum(axis=2).argmin(axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each point, the lower one of equals, and its squared distance.

        All searches go step by step together; those that have ended drop out.
        """
        cell = np.zeros(len(points), dtype=np.int64)
        for k, cuts in enumerate(self.cuts.T):
            cell = cell * LEVELS + np.searchsorted(cuts, points[:, k])
        now = self.first[cell]
        far = ((points - self.entries[now]) ** 2).sum(axis=1)
        nearest, error = now.copy(), far.copy()
        row, place = np.arange(len(points)), np.ones(len(points), dtype=np.int64)
        visited = np.uint64(1) << now.astype(np.uint64)
        while len(row):
            at = now * self.width + place
            on = self.apart[at] <= 4 * far
            if not on.all():
                nearest[row[~on]], error[row[~on]] = now[~on], far[~on]
                points, row, now, far, place, visited, at = (
                    x[on] for x in (points, row, now, far, place, visited, at))
            entry = self.order[at]
            mark = np.uint64(1) << entry.astype(np.uint64)
            new = np.flatnonzero(visited & mark == 0)
            visited |= mark
            place += 1
            gap = points[new] - self.entries[entry[new]]
            there = np.einsum("ij,ij->i", gap, gap)
            better = (there < far[new]) | (there == far[new]) & (entry[new] < now[new])
            moved = new[better]
            now[moved], far[moved], place[moved] = entry[moved], there[better], 1
        return nearest, error.astype(np.int64)


@dataclass
class CompressedVectors:
    """`rows` has the kept vectors' rows with `code` (two hex digits for each part) and `error` (the
    squared distance to what the code stands for). `codebooks` has the entries' whole components by
    part, entry and place within the part."""

    rows: DataFrame
    codebooks: np.ndarray


def _usable(vector: str) -> Column:
    """Vectors with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _whole(column, parts: int) -> np.ndarray:
    """Vectors of an Arrow column as whole numbers, by part, vector and place within the part."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    values = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    width = len(values) // max(1, len(column) * parts)
    return values.reshape(len(column), parts, width).swapaxes(0, 1)


def _search(books: list[Codebook], column) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(points, nearest entries, squared distances) of each part of the vectors."""
    for book, points in zip(books, _whole(column, len(books)), strict=True):
        yield points, *book.nearest(points)


def learn_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Move each entry to the mean, rounded down, of the parts it is nearest to. Unused ones stay.

    Tasks add up their parts per entry, so only these sums are shuffled.
    """
    codebooks = first.copy()
    parts, entries, width = codebooks.shape
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, entries, width), dtype=np.int64)
            n = np.zeros((parts, entries, 1), dtype=np.int64)
            books = list(map(Codebook, shared.value))
            for batch in batches:
                for k, (points, entry, _) in enumerate(_search(books, batch.column(0))):
                    n[k, :, 0] += np.bincount(entry, minlength=entries)
                    for j, x in enumerate(points.T):
                        sums[k, :, j] += np.bincount(entry, x, entries).astype(np.int64)
            used = np.flatnonzero(np.broadcast_to(n, sums.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.ravel()[used]) for x in (
                    np.arange(sums.size), sums, np.broadcast_to(n, sums.shape))],
                names=["place", "total", "n"])

        # At most one row for each component of the codebooks.
        rows = (vectors.mapInArrow(add, "place long, total long, n long").groupBy("place")
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        for r in rows:
            codebooks.ravel()[r.place] = r.total // r.n
    return codebooks


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                     parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> CompressedVectors:
    """Cut vectors into `parts` equal parts and code each part by the nearest of `entries` others.

    Components count as floor(256 * x). The codebooks start with the vectors of the lowest keys, ties
    by the vectors' order, and are learned over all vectors. Rows whose vector is NULL, empty, holds
    NULL or a number that isn't finite, or differs in length from the first one are left out.
    Repeated rows and keys all count and stay. Columns named code or error are replaced.
    """
    usable = vectors.where(_usable(vector))
    lowest = usable.select(vector).orderBy(key, vector).limit(entries).collect()
    size = len(lowest[0][0]) if lowest else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size(vector) == size)
    first = _whole(pa.array([r[0] for r in lowest if len(r[0]) == size], pa.list_(pa.float64())),
                   parts).astype(np.int64)
    codebooks = learn_codebooks(usable.select(vector), first, rounds) if lowest else first
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    rows = usable.drop("code", "error")
    at, names = rows.columns.index(vector), [*rows.columns, "code", "error"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = list(map(Codebook, shared.value))
        for batch in batches:
            _, nearest, errors = zip(*_search(books, batch.column(at)), strict=True)
            digits = np.stack(nearest, axis=1).astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]),
                 pa.array(np.sum(errors, axis=0))], names=names)

    return CompressedVectors(rows.mapInArrow(code, T.StructType([
        *rows.schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])),
        codebooks)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over those of the same label."""
    found = compress_vectors(read_table(spark, folder, "embeddings")
                             .select("vec_id", "label", "embedding"))
    rows = stored(found.rows.drop("embedding"))
    by_label = rows.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
