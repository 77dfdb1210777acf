"""Classify texts by quality with naive Bayes features and a linear support vector machine.

Whether a text has an n-gram counts as the log of how much more often good texts have it than poor
ones. A linear model with hinge loss is fitted to these values by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.storage import read_table, stored
from mercato.llm.tokens import NOT_SPACE, WORD_CHARACTERS, Lookup, mix, slices, texts_of, word_hashes

SIGNS = NOT_SPACE & ~WORD_CHARACTERS
AGAIN = np.uint64(1)  # stands for a word that repeats the one before it
SMOOTHING = 1.0
LOSS = 1.0  # weight of the hinge loss against the size of the model
MIXED = 0.25  # how far single weights may differ from the mean weight


@dataclass
class QualityModel:
    """What each n-gram adds to a text's margin, and the margin's way to a probability."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def score(self, text: np.ndarray, gram: np.ndarray, n_texts: int) -> np.ndarray:
        margin = self.intercept + np.bincount(text, self.weights[gram], n_texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, hash) of all words and runs of signs, and of the pairs of neighbours among
    each."""
    own, grams = [], []
    for kind, inside in enumerate((WORD_CHARACTERS, SIGNS)):
        hashes, first, _ = word_hashes(texts, inside)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        near = text[1:] == text[:-1]
        hashes[1:][(hashes[1:] == hashes[:-1]) & near] = AGAIN
        hashes += np.uint64(kind)
        own += [text, text[1:][near]]
        grams += [hashes, mix(hashes[:-1] * np.uint64(3) + hashes[1:])[near]]
    return np.concatenate(own), np.concatenate(grams)


def _once(text: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, sorted."""
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])][:len(text)]
    return text[new], gram[new]


def _known_grams(texts: list[bytes], table: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """(text, place of the n-gram in the model), each pair once."""
    text, grams = text_grams(texts)
    at, place = table.find(grams)
    return _once(text[at], place)


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, values: np.ndarray,
              passes: int = 30) -> np.ndarray:
    """Weights of a support vector machine for the values; the last one is the intercept.

    Each row lists the features that a text has, whose values are the same in every text. Dual
    coordinate descent settles one text's multiplier at a time, in a new order in every pass.
    """
    rng, w = np.random.default_rng(1), np.zeros(len(values) + 1)
    sign, x = np.where(good, 1.0, -1.0), np.r_[values, 1.0]
    rows = [np.r_[r, len(values)] for r in rows]
    size = [float(x[r] @ x[r]) for r in rows]
    multiplier = np.zeros(len(rows))
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            r = rows[i]
            slope = sign[i] * (w[r] @ x[r]) - 1
            new = min(max(multiplier[i] - slope / size[i], 0.0), LOSS)
            if new != multiplier[i]:
                w[r] += (new - multiplier[i]) * sign[i] * x[r]
                moved = max(moved, abs(new - multiplier[i]))
                multiplier[i] = new
        if moved < 1e-3:
            break
    return w


def gram_weights(rows: list[np.ndarray], good: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What each n-gram adds to the margin, then the intercept. Single weights are drawn towards the
    mean weight, under which the values alone decide, as in naive Bayes."""
    *w, intercept = fit_hinge(rows, good, values)
    mean = np.abs(w).mean() if w else 0.0
    return np.r_[((1 - MIXED) * mean + MIXED * np.array(w)) * values, intercept]


def _probability(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns margins into the share of good texts."""
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000,
                n_grams: int = 5_000) -> QualityModel:
    """Fit on at most `sample` labelled texts, chosen by a hash of their key, and on the `n_grams`
    n-grams that tell most.

    `labels` has doc_id and quality (1 good, 0 poor); rows with NULL are left out. If all labels are
    alike or none exist, every text gets the share of good labels, or 0.5.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", F.col("quality").cast("int").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(sample))
    # At most `sample` rows, so it is small enough to broadcast.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", "good"))
    size = texts.agg(F.count("*").alias("n"), F.sum("good").alias("good")).first()
    if not size.n or size.good in (0, size.n):
        share = (size.good + 0.01) / (size.n + 0.02) if size.n else 0.5
        return QualityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0,
                            float(np.log(share / (1 - share))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            good = batch.column(1).to_numpy()
            text, grams = _once(*text_grams(texts_of(batch.column(0))))
            found, at = np.unique(grams, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))),
                 pa.array(np.bincount(at, good[text], len(found)).astype(np.int64))],
                names=["gram", "n", "good"])

    # How far the share of good texts is from what chance explains.
    share = size.good / size.n
    worth = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    best = (texts.mapInArrow(count, "gram long, n long, good long").groupBy("gram")
            .agg(F.sum("n").alias("n"), F.sum("good").alias("good")).where("n > 2")
            .orderBy(F.desc(worth), "gram").limit(n_grams).toArrow())
    n, n_good = (best[x].to_numpy().astype(float) for x in ("n", "good"))
    grams = best["gram"].to_numpy().astype(np.int64).view(np.uint64)
    ratio = (n_good + SMOOTHING) / (n - n_good + SMOOTHING)
    values = np.log(ratio * (n - n_good + SMOOTHING).sum() / (n_good + SMOOTHING).sum())
    shared = spark.sparkContext.broadcast(grams)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Lookup(shared.value)
        for batch in slices(batches, 0):
            text, place = _known_grams(texts_of(batch.column(0)), table)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(
                    place.astype(np.int32)))], names=["good", "grams"])

    # At most `sample` rows of at most `n_grams` numbers.
    found = texts.mapInArrow(find, "good int, grams array<int>").toArrow().combine_chunks()
    good = found["good"].to_numpy() == 1
    rows = [x.values.to_numpy() for x in found["grams"]]
    # Margins of texts that the model has not seen say how sure it may be.
    margin, fold = np.zeros(len(rows)), np.arange(len(rows)) % 2
    for k in range(2):
        w = gram_weights([r for r, f in zip(rows, fold) if f != k], good[fold != k], values)
        margin[fold == k] = [w[r].sum() + w[-1] for r, f in zip(rows, fold) if f == k]
    w = gram_weights(rows, good, values)
    return QualityModel(grams, w[:-1], float(w[-1]), *_probability(margin, good))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` with `score`, the chance that the text is good, replacing a column of that name. NULL
    texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    at, names = rows.columns.index(text), [*rows.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Lookup(shared.value.grams)
        for batch in slices(batches, at):
            found = _known_grams(texts_of(batch.column(at)), table)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(*found, batch.num_rows))], names=names)

    return rows.mapInArrow(score, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def held_out(key: str) -> Column:
    """A quarter of the rows, which no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, from a model that knows the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
