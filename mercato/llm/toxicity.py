"""Score texts for toxicity after undoing disguises.

A logistic model over words and word beginnings is fitted to all labelled texts.
Every text is then restored, its words are looked up in the model, and the score is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.deobfuscation import CharacterModel, disguised, restore
from mercato.llm.storage import read_table, stored
from mercato.llm.tokens import WORD_CHARACTERS, Lookup, slices, texts_of, word_hashes

HEADS = (4, 5, 6, 7, 8)
LEVELS = (1, 2, 3)  # a word or beginning found so many times or more
TEXT = np.uint64((1 << 16) - 1)  # bits that hashes leave free for the number of a text


@dataclass
class ToxicityModel:
    """Hashes of words and beginnings; by row, what one, two, three or more of each add."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    characters: CharacterModel


def _restored(texts: list[bytes], characters: CharacterModel, known: dict) -> list[bytes]:
    data = np.frombuffer(b" " + b"  ".join(texts) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(t) + 2 for t in texts])
    for start in range(0, len(data), 1 << 22):  # blocks overlap, so none hides a disguise
        block = np.flatnonzero(disguised(data[max(0, start - 4):start + (1 << 22)]))
        for k in np.unique(np.searchsorted(ends, block + max(0, start - 4), side="right")):
            if k < len(texts):
                texts[k] = restore(texts[k].decode(errors="replace"), characters, known).encode()
    return texts


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words and beginnings of all texts, and the number of the text that has each."""
    words, first, heads = word_hashes(texts, WORD_CHARACTERS, HEADS)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    both = np.concatenate([words, *heads])
    used = both != 0  # shorter words have no such beginning
    return both[used] & ~TEXT, np.tile(text, 1 + len(HEADS))[used]


def _found(texts: list[bytes], table: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, entry of the table, how often the text has it), each pair once."""
    hashes, text = _hashes(texts)
    at, entry = table.find(hashes)
    pairs, n = np.unique(text[at] * max(1, len(table.keys)) + entry, return_counts=True)
    return pairs // max(1, len(table.keys)), pairs % max(1, len(table.keys)), n


def _fit(marks: DataFrame, n: int, n_features: int, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression of `toxic` on the numbers in `found`; the intercept isn't shrunk."""
    names = CountVectorizerModel.from_vocabulary([str(i) for i in range(n_features)], "found", "features")
    model = LogisticRegression(labelCol="toxic", regParam=ridge / n, standardization=False).fit(
        names.transform(marks))
    return model.coefficients.toArray(), model.intercept


def fit_toxicity(docs: DataFrame, labels: DataFrame, n_features: int = 400) -> ToxicityModel:
    """Fit on all labelled texts, and on the `n_features` features that tell most.

    `labels` has doc_id and toxic (0 or 1). Without labelled texts the model scores every text 0.5.
    """
    spark = docs.sparkSession
    known_labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    # Labels may be too many to broadcast. The texts move once, then every step reads them from files.
    texts = stored(docs.select("doc_id", "text").join(known_labels.hint("merge"), "doc_id")
                   .select("text", "toxic"))
    common = (texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
              .where(F.length("word").between(1, 30)).groupBy("word").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "word").limit(20_000).collect())
    characters = CharacterModel({r.word: r.n for r in common})
    shared = spark.sparkContext.broadcast(characters)

    size = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    if not size.n or not size.bad or size.bad == size.n:
        share = (size.bad / size.n) if size.n else 0.5
        edge = float(np.clip(np.log((share + 1e-3) / (1 - share + 1e-3)), -5, 5))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((0, len(LEVELS))), edge, characters)

    counts = [f"{kind}{level}" for level in LEVELS for kind in ("n", "bad")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for whole in slices(batches, 0):
            for at in range(0, whole.num_rows, int(TEXT) + 1):
                batch = whole.slice(at, int(TEXT) + 1)
                toxic = batch.column(1).to_numpy() == 1
                hashes, text = _hashes(_restored(texts_of(batch.column(0)), shared.value, known))
                pairs, times = np.unique(hashes | text.astype(np.uint64), return_counts=True)
                if not len(pairs):
                    continue
                features, bad = pairs & ~TEXT, toxic[(pairs & TEXT).astype(np.int64)]
                starts = np.flatnonzero(np.r_[True, features[1:] != features[:-1]])
                sums = [np.add.reduceat(x, starts, dtype=np.int64)
                        for level in LEVELS for x in (times >= level, (times >= level) & bad)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features[starts].view(np.int64)), *map(pa.array, sums)],
                    names=["feature", *counts])

    # Features whose presence says most about the label: by the correlation of the two.
    expected = F.col("n") * (size.bad / size.n)
    worth = (F.col("bad") - expected) / F.sqrt(expected * (1 - F.col("n") / (size.n + 1)) + 1)
    levels = F.array(*(F.struct(F.lit(level).alias("level"), F.col(f"n{level}").alias("n"),
                                F.col(f"bad{level}").alias("bad")) for level in LEVELS))
    best = (texts.mapInArrow(count, ", ".join(f"{c} long" for c in ["feature", *counts]))
            .groupBy("feature").agg(*(F.sum(c).alias(c) for c in counts))
            .select("feature", F.inline(levels))
            .where("bad > 0")  # what no toxic text has can't speak for toxicity
            .orderBy(F.desc(worth), "feature", "level").limit(n_features).collect())
    features = np.unique(np.array([r.feature for r in best], dtype=np.int64).view(np.uint64))
    place = {int(h): i for i, h in enumerate(features.view(np.int64))}
    column = np.full((len(features), len(LEVELS)), -1)
    for k, r in enumerate(best):
        column[place[r.feature], r.level - 1] = k

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = Lookup(features), {}
        for batch in slices(batches, 0):
            text, entry, n = _found(_restored(texts_of(batch.column(0)), shared.value, known), table)
            own = [[] for _ in range(batch.num_rows)]
            for i, f, times in zip(text, entry, n, strict=True):
                own[i] += [str(c) for c in column[f, :times].tolist() if c >= 0]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(own, pa.list_(pa.string()))],
                                             names=["toxic", "found"])

    weights, intercept = _fit(stored(texts.mapInArrow(marks, "toxic int, found array<string>")),
                              size.n, len(best))
    by_level = np.where(column >= 0, weights[column], 0).cumsum(axis=1)
    return ToxicityModel(features, by_level, intercept, characters)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with `score`, 0 to 1, replacing a column of that name. NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score")
    at, names = rows.columns.index(text), [*rows.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        table = Lookup(model.features)
        for batch in slices(batches, at):
            texts = _restored(texts_of(batch.column(at)), model.characters, known)
            text, entry, n = _found(texts, table)
            worth = model.weights[entry, np.minimum(n, len(LEVELS)) - 1]
            total = model.intercept + np.bincount(text, weights=worth, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                names=names)

    return rows.mapInArrow(score, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def held_out(key: Column) -> Column:
    """A third of the rows, which no model learns from."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, from a model that knows the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
