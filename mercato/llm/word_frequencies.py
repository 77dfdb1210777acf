"""Score texts by the frequencies of their words: the plain model that others are measured by."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.tokens import Lookup, slices, texts_of, word_hashes

COMMON = 1_000_000  # words whose counts every task holds; the others are looked up by a join


@dataclass
class WordFrequencies:
    """`counts` has word (a hash) and n. A text's end counts as a token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_word_frequencies(docs: DataFrame, text: str = "text") -> WordFrequencies:
    """Count the words of all texts, A-Z as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(texts_of(batch.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                             names=["word", "n"])

    counts = stored(docs.select(text).mapInArrow(count, "word long, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    texts = docs.count()
    return WordFrequencies(counts, texts, (total.n or 0) + texts, total.distinct + bool(texts))


def score_words(docs: DataFrame, known: WordFrequencies, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """key, n_tokens, n_known, train_tokens, word_score for every text.

    The score is the sum over tokens of log10((c + 0.5) / (N + 0.5 (V + 1))), c being the token's
    count, N all tokens and V the distinct ones. NULL and empty texts have the end token only.
    """
    sizes = {r.p: r["count"] for r in known.counts.groupBy(
        F.floor(F.log2("n")).cast("int").alias("p")).count().collect()}
    power = max(sizes, default=0) + 1
    while power > 0 and sum(c for p, c in sizes.items() if p >= power - 1) <= COMMON:
        power -= 1
    common = known.counts.where(F.col("n") >= 2 ** power).toArrow()  # at most COMMON rows
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["word"].to_numpy().astype(np.int64).view(np.uint64),
         common["n"].to_numpy().astype(np.int64)))
    kind = docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = shared.value
        table, logs = Lookup(words), np.log10(n + 0.5)
        for batch in slices(batches, 1):
            hashes, first, _ = word_hashes(texts_of(batch.column(1)))
            at, k = table.find(hashes)
            sizes = np.diff(first)
            text = np.repeat(np.arange(len(sizes)), sizes)
            rare = np.ones(len(hashes), dtype=bool)
            rare[at] = False
            found = np.bincount(text[at], minlength=len(sizes))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes + 1), pa.array(found),
                pa.array(np.bincount(text[at], weights=logs[k], minlength=len(sizes))),
                pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes - found)].astype(np.int32)),
                    pa.array(hashes[rare].view(np.int64)))],
                names=[key, "n_tokens", "n_common", "common", "rare"])

    rows = stored(docs.select(key, text).mapInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_common long, common double, rare array<long>"))
    rare = (rows.select(key, F.explode("rare").alias("word")).join(known.counts, "word", "left")
            .groupBy(key).agg(F.count("n").alias("n_rare"),
                              F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare")))
    end = F.log10(F.lit(known.n_texts + 0.5))
    whole = F.log10(F.lit(known.n_tokens + 0.5 * (known.n_distinct + 1)))
    zero = F.lit(0)
    return rows.drop("rare").join(rare, key, "left").select(
        key, "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero) + int(known.n_texts > 0)).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare", zero) + end - F.col("n_tokens") * whole)
        .alias("word_score"))
