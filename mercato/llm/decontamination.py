"""Find training texts that contain test items.

An inverted index of the test items, with BM25 weights and block maxima, is queried with every
passage of every training text. Passages overlap, so that an item lies within one of them wherever
it starts. Only blocks of items whose bound reaches the threshold are scored, and what scores high
enough is verified word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_table
from mercato.llm.tokens import WORD_CHARACTERS, Lookup, shingles, slices, texts_of, word_hashes

SHINGLE = 5
BLOCK = 8  # items under one bound
PART = 20_000  # items in one index; larger test sets take several indexes, one after the other


@dataclass
class Item:
    key: int
    question: np.ndarray
    answer: np.ndarray
    terms: np.ndarray
    weights: np.ndarray  # BM25 of each term over that of the whole item, so the item scores 1


class TestIndex:
    """BM25 index of test items. Scores are shares of what the item itself would score."""

    def __init__(self, items: Sequence[tuple[int, np.ndarray, np.ndarray]], threshold: float,
                 k1: float = 1.2, b: float = 0.75):
        words = [np.concatenate([q, a]) for _, q, a in items]
        spread = Counter(int(t) for w in words for t in np.unique(w))
        mean = sum(map(len, words)) / max(1, len(words))
        self.threshold, self.items = threshold, []
        for (key, question, answer), own in zip(items, words, strict=True):
            terms, n = np.unique(own, return_counts=True)
            df = np.array([spread[int(t)] for t in terms])
            score = np.log1p((len(items) - df + 0.5) / (df + 0.5)) * n * (k1 + 1) / (
                n + k1 * (1 - b + b * len(own) / mean))
            self.items.append(Item(key, question, answer, terms, score / score.sum()))
        self.longest = max(map(len, words), default=0)
        self._add_bounds(spread)

    def _add_bounds(self, spread: Counter) -> None:
        """Largest weight of each term in each block of items.

        An item's most widespread terms, as long as they stay below half the threshold together,
        are left out of the lists that start a search: without the others they can't make it a
        result. `rest` has the most that they can add in each block.
        """
        bounds: dict[tuple[int, int], float] = {}
        self.rest = np.zeros(1 + len(self.items) // BLOCK)
        for i, item in enumerate(self.items):
            order = np.argsort([-spread[int(t)] for t in item.terms], kind="stable")
            common = np.cumsum(item.weights[order]) < self.threshold / 2
            block = i // BLOCK
            self.rest[block] = max(self.rest[block], item.weights[order[common]].sum())
            for k in order[~common]:
                place = int(item.terms[k]), block
                bounds[place] = max(bounds.get(place, 0), item.weights[k])
        listed = sorted(bounds)
        terms = np.array([t for t, _ in listed], dtype=np.uint64)
        self.blocks = np.array([b for _, b in listed], dtype=np.int64)
        self.bounds = np.array([bounds[x] for x in listed])
        keys, self.first, self.length = np.unique(terms, return_index=True, return_counts=True)
        self.lookup = Lookup(keys)

    def search(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item number, score) of all texts and items above the threshold, best passage only.

        `words` are the hashes of all words, `first` says where each text's begin.
        """
        step, n_blocks, n_places = max(1, self.longest), len(self.rest), len(self.blocks)
        at, term = self.lookup.find(words)
        if not len(at):
            return
        text = np.searchsorted(first, at, side="right") - 1
        # Texts are cut into strips of `step` words, numbered throughout. A passage is two strips.
        strips = np.concatenate([[0], np.cumsum(np.diff(first) // step + 1)])
        strip = strips[text] + (at - first[text]) // step
        entries = self.length[term]
        row = np.repeat(np.arange(len(term)), entries)
        place = np.arange(len(row)) - np.repeat(np.cumsum(entries) - entries, entries) \
            + self.first[term][row]
        # A strip's term counts once for a block.
        found = np.unique((strip[row] * n_blocks + self.blocks[place]) * n_places + place)
        group = found // n_places
        new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        bound = np.add.reduceat(self.bounds[found % n_places], new)
        strip, block = group[new] // n_blocks, group[new] % n_blocks
        # In a passage that reaches the threshold, one strip gives half of what is needed or more.
        open_ = bound >= (self.threshold - self.rest[block]) / 2
        best: dict[tuple[int, int], float] = {}
        for s, b in zip(strip[open_].tolist(), block[open_].tolist(), strict=True):
            t = int(np.searchsorted(strips, s, side="right")) - 1
            middle = first[t] + (s - strips[t]) * step
            for begin in (max(first[t], middle - step), middle):
                passage = np.unique(words[begin:min(begin + 2 * step, first[t + 1])])
                for i in range(b * BLOCK, min((b + 1) * BLOCK, len(self.items))):
                    item = self.items[i]
                    k = np.minimum(np.searchsorted(passage, item.terms), len(passage) - 1)
                    score = float(item.weights[passage[k] == item.terms].sum())
                    if score >= self.threshold:
                        best[t, i] = max(best.get((t, i), 0.0), score)
        for (t, i), score in sorted(best.items()):
            yield t, i, score


def _overlap(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of the part's word runs that the whole text has; 1 for an empty part."""
    if not len(part):
        return 1.0
    size = min(SHINGLE, len(part))
    return float(np.isin(shingles(part, size), shingles(whole, size)).mean()) if len(
        whole) >= size else 0.0


def _split(text: bytes) -> tuple[bytes, bytes]:
    """A test item without separate answer: its last line or sentence is taken for the answer."""
    body = text.rstrip(b" .\n?!")
    cut = max(body.rfind(b"\n"), body.rfind(b". "), body.rfind(b"? "))
    return (text[:cut + 1], text[cut + 1:]) if cut > 0 else (text, b"")


def find_leaks(docs: DataFrame, tests: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of document and test item whose question and answer the document contains.

    `tests` has item_id and either question and answer or text. `threshold` is the least share of
    an item's own BM25 score that a passage must reach, `overlap` the least share of the runs of
    five words, of question and answer together, that the document must have; the answer must
    share half of its own words too. Items and documents that are NULL or empty match nothing.
    Returned: key, item_id, score, question_overlap, answer_overlap.
    """
    spark = docs.sparkSession
    columns = (["question", "answer"] if {"question", "answer"} <= set(tests.columns) else ["text"])
    rows = (tests.select("item_id", *(F.lower(c).alias(c) for c in columns)).where(F.col("item_id").isNotNull()).distinct()
            .orderBy("item_id", *columns))
    out, part = None, []

    def search_part(part: list) -> DataFrame:
        pairs = [_split((r[1] or "").encode()) if len(columns) == 1 else
                 ((r[1] or "").encode(), (r[2] or "").encode()) for r in part]
        questions, answers = (word_hashes(list(x), WORD_CHARACTERS)[:2] if x else None
                              for x in (list(zip(*pairs, strict=True)) or [(), ()]))
        own = lambda x, i: x[0][x[1][i]:x[1][i + 1]]
        items = [(r[0], own(questions, i), own(answers, i)) for i, r in enumerate(part)]
        index = TestIndex([x for x in items if len(x[1]) + len(x[2])], threshold)
        shared = spark.sparkContext.broadcast(index)  # at most PART items

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(batches, 1):
                found = []
                words, first, _ = word_hashes(texts_of(batch.column(1)), WORD_CHARACTERS)
                for t, i, score in index.search(words, first):
                    item, whole = index.items[i], words[first[t]:first[t + 1]]
                    q, a = _overlap(item.question, whole), _overlap(item.answer, whole)
                    both = _overlap(np.concatenate([item.question, item.answer]), whole)
                    if both >= overlap and np.isin(item.answer, whole).sum() >= len(item.answer) / 2:
                        found.append((t, item.key, score, q, a))
                t, item_id, score, q, a = zip(*found, strict=True) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(t, pa.int64())), pa.array(item_id, pa.int64()),
                     *(pa.array(x, pa.float64()) for x in (score, q, a))],
                    names=[key, "item_id", "score", "question_overlap", "answer_overlap"])

        kind = docs.schema[key].dataType.simpleString()
        return docs.select(key, F.lower(text).alias(text)).mapInArrow(
            search, f"`{key}` {kind}, item_id long, score double, question_overlap double, "
                    "answer_overlap double")

    for row in rows.toLocalIterator():
        part.append(row)
        if len(part) == PART:
            found = search_part(part)
            out, part = found if out is None else out.union(found), []
    return search_part(part) if out is None else out.union(search_part(part)) if part else out


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain an item of the benchmark, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
