"""Score texts by context-tree weighting over bytes.

Every byte is eight binary decisions, each predicted from the bytes before it. For every context up
to a fixed depth a Krichevsky-Trofimov estimator counts zeros and ones, and the weighting mixes the
estimators of all depths by how well they coded the training texts.

Spark counts the training texts' byte n-grams, and all of them count. The tree is cut into branches,
one for each pair of bytes that a context ends with. Tasks weigh whole branches; only the root, whose
size doesn't grow with the corpus, is put together in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.storage import read_table, stored
from mercato.llm.tokens import slices, texts_of
from mercato.llm.word_frequencies import fit_word_frequencies, score_words

DEPTH = 5
TOP = 2  # bytes of context in the root of the tree
COMMON = 2_000_000  # most n-grams whose probability every task holds; a join looks up the others
#: Share of the text from which an n-gram counts as common. As it is a share, the part of the text that
#: the join handles stays alike however much text there is.
COMMON_SHARE = 2.0 ** -24
STEP = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_grams(texts: list[bytes], depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, n-gram) of every byte and of the end after each text, in blocks of bounded size.

    An n-gram packs the byte, lowest, and the `depth` bytes before it. Zeros stand before a text
    and for its end.
    """
    gap = b"\0" * depth
    data = _LOWER[np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes + depth)  # where the end mark of each text stands
    for at in range(depth, len(data), STEP):
        stop = min(at + STEP, len(data))
        low, high = np.searchsorted(ends, [at, stop - 1])
        edges = np.clip(np.r_[at, ends[low:high] + 1, stop], at, stop)
        text = np.repeat(np.arange(low, high + 1), np.diff(edges))
        used = np.ones(stop - at, dtype=bool)
        for k in range(1, depth):  # zeros that stand before the next text
            after = ends[max(0, low - 1):high + 1] + k
            used[after[(after >= at) & (after < stop)] - at] = False
        yield text[used], _packed(data[at - depth:stop], depth)[used]


def _packed(data: np.ndarray, depth: int) -> np.ndarray:
    """Each byte after the first `depth`, with the `depth` bytes before it, as one number."""
    run, width, out, have = data.astype(np.uint64), 1, None, 0
    size, left = len(data) - depth, depth + 1
    while left:  # runs of 1, 2, 4 bytes, put together as the binary digits of depth + 1 say
        if left & 1:
            end = len(data) - have
            part = run[end - size - width + 1:end - width + 1]
            out = part.copy() if out is None else out | part << np.uint64(8 * have)
            have += width
        left >>= 1
        if left:
            run = run[:-width] << np.uint64(8 * width) | run[width:]
            width *= 2
    return out


def count_grams(docs: DataFrame, text: str, depth: int = DEPTH) -> DataFrame:
    """(gram, n) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(own, return_counts=True) for _, own in byte_grams(
                texts_of(batch.column(0)), depth)]
            grams, n = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)],
                                             names=["gram", "n"])

    return docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[start], np.add.reduceat(n, start) if len(start) else n


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up."""
    low = np.zeros_like(x)
    x = x.copy()
    for _ in range(6):
        small = x < 7
        low[small] += np.log(x[small])
        x[small] += 1
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x ** 3) - low


_SMALL = np.arange(1 << 14, dtype=float)
_HALVES, _WHOLES = _log_gamma(_SMALL + 0.5) - 0.5723649429247001, _log_gamma(_SMALL + 1)


def _estimator_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of this many zeros and ones."""
    total = zeros + ones
    known = np.where(total < len(_SMALL), total, 0).astype(np.int64)
    out = (_HALVES[np.minimum(zeros, known).astype(np.int64)]
           + _HALVES[np.minimum(ones, known).astype(np.int64)] - _WHOLES[known])
    big = np.flatnonzero(total >= len(_SMALL))
    out[big] = (_log_gamma(zeros[big] + 0.5) + _log_gamma(ones[big] + 0.5)
                - _log_gamma(total[big] + 1.0) - 1.1447298858494002)
    return out


@dataclass
class _Decisions:
    """One binary decision in every context of one length. `node` is each n-gram's, `start` each
    node's first n-gram, `up` each node's place among the contexts one byte shorter."""

    node: np.ndarray
    start: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    up: np.ndarray | None


def _levels(grams: np.ndarray, n: np.ndarray, low: int, high: int) -> list[tuple]:
    """(n-grams, counts, place in the level before) for contexts of `low` to `high` bytes."""
    levels = [(grams, n.astype(float), None)]
    for d in range(high, low, -1):
        keys, count, _ = levels[0]
        shorter, up = np.unique(keys & np.uint64((1 << 8 * d) - 1), return_inverse=True)
        levels[:1] = [(shorter, np.bincount(up, weights=count, minlength=len(shorter)), None),
                      (keys, count, up)]
    return levels


def _decisions(levels: list[tuple], bit: int) -> list[_Decisions]:
    out: list[_Decisions] = []
    for keys, count, up in levels:
        path = keys >> np.uint64(8 - bit)
        new = np.r_[True, path[1:] != path[:-1]]
        start = np.flatnonzero(new)
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1)
        ones = np.add.reduceat(count * one, start)
        out.append(_Decisions(np.cumsum(new) - 1, start, np.add.reduceat(count, start) - ones, ones,
                              None if up is None else out[-1].node[up[start]]))
    return out


def _weigh(levels: list[_Decisions], below: np.ndarray | None) -> tuple[list, np.ndarray]:
    """How much each node's own estimator counts against longer contexts, and the log probability
    that the nodes give to the training texts, summed for the level before them.

    `below` is that sum for the last level, or None where no longer contexts exist.
    """
    shares = []
    for x in reversed(levels):
        whole = alone = _estimator_log(x.zeros, x.ones)
        if below is not None:
            whole = np.logaddexp(alone, below) - np.log(2)
        shares.append(np.ones(len(alone)) if below is None else np.exp(alone - whole) / 2)
        below = whole if x.up is None else np.bincount(x.up, weights=whole)
    return shares[::-1], below


def _mix(levels: list[_Decisions], shares: list, done, left, chance) -> Iterator[tuple]:
    """(done, left, chance) of every level: the part of the mixture that is settled, the weight left
    to longer contexts, and the chance of a one. Contexts never seen take that of shorter ones."""
    for x, share in zip(levels, shares, strict=True):
        if x.up is not None:
            done, left, chance = done[x.up], left[x.up], chance[x.up]
        here = (x.ones + 0.5) / (x.zeros + x.ones + 1)
        chance = np.where(x.zeros + x.ones > 0, done + left * here, chance)
        done, left = done + left * share * here, left * (1 - share)
        yield done, left, chance


def _log_chance(grams: np.ndarray, bit: int, chance: np.ndarray) -> np.ndarray:
    one = (grams >> np.uint64(7 - bit)) & np.uint64(1)
    return np.log10(np.where(one == 1, chance, 1 - chance))


def weigh_branches(grams: np.ndarray, n: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """What the root needs of whole branches: their n-grams with TOP bytes of context, counts, and
    by bit the log probability that longer contexts give. Then, by bit, the chance of a one that the
    branch alone gives after each of `grams`, which are sorted."""
    levels = _levels(grams, n, TOP, depth)
    sums, alone = np.zeros((len(levels[0][0]), 8)), np.zeros((len(grams), 8))
    for bit in range(8):
        first, *rest = _decisions(levels, bit)
        shares, below = _weigh(rest, None)
        sums[:, bit] = below[first.node]
        size = len(first.start)
        *_, (_, _, chance) = _mix(rest, shares, np.zeros(size), np.ones(size), np.full(size, 0.5))
        alone[:, bit] = chance[rest[-1].node]
    return levels[0][0], levels[0][1], sums, alone


@dataclass
class Root:
    """The tree's contexts of up to TOP bytes, of which there are at most 256 ** TOP.

    `grams` are the n-grams of each length; `chance` has the chance of a one by n-gram and bit;
    `done` and `left` say how the longest ones mix with their branches.
    """

    depth: int
    grams: list[np.ndarray]
    chance: list[np.ndarray]
    done: np.ndarray
    left: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, n: np.ndarray, sums: np.ndarray, depth: int) -> Root:
        """From what `weigh_branches` gives for all branches, sorted by n-gram."""
        levels = _levels(grams, n, 0, TOP)
        chance = [np.zeros((len(keys), 8)) for keys, *_ in levels]
        done, left = np.zeros((len(grams), 8)), np.zeros((len(grams), 8))
        for bit in range(8 if len(grams) else 0):
            nodes = _decisions(levels, bit)
            shares, _ = _weigh(nodes, sums[nodes[-1].start, bit])
            size = len(nodes[0].start)
            for d, (settled, rest, p) in enumerate(_mix(
                    nodes, shares, np.zeros(size), np.ones(size), np.full(size, 0.5))):
                chance[d][:, bit] = p[nodes[d].node]
            done[:, bit], left[:, bit] = settled[nodes[-1].node], rest[nodes[-1].node]
        return cls(depth, [keys for keys, *_ in levels], chance, done, left)

    def _find(self, d: int, grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """An n-gram with the same context of d bytes and the same first bits, and whether any has."""
        path = (grams & np.uint64((1 << 8 * (d + 1)) - 1)) >> np.uint64(8 - bit)
        if not len(self.grams[d]):
            return np.zeros(len(path), dtype=np.int64), np.zeros(len(path), dtype=bool)
        k = np.minimum(np.searchsorted(self.grams[d], path << np.uint64(8 - bit)),
                       len(self.grams[d]) - 1)
        return k, self.grams[d][k] >> np.uint64(8 - bit) == path

    def join(self, grams: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """log10 probability of known n-grams, given what their branches alone say."""
        k = np.searchsorted(self.grams[TOP], grams & np.uint64((1 << 8 * (TOP + 1)) - 1))
        return sum((_log_chance(grams, bit, self.done[k, bit] + self.left[k, bit] * alone[:, bit])
                    for bit in range(8)), np.zeros(len(grams)))

    def score(self, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 probability of each n-gram's last byte after the others.

        `grams` are sorted and hold all counted ones of their branches; those never seen have n = 0.
        """
        levels, total = _levels(grams, n, TOP, self.depth), np.zeros(len(grams))
        for bit in range(8):
            first, *rest = _decisions(levels, bit)
            shares, _ = _weigh(rest, None)
            short, chance = levels[0][0][first.start], np.full(len(first.start), 0.5)
            for d in range(TOP + 1):
                k, hit = self._find(d, short, bit)
                chance[hit] = self.chance[d][k[hit], bit]
            done, left = np.zeros(len(short)), np.zeros(len(short))
            done[hit], left[hit] = self.done[k[hit], bit], self.left[k[hit], bit]
            *_, (_, _, chance) = _mix(rest, shares, done, left, chance)
            total += _log_chance(grams, bit, chance[rest[-1].node])
        return total


class CommonGrams:
    """log10 probability of the frequent n-grams, most frequent last."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.shift = np.uint64(64 - max(10, int(np.log2(len(grams) + 1)) + 3))
        place = self._place(grams)
        # One place per hash, which its most frequent n-gram gets.
        self.table = np.full(1 << int(64 - self.shift), np.iinfo(np.uint64).max, dtype=np.uint64)
        self.values = np.zeros(len(self.table))
        self.table[place], self.values[place] = grams, logs
        lost = self.table[place] != grams
        order = np.argsort(grams[lost])
        self.others, self.logs = grams[lost][order], logs[lost][order]

    def _place(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities, 0 for n-grams that aren't frequent, and the places of those."""
        place = self._place(grams)
        hit = self.table[place] == grams
        out, rest = np.where(hit, self.values[place], 0), np.flatnonzero(~hit)
        if len(rest) and len(self.others):
            k = np.minimum(np.searchsorted(self.others, grams[rest]), len(self.others) - 1)
            found = self.others[k] == grams[rest]
            out[rest[found]], rest = self.logs[k[found]], rest[~found]
        return out, rest


@dataclass
class ContextTree:
    """`counts` has every n-gram of the training texts (gram, n)."""

    counts: DataFrame
    root: Root
    common: tuple[np.ndarray, np.ndarray]


def _branches(grams: DataFrame) -> DataFrame:
    """The same rows with each branch, the n-grams after the same TOP bytes, in one piece."""
    branch = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * TOP) - 1)).cast("int")
    return grams.withColumn("branch", branch).repartition("branch").sortWithinPartitions("branch")


def _whole_branches(batches: Iterator[pa.RecordBatch],
                    size: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted columns gram and n, and the others, of about `size` rows or one larger branch."""
    held, rows = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
            if rows < size:
                continue
        if not rows:
            continue
        table = pa.Table.from_batches(held)
        branch = table["branch"].to_numpy()
        cut = rows if batch is None else int(np.searchsorted(branch, branch[-1]))
        held, rows = table.slice(cut).to_batches(), rows - cut
        if cut:
            table = table.slice(0, cut)
            yield table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()


def fit_context_tree(docs: DataFrame, text: str = "text", depth: int = DEPTH,
                     common: int = COMMON) -> ContextTree:
    """Learn from all texts. NULL texts are empty ones; without rows every decision is even.

    `common` bounds the n-grams whose probability every task holds, not those that count.
    """
    counts = stored(count_grams(docs, text, depth))
    sizes = {r.p: (r.grams, r.n) for r in counts.groupBy(
        F.floor(F.log2("n")).cast("int").alias("p")).agg(
        F.count("*").alias("grams"), F.sum("n").alias("n")).collect()}
    power = max(sizes, default=0) + 1
    while power > 0 and sum(c for p, (c, _) in sizes.items() if p >= power - 1) <= common:
        power -= 1
    least = max(2 ** power, COMMON_SHARE * sum(n for _, n in sizes.values()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n in _whole_branches(batches):
            grams, n = _summed(grams, n)
            short, total, sums, alone = weigh_branches(grams, n, depth)
            often = n >= least
            for inner, keys, count, values in ((True, short, total.astype(np.int64), sums),
                                               (False, grams[often], n[often], alone[often])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), inner)), pa.array(keys.view(np.int64)),
                     pa.array(count), *map(pa.array, np.ascontiguousarray(values.T))],
                    names=["inner", "gram", "n", *(f"b{k}" for k in range(8))])

    # At most 256 ** (TOP + 1) short n-grams and `common` frequent ones.
    rows = _branches(counts).mapInArrow(weigh, "inner boolean, gram long, n long, " + ", ".join(
        f"b{k} double" for k in range(8))).toArrow()
    inner = rows["inner"].to_numpy()
    grams, n = rows["gram"].to_numpy().astype(np.int64).view(np.uint64), rows["n"].to_numpy()
    values = np.stack([rows[f"b{k}"].to_numpy() for k in range(8)], axis=1)
    order = np.flatnonzero(inner)[np.argsort(grams[inner])]
    root = Root.build(grams[order], n[order], values[order], depth)
    often = np.flatnonzero(~inner)[np.argsort(n[~inner], kind="stable")]
    return ContextTree(counts, root, (grams[often], root.join(grams[often], values[often])))


def score_grams(grams: DataFrame, tree: ContextTree) -> DataFrame:
    """(gram, log) of all different n-grams in the column `gram`, seen in training or not."""
    shared = grams.sparkSession.sparkContext.broadcast(tree.root)
    rows = tree.counts.select("gram", "n").unionByName(
        grams.select("gram").distinct().withColumn("n", F.lit(0).cast("long")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_branches(batches):
            wanted = np.sort(keys[n == 0])
            keys, n = _summed(keys, n)
            logs = shared.value.score(keys, n)[np.searchsorted(keys, wanted)]
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(logs)],
                                             names=["gram", "log"])

    return _branches(rows).mapInArrow(score, "gram long, log double")


def score_texts(docs: DataFrame, tree: ContextTree, text: str = "text") -> DataFrame:
    """`docs` without the text, with `log10_probability` and `bits_per_byte`, which replace columns
    of these names.

    The end of the text counts as one more byte. Frequent n-grams are looked up in each task, the
    others by a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tree.common)
    depth = tree.root.depth
    rows = docs.drop("log10_probability", "bits_per_byte")
    at, kept = rows.columns.index(text), [x for x in rows.columns if x != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, row = CommonGrams(*shared.value), TaskContext.get().partitionId() << 40
        for batch in slices(batches, at):
            texts = texts_of(batch.column(at))
            total, n_rare, rare = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64), []
            for own, grams in byte_grams(texts, depth):
                logs, rest = common.find(grams)
                total += np.bincount(own, weights=logs, minlength=len(texts))
                n_rare += np.bincount(own[rest], minlength=len(texts))
                rare.append(grams[rest])
            size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in kept), pa.array(np.arange(row, row + len(texts))),
                 pa.array(size), pa.array(total), pa.ListArray.from_arrays(
                     pa.array(np.r_[0, np.cumsum(n_rare)].astype(np.int32)),
                     pa.array(np.concatenate(rare).view(np.int64)))],
                names=[*kept, "_row", "_size", "_common", "_rare"])
            row += len(texts)

    found = stored(rows.mapInArrow(score, T.StructType([
        *rows.select(kept).schema, *(T.StructField(x, T.LongType()) for x in ("_row", "_size")),
        T.StructField("_common", T.DoubleType()),
        T.StructField("_rare", T.ArrayType(T.LongType()))])))
    rare = found.select("_row", F.explode("_rare").alias("gram"))
    sums = (rare.join(score_grams(rare, tree), "gram").groupBy("_row")
            .agg(F.sum("log").alias("_sum")))
    total = F.col("_common") + F.coalesce("_sum", F.lit(0.0))
    return found.drop("_rare").join(sums, "_row", "left").select(
        *kept, total.alias("log10_probability"),
        (-total / float(np.log10(2)) / F.col("_size")).alias("bits_per_byte"))


def held_out(key: str) -> Column:
    """A fifth of the rows, which no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 1


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of all documents under the context tree and under word frequencies, both
    learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = docs.where(~held_out("doc_id"))
    words = score_words(docs, fit_word_frequencies(known))
    scored = score_texts(docs, fit_context_tree(known)).select(
        "doc_id", F.col("log10_probability").alias("score"), "bits_per_byte")
    return words.join(scored, "doc_id").select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), "score", "bits_per_byte")
