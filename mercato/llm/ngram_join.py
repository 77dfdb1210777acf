"""Join documents whose sets of word n-grams are similar, by Jaccard similarity, without a miss.

Each set is reduced to a point: its n-grams are hashed into groups and the group sizes are the
coordinates. The overlap of two sets is at most the sum of the smaller coordinates, and the same
bound holds for whole boxes of points, so a tree of boxes rules out most pairs before any set is
compared.

Two similar sets share one of their rarest n-grams, so these n-grams name the branches below the
tree's root: a set goes to the branches of its rarest n-grams, and only points of one branch are
compared. Surviving pairs are verified on the sets themselves. Copies are one point throughout.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import read_table, stored
from mercato.llm.tokens import Lookup, mix, shingles, slices, texts_of, word_hashes
from mercato.operators.graph import component_roots

GROUPS = 128
FULL = 255  # a group of this many n-grams or more
LEAF = 32
LEADERS = 16
FREQUENT = 100_000  # n-grams whose frequency is known; it affects speed, never the result
FILTER = 1 << 24
LONG, FINE = 400, 2048  # n-grams of a long text, and its groups
MEETINGS = [f"meeting_{k}" for k in range(8)]
POINT = "set long, n long, point binary, fine binary"


def _least_shared(a, b, percent: int):
    """Least overlap of sets of these sizes whose Jaccard similarity is `percent` or more."""
    return -(-percent * (a + b) // (100 + percent))


def _text_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    words, first, _ = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = np.sort(shingles(words[a:b], size))
        yield own[np.r_[True, own[1:] != own[:-1]][:len(own)]]


def _name(own: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(np.bitwise_xor.reduce(mix(own + np.uint64(len(own)))).view(np.int64)) if len(own) else 0


def _point(own: np.ndarray) -> bytes:
    counts = np.bincount(own % np.uint64(GROUPS), minlength=GROUPS)
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def _points(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, GROUPS)


def _may_share(x: np.ndarray, y: np.ndarray, least) -> np.ndarray:
    """Whether sets at points x and y can share `least` n-grams. Two full groups may share any number."""
    both = np.minimum(x, y)
    return (both.sum(axis=-1, dtype=np.int32) >= least) | (both.max(axis=-1) == FULL)


def _fine_point(own: np.ndarray) -> bytes | None:
    """Many small groups for long texts, whose few large groups all look alike. None where the
    coarse point is telling enough, and where a group could outgrow a byte."""
    if not LONG <= len(own) <= 40 * FINE:
        return None
    counts = np.bincount((own >> np.uint64(20)) % np.uint64(FINE), minlength=FINE)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def profiles(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """One row per document (key, set, n, point, fine), and rows without key for frequent n-grams."""
    kind = docs.schema[key].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 16 << 20):
            sets = list(_text_sets(texts_of(batch.column(1)), size))
            every = np.concatenate([*sets, np.zeros(0, np.uint64)])
            slot = (every >> np.uint64(42)).astype(np.int64)
            often, n = np.unique(every[np.bincount(slot, minlength=1)[slot] >= 8], return_counts=True)
            often, n = often[n >= 8], n[n >= 8]
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column(0), pa.nulls(len(often), batch.column(0).type)]),
                pa.array([*map(_name, sets), *often.view(np.int64).tolist()], pa.int64()),
                pa.array([*map(len, sets), *n.tolist()], pa.int64()),
                pa.array([*map(_point, sets), *[None] * len(often)], pa.binary()),
                pa.array([*map(_fine_point, sets), *[None] * len(often)], pa.binary())],
                names=[key, "set", "n", "point", "fine"])

    return stored(docs.select(key, text).mapInArrow(profile, f"`{key}` {kind}, {POINT}"))


def branches(docs: DataFrame, frequent: DataFrame, size: int, percent: int, text: str) -> DataFrame:
    """(branch, set, n): every set under each of its rarest n-grams.

    A similar set misses at most `n - percent * n / 100` of the n-grams, so one more than that many
    of the rarest are enough. Any order that all sets share is right; a good one keeps branches small.
    """
    rows = frequent.orderBy(F.desc("n"), "set").limit(FREQUENT).collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        np.array([[r.set, r.n] for r in rows], dtype=np.int64).reshape(-1, 2))

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, count = Lookup(shared.value[:, 0].copy().view(np.uint64)), shared.value[:, 1]
        for batch in slices(batches, 0, 16 << 20):
            seen, keys, sets, sizes = set(), [], [], []
            for own in _text_sets(texts_of(batch.column(0)), size):
                name, n = _name(own), len(own)
                if not n or name in seen:
                    continue
                seen.add(name)
                often = np.zeros(n, dtype=np.int64)
                at, k = table.find(own)
                often[at] = count[k]
                # The sets are sorted by hash, so a stable sort gives one order for all of them.
                rare = np.argsort(often, kind="stable") if len(at) else np.arange(n)
                own = own[rare[:n - -(-percent * n // 100) + 1]]
                keys.append(own)
                sets.append(name)
                sizes.append(n)
            each = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                pa.array(np.repeat(np.array(sets, dtype=np.int64), each)),
                pa.array(np.repeat(np.array(sizes, dtype=np.int64), each))],
                names=["branch", "set", "n"])

    return docs.select(text).mapInArrow(branch, "branch long, set long, n long")


def shared_branches(rows: DataFrame) -> DataFrame:
    """Branches with two or more sets: (branch, set, n).

    Rows stream by in order of branch, so a branch may be of any size.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.full((3, 1), -1, dtype=np.int64)
        begun = False
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.hstack([last, np.stack([c.to_numpy() for c in batch.columns])])
            new = own[:2, 1:] != own[:2, :-1]
            own = own[:, np.r_[True, new.any(axis=0)]]  # the same set again, from another task
            start = np.r_[True, own[0, 1:] != own[0, :-1]]
            run = np.cumsum(start) - 1
            more = np.bincount(run)[run] > 1
            # The first row was the last of the batch before: written then if its branch had begun.
            more[0] &= not begun
            out = own[:, more]
            last = own[:, -1:]
            begun = bool(more[-1]) or (begun and len(run) == 1) or (begun and run[-1] == 0)
            if out.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out],
                                                 names=["branch", "set", "n"])

    ordered = rows.repartition("branch").sortWithinPartitions("branch", "n", "set")
    return stored(ordered.mapInArrow(runs, "branch long, set long, n long"))


class CountTree:
    """Points packed into boxes, boxes into larger boxes; finds pairs that may overlap enough."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((points[:, 0], points[:, 1], sizes)) if len(sizes) else np.arange(0)
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        # From leaves to root: largest coordinates, smallest and largest size of each box.
        self.levels = [(np.maximum.reduceat(self.points, starts), self.sizes[starts],
                        np.maximum.reduceat(self.sizes, starts))]
        while len(self.levels[-1][0]) > 1:
            top, low, high = self.levels[-1]
            starts = np.arange(0, len(top), 8)
            self.levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts)))

    def _may(self, top_a, low_a, high_a, top_b, low_b, high_b) -> np.ndarray:
        """Whether sets in box a and in box b can be similar."""
        near = (100 * high_a >= self.percent * low_b) & (100 * high_b >= self.percent * low_a)
        return near & _may_share(top_a, top_b, _least_shared(low_a, low_b, self.percent))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of points that may be similar, each pair once, some at a time."""
        top = len(self.levels) - 1
        open_ = [(-top, 0, 0)]
        while open_:
            level, i, j = heapq.heappop(open_)
            if level == 0:
                a, b = (np.arange(k * LEAF, min((k + 1) * LEAF, len(self.sizes))) for k in (i, j))
                own = lambda k: (self.points[k], self.sizes[k], self.sizes[k])
                x, y = np.nonzero(self._may(*(v[:, None] for v in own(a)), *(v[None] for v in own(b))))
                x, y = a[x], b[y]
                yield self.order[x[x < y]], self.order[y[x < y]]
                continue
            values = self.levels[-level - 1]
            a, b = (np.arange(k * 8, min((k + 1) * 8, len(values[0]))) for k in (i, j))
            x, y = np.nonzero(self._may(*(v[a][:, None] for v in values), *(v[b][None] for v in values)))
            for p, q in zip(a[x].tolist(), b[y].tolist(), strict=True):
                if p <= q:
                    heapq.heappush(open_, (level + 1, p, q))


def telling_branches(members: DataFrame) -> DataFrame:
    """Rows of `members` (branch, set, n, group) in branches that can give new pairs.

    Those hold sets of several groups. Similar texts share many n-grams, so many branches hold the
    same sets; one of them is enough.
    """
    telling = (members.groupBy("branch").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size"),
        F.bit_xor("set").alias("x"), F.bit_xor(F.xxhash64("set")).alias("y"))
        .where("low != high").groupBy("size", "x", "y").agg(F.min("branch").alias("branch")))
    return stored(members.join(telling.select("branch"), "branch", "left_semi").select(members.columns))


def with_meetings(members: DataFrame, points: DataFrame) -> DataFrame:
    """`members` with each set's point and a few of its branches, by which two sets that share many
    branches agree on one to be compared in."""
    some = members.groupBy("set").agg(*(
        F.min(F.when(F.pmod("branch", F.lit(len(MEETINGS))) == k, F.col("branch"))).alias(name)
        for k, name in enumerate(MEETINGS)))
    # A set's own name stands where it has no branch: no other set has it.
    own = some.join(points.select("set", "point"), "set").select(
        "set", "point", *(F.coalesce(name, "set").alias(name) for name in MEETINGS))
    return members.join(own, "set")


def _meet(x: np.ndarray, y: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """Whether pairs with these meetings are reported in `branch`: in the first they agree on, or
    in every branch they share if they agree on none."""
    same = x == y
    agreed = x[np.arange(len(x)), same.argmax(axis=1)]
    return ~same.any(axis=1) | (agreed == branch)


def branch_pairs(members: DataFrame, percent: int, leaders: int | None = None) -> DataFrame:
    """Pairs (a, b) of sets of one branch, not yet in one group, that their points can't rule out.

    `members` has branch, set, n, group, point and the meetings. With `leaders`, only pairs with one
    of so many first sets of a branch are looked at, which are never more than `leaders` for a row.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            branch, names, sizes, group = (rows[c].to_numpy() for c in ("branch", "set", "n", "group"))
            points = _points(rows["point"].to_pylist())
            meetings = np.stack([rows[c].to_numpy() for c in MEETINGS], axis=1)
            edges = np.r_[np.flatnonzero(np.r_[True, branch[1:] != branch[:-1]]), len(branch)]
            small = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if leaders or b - a <= LEAF:
                    for c in range(a, b, 4096):
                        x, y = np.nonzero(np.arange(a, min(a + (leaders or LEAF), b))[:, None]
                                          < np.arange(c, min(c + 4096, b)))
                        small.append((x + a, y + c))
                    continue
                for x, y in CountTree(points[a:b], sizes[a:b], percent).pairs():
                    yield from kept(x + a, y + a, branch, names, group, meetings)
            # Small branches are one leaf: bound many at once.
            block = np.cumsum([len(x) for x, _ in small]) // 250_000
            for k in np.unique(block):
                low, high = np.searchsorted(block, [k, k + 1])
                x, y = (np.concatenate(v) for v in zip(*small[low:high], strict=True))
                new = group[x] != group[y]
                x, y = x[new], y[new]
                may = _may_share(points[x], points[y], _least_shared(sizes[x], sizes[y], percent))
                yield from kept(x[may], y[may], branch, names, group, meetings)

        def kept(x, y, branch, names, group, meetings) -> Iterator[pa.RecordBatch]:
            new = group[x] != group[y]
            x, y = x[new], y[new]
            here = _meet(meetings[x], meetings[y], branch[x])
            a, b = names[x[here]], names[y[here]]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)),
                                                  pa.array(np.maximum(a, b))], names=["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            branch = held["branch"].to_numpy()
            end = int(np.searchsorted(branch, branch[-1])) if len(branch) else 0
            if end:
                yield from found(held.slice(0, end))
                held = held.slice(end)
        if held is not None and held.num_rows:
            yield from found(held)

    # `members` must not be partitioned by branch already: Spark would then leave this exchange out,
    # and adaptive execution could read the earlier one in pieces that part a branch.
    ordered = members.select("branch", "set", "n", "point", "group", *MEETINGS).repartition(
        "branch").sortWithinPartitions("branch", "set")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def verified(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, size: int, percent: int,
             key: str, text: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar. The texts of their documents are read for that."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    chosen = distinct.join(ends, "set", "left_semi").select(F.xxhash64(key).alias("id"))
    sets = stored(_grams(docs, chosen, size, key, text))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    x, y = (sets.select(F.col("set").alias(c), F.col("grams").alias(f"grams_{c}")) for c in "ab")
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(
        compare, "a long, b long"))


def _grams(docs: DataFrame, chosen: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """(set, grams) of the chosen documents and a few others.

    A bitmap of FILTER bits says which documents to take, so that no other text leaves its task. Two
    documents may share a bit; that adds rows nobody asks for and loses none.
    """
    slot = F.pmod("id", F.lit(FILTER))
    words = (chosen.groupBy(F.floor(slot / 64).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id, {FILTER}) % 64 as int))")).alias("bits"))
             .toArrow())  # at most FILTER / 64 rows
    bitmap = np.zeros(FILTER // 64, dtype=np.uint64)
    bitmap[words["word"].to_numpy().astype(np.int64)] = words["bits"].to_numpy().astype(
        np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, 16 << 20):
            slot = batch.column(0).to_numpy()
            bit = shared.value[slot // 64] >> (slot % 64).astype(np.uint64) & np.uint64(1)
            taken = batch.column(1).filter(pa.array(bit == 1))
            sets = list(_text_sets(texts_of(taken), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_name, sets), pa.int64()),
                 pa.array((s.tobytes() for s in sets), pa.binary())], names=["set", "grams"])

    return docs.select(F.pmod(F.xxhash64(key), F.lit(FILTER)).alias("slot"), text).mapInArrow(
        grams, "set long, grams binary")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Groups of documents joined by similar sets of `size`-word runs: key, n_shingles, component_id.

    Similar is a Jaccard similarity of `percent` / 100 or more; the component is the smallest key
    that a chain of similar pairs reaches. A text of fewer words has one run of all of them. Texts
    that are NULL or without words have no runs and stay alone. A-Z count as a-z.
    """
    rows = profiles(docs, size, key, text)
    points = rows.where(F.col(key).isNotNull() & (F.col("n") > 0))
    # One point per distinct set, with the document that stands for it.
    distinct = stored(points.groupBy("set").agg(F.min(key).alias(key), F.min("n").alias("n"),
                                                F.min("point").alias("point"),
                                                F.min("fine").alias("fine")))
    frequent = rows.where(F.col(key).isNull()).groupBy("set").agg(F.sum("n").alias("n"))
    shared = shared_branches(branches(docs, frequent, size, percent, text))

    # First compare each set with a few that lead its branches, which are the same ones in most
    # branches of a group of near copies: large groups close here, without all their pairs.
    alone = shared.withColumn("group", F.col("set"))
    near = stored(_finely_bounded(branch_pairs(
        with_meetings(telling_branches(alone), distinct), percent, LEADERS), distinct, percent))
    links = verified(near, docs, distinct, size, percent, key, text)
    groups = component_roots(links, "a", "b").withColumnRenamed("node", "set")

    # Then let the tree find every other pair of sets that are not in one group yet.
    members = telling_branches(shared.join(groups, "set", "left").select(
        "branch", "set", "n", F.coalesce("component", "set").alias("group")))
    pairs = stored(branch_pairs(with_meetings(members, distinct), percent)
                   .join(near, ["a", "b"], "left_anti"))
    pairs = stored(_finely_bounded(pairs, distinct, percent))
    links = links.union(verified(pairs, docs, distinct, size, percent, key, text))

    # Back to documents: a group's component is the smallest document that stands for one of its sets.
    groups = component_roots(links, "a", "b").withColumnRenamed("node", "set")
    named = distinct.select("set", F.col(key).alias("low")).join(groups, "set", "left")
    lowest = named.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min("low").alias("least"))
    of_set = named.join(lowest, "component", "left").select(
        "set", F.coalesce("least", "low").alias("component_id"))
    return (rows.where(F.col(key).isNotNull()).select(key, "set", F.col("n").alias("n_shingles"))
            .join(of_set, "set", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col(key)).alias("component_id")))


def _finely_bounded(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs whose fine points allow enough overlap; pairs without them stay."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = _least_shared(batch.column(2).to_numpy(), batch.column(4).to_numpy(), percent)
            may = [x is None or y is None or int(np.minimum(
                np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)).sum()) >= n for x, y, n in zip(
                batch.column(3).to_pylist(), batch.column(5).to_pylist(), least, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(may, pa.bool_()))

    x, y = (points.select(F.col("set").alias(c), F.col("n").alias(f"n_{c}"),
                          F.col("fine").alias(f"fine_{c}")) for c in "ab")
    return pairs.join(x, "a").join(y, "b").select(
        "a", "b", "n_a", "fine_a", "n_b", "fine_b").mapInArrow(check, "a long, b long")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share 85 % or more of their four-word runs."""
    return similar_groups(read_table(spark, folder, "documents"), size=4, percent=85)
