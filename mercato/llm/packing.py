"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has one entry per
length, whatever the number of documents. A configuration is a way to fill one sequence. The linear
program over configurations is solved by multiplicative weights: a knapsack finds the most valuable
configurations, the weight of the lengths they cover falls, and so on. Whole counts are taken from
that solution and best fit places the rest. Pieces then find their places by rank within their
length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.storage import read_table, stored

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEARLY = 0.02  # fillings worth this share less than the best one are taken too
RATE = 3.0  # how fast a length loses weight as it is covered
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"  # one token, whose id follows those of the rank file


@lru_cache(1)
def _encoder(path: str):
    """Byte-level BPE from a rank file, with SPECIAL as a token of its own."""
    import tiktoken
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={SPECIAL: len(ranks)})


def piece_lengths(n: int, capacity: int) -> list[int]:
    """A document of n tokens as pieces: only the first may be shorter than the capacity."""
    first = n % capacity
    return ([first] if first else []) + [capacity] * (n // capacity)


def tokenize(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0, key: str = "doc_id",
             text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of each document's ids and end mark: key, piece, start, length, ids_crc32.

    NULL texts are empty and consist of the end mark. `with_ids` adds the ids themselves.
    """
    fields = docs.select(key).schema.add("piece", "integer").add("start", "long").add(
        "length", "long").add("ids_crc32", "long")
    if with_ids:
        fields = fields.add("ids", T.ArrayType(T.IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_encoder(tokenizer).encode, allowed_special="all")
        for batch in batches:
            out = defaultdict(list)
            for k, body in enumerate(batch.column(1)):
                ids = np.array([*encode(body.as_py() or ""), end], dtype="<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    own = ids[start:start + length]
                    for name, x in (("row", k), ("piece", piece), ("start", start),
                                    ("length", length), ("crc", zlib.crc32(own.tobytes()))):
                        out[name].append(x)
                    if with_ids:
                        out["ids"].append(own.astype(np.int32))
                    start += length
            columns = [batch.column(0).take(pa.array(out["row"], pa.int64())),
                       pa.array(out["piece"], pa.int32()), pa.array(out["start"], pa.int64()),
                       pa.array(out["length"], pa.int64()), pa.array(out["crc"], pa.int64())]
            if with_ids:
                columns.append(pa.array(out["ids"], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return docs.select(key, text).mapInArrow(cut, fields)


def _valuable_fillings(value: np.ndarray, lengths: np.ndarray, capacity: int) -> set[tuple[int, ...]]:
    """Ways to fill a sequence that are worth the most, or nearly so.

    An unbounded knapsack by dynamic programming. Its table also gives the best filling that has a
    piece of a given length, so one table prices a filling for every length.
    """
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        worth = best[room - lengths[:fits]] + value[:fits]
        k = fits - 1 - int(worth[::-1].argmax())  # of equal ones the longest: short pieces fit later
        best[room], last[room] = worth[k], lengths[k]
    worth, fillings = value + best[capacity - lengths], set()
    for length in lengths[worth >= (1 - NEARLY) * worth.max()].tolist():
        filling, room = [length], capacity - length
        while last[room]:
            filling.append(int(last[room]))
            room -= filling[-1]
        fillings.add(tuple(sorted(filling, reverse=True)))
    return fillings


def fill_sequences(histogram: dict[int, int], capacity: int,
                   rounds: int = 100) -> list[tuple[int, list[int]]]:
    """Ways to fill sequences that together use every piece: (number of sequences, lengths).

    The linear program asks for the fewest sequences, in fractions, that cover all pieces. In every
    round the fillings that are worth most get an equal share of the sequences, and lengths lose
    worth as they are covered. The average of all rounds is rounded once; best fit places what is
    left over.
    """
    left = {length: n for length, n in histogram.items() if n and length < capacity}
    plans = [(histogram[capacity], [capacity])] if histogram.get(capacity) else []
    if not left:
        return plans
    lengths = np.array(sorted(left))
    place = {x: k for k, x in enumerate(lengths.tolist())}
    demand = np.array([left[x] for x in place], dtype=float)
    tokens = lengths * demand
    covered, average = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        price = lengths / capacity * np.exp(-RATE * (covered - np.average(covered, weights=tokens)))
        fillings = sorted(_valuable_fillings(price, lengths, capacity))
        # How many of each there could be; rare lengths get no more than their part.
        most = np.array([min(left[x] / n for x, n in Counter(f).items()) for f in fillings])
        for filling, share in zip(fillings, most / most.sum() * tokens.sum() / capacity / rounds):
            average[filling] += share
            for x in filling:
                covered[place[x]] += share / demand[place[x]]
    # Sequences that can't be filled whole need more of them than the tokens alone say.
    filled = np.average(covered, weights=tokens)
    for filling, share in average.most_common():
        pieces = Counter(filling)
        count = min(round(share / filled), *(left[x] // n for x, n in pieces.items()))
        if count:
            plans.append((count, list(filling)))
            for x, n in pieces.items():
                left[x] -= count * n
    return plans + _best_fit(left, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best fit decreasing, for all pieces of a length and all equally filled sequences at once."""
    open_by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        n = left[length]
        for room in sorted(r for r in open_by_room if r >= length):
            while n and open_by_room[room]:
                count, held = open_by_room[room].pop()
                each = min(room // length, max(1, n // count))
                used = min(count, n)
                if used < count:
                    open_by_room[room].append((count - used, held))
                open_by_room[room - each * length].append((used, held + [length] * each))
                n -= used * each
        each = capacity // length
        if n >= each:
            open_by_room[capacity - each * length].append((n // each, [length] * each))
        if n % each:
            open_by_room[capacity - n % each * length].append((1, [length] * (n % each)))
    return [plan for plans in open_by_room.values() for plan in plans]


def place_pieces(pieces: DataFrame, capacity: int, block_rows: int = 100_000) -> DataFrame:
    """Pieces with sequence_id and offset. Pieces longer than the capacity are an error.

    `pieces` should be a written table: it is read three times. Ranks within a length are made from
    blocks of rows, so that a common length isn't ranked by one task.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if histogram and max(histogram) > capacity:
        raise ValueError(f"a piece has {max(histogram)} tokens, a sequence holds {capacity}")
    places, used, sequence = [], Counter(), 0
    for count, lengths in fill_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    n_blocks = 1 + sum(histogram.values()) // block_rows
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("ids_crc32", "start", "doc_id"),
                                                 F.lit(n_blocks)))
    # Few rows: one for each length and block.
    first = (blocked.groupBy("length", "_block").agg(F.count("*").alias("n"))
             .select("length", "_block", (F.sum("n").over(
                 Window.partitionBy("length").orderBy("_block")) - F.col("n")).alias("_first")))
    rank = F.row_number().over(Window.partitionBy("length", "_block").orderBy("doc_id", "piece"))
    ranked = (blocked.join(first, ["length", "_block"])
              .withColumn("_rank", F.col("_first") + rank - 1))
    # One row per length with its runs of ranks; their number depends on the histogram alone.
    runs = (spark.createDataFrame(places, "length long, at long, sequence long, offset long")
            .groupBy("length").agg(F.array_sort(F.collect_list(
                F.struct("at", "sequence", "offset"))).alias("_runs")))
    find = _run_of("_runs", "_rank")
    return (ranked.join(F.broadcast(runs), "length").withColumn("_run", find)
            .withColumn("sequence_id", F.col("_run.sequence") + F.col("_rank") - F.col("_run.at"))
            .withColumn("offset", F.col("_run.offset"))
            .select(*pieces.columns, "sequence_id", "offset"))


def _run_of(runs: str, rank: str):
    return F.get(F.filter(runs, lambda r, i: (r["at"] <= F.col(rank)) & F.coalesce(
        F.get(runs, i + 1)["at"] > F.col(rank), F.lit(True))), F.lit(0))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Every document's pieces with their places in sequences of at most `capacity` tokens."""
    return place_pieces(stored(tokenize(docs, tokenizer, capacity)), capacity)


def sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The packed training sequences: sequence_id, ids, doc_ids (one per piece, in order).

    Repeated rows and rows with a NULL doc_id are placed like any other.
    """
    full = place_pieces(stored(tokenize(docs, tokenizer, capacity, with_ids=True)), capacity)
    return (full.groupBy("sequence_id")
            .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("x"))
            .select("sequence_id", F.flatten("x.ids").alias("ids"), F.col("x.doc_id").alias("doc_ids")))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2,048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file())
