"""Find faulty turns in logged conversations and mend each conversation at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Every turn becomes one symbol for its role and fault, so a conversation becomes a short text,
its signature. Signatures that end alike share those ends: each different ending is one node of an
automaton, built from the end, and the cheapest way to go on from it is worked out once per node and
place in the grammar, however many conversations have that ending.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
#: Cost of each edit, by its letter: delete a turn, insert an empty one, keep one, give it another
#: role. A truncated turn that stays costs TRUNCATED more.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3
#: Places in the grammar: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place after the turn that is due, and that turn's role.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LOST = "-"  # symbol of a turn that has to go; others are a role's initial, upper case if truncated

Node = tuple[tuple[int, str], ...]  # by place in the grammar: cost to go, letter of the next edit
END: Node = ((0, ""), (COSTS["I"] * 2, "I"), (COSTS["I"], "I"), (0, ""))


def node_before(symbol: str, after: Node) -> Node:
    """The automaton's node for an ending that begins with this symbol and goes on with `after`.

    Among equally cheap edits the first letter wins. Each letter leads to one place only, so the
    letters taken one by one make the least of all cheapest lists of edits.
    """
    own = []
    for place in range(4):
        options = [(COSTS["D"] + after[place][0], "D")]
        if symbol != LOST:
            more = TRUNCATED if symbol.isupper() else 0
            options.append((COSTS["R"] + more + after[DUE[place]][0], "R"))
            role = INITIALS.get(symbol.lower())
            if role == DUE[place] or role == SYSTEM and place == START:
                options.append((COSTS["K"] + more + after[role][0], "K"))
        own.append(min(options))
    # An inserted turn uses up no symbol; two in a row lead back to where they began.
    insert = COSTS["I"]
    user = min(own[USER], (insert + own[ASSISTANT][0], "I"))
    assistant = min(own[ASSISTANT], (insert + own[USER][0], "I"))
    return (min(own[START], (insert + user[0], "I")), min(own[SYSTEM], (insert + user[0], "I")),
            user, assistant)


def next_place(place: int, letter: str, symbol: str) -> int:
    """The place in the grammar after this edit."""
    if letter == "D":
        return place
    return INITIALS[symbol.lower()] if letter == "K" else DUE[place]


def cheapest_edits(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """(signature, cost, edits) of each. Sorted by their reversed text, no node is built twice.

    Only the nodes of the current signature's endings are held.
    """
    nodes, before = [END], ""
    for signature in signatures:
        turned = signature[::-1]
        del nodes[len(commonprefix([before, turned])) + 1:]
        for symbol in turned[len(nodes) - 1:]:
            nodes.append(node_before(symbol, nodes[-1]))
        place, at, letters = START, len(turned), []
        while letter := nodes[at][place][1]:
            letters.append(letter)
            place = next_place(place, letter, turned[at - 1] if at else "")
            at -= letter != "I"
        before = turned
        yield signature, nodes[-1][START][0], "".join(letters)


def _filled(turns: DataFrame) -> DataFrame:
    """The used columns. A NULL role or text counts as one space."""
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c)
                                             for c in ("role", "text")))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def conversation_faults(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, signature, gaps, blank, duplicate, truncated, illegal) of each conversation."""
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    rows = _filled(turns).select(
        "conv_id", "turn", "role", _digest("text").alias("digest"), (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"), F.lit(True).alias("real"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(F.col("cut"), "truncated"))
    # All that follows needs a conversation in one place; rows are small, and are read one by one.
    rows = (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", *_order())
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "real"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = first = last = previous = None
        symbols, turns, illegal = [], 0, 0
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

        def row() -> list:
            gaps = 0 if first is None else last - first + 1 - turns
            return [key, "".join(symbols), gaps, *counts.values(), illegal]

        for batch in batches:
            done = []
            for conv, turn, initial, found, real in zip(*(c.to_pylist() for c in batch.columns),
                                                        strict=True):
                if conv != key:
                    if key is not None:
                        done.append(row())
                    key, first, last, previous, symbols, turns, illegal = (
                        conv, None, None, None, [], 0, 0)
                    counts = dict.fromkeys(counts, 0)
                if not real:
                    continue
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                if found:
                    counts[found] += 1
                illegal += previous is not None and previous + initial not in ("su", "ua", "au")
                previous = initial
                symbol = initial if initial in INITIALS else "x"
                symbols.append(LOST if found in ("blank", "duplicate") else
                               symbol.upper() if found else symbol)
            symbols, kind = ["".join(symbols)], batch.column(0).type
            if done:
                yield _batch(done, names, kind)
        if key is not None:
            yield _batch([row()], names, kind)

    names = ["conv_id", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"]
    key_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"conv_id {key_type}, signature string, " + ", ".join(
        f"{x} long" for x in names[2:]))


def _batch(rows: Sequence, names: list[str], key: pa.DataType) -> pa.RecordBatch:
    """Rows, one at least, whose first column has the type `key`."""
    first, *others = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(first, key), *map(pa.array, others)], names=names)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest edits.

    `turns` has conv_id, turn, role and text; other columns are left alone. Turns are taken in the
    order of their number, NULL first, and where numbers repeat, by role and a digest of the text.
    A NULL role or text counts as one space. Conversations with a NULL conv_id are left out.

    - gaps: numbers missing between the first and the last
    - blank, duplicate, truncated: turns by their first fault: only white space, role and text seen
      earlier in the conversation, last character not one of . ! ?
    - illegal: neighbours whose roles may not follow each other
    - cost, audit: the cheapest edits, one letter each (see COSTS); among equally cheap ones the
      least in the order of ASCII. Blank and duplicate turns must go.

    Conversations named in `conversations` that have no turns get zeros and an empty audit.
    """
    if conversations is not None:
        conversations = conversations.where("conv_id IS NOT NULL")
    faults = stored(conversation_faults(turns.where("conv_id IS NOT NULL"), conversations))
    endings = (faults.select("signature").distinct()
               .repartitionByRange(F.reverse("signature"))
               .sortWithinPartitions(F.reverse("signature")))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = (x for batch in batches for x in batch.column(0).to_pylist())
        for rows in batched(cheapest_edits(signatures), 1000):
            yield _batch(rows, ["signature", "cost", "audit"], pa.string())

    plans = endings.mapInArrow(decide, "signature string, cost long, audit string")
    return faults.join(plans, "signature").drop("signature")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text) of the mended conversations, from what `plan_repairs` gives.

    A conversation's turns stand in one partition, in order; `place` counts them from 0.
    """
    texts = _filled(turns.where("conv_id IS NOT NULL")).withColumn("digest", _digest("text"))
    rows = (texts.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "role", "text", "audit"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, edits, at, place, count = None, "", 0, START, 0
        for batch in batches:
            out = []

            def add(role: str, text: str) -> None:
                nonlocal count
                out.append((key, count, role, text))
                count += 1

            def insert() -> None:
                nonlocal at, place
                while edits[at:at + 1] == "I":
                    at, place = at + 1, DUE[place]
                    add(ROLES[place], "")

            for conv, role, text, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    key, edits, at, place, count = conv, audit, 0, START, 0
                else:
                    letter, at = edits[at], at + 1
                    place = next_place(place, letter, role[:1])
                    if letter != "D":
                        add(role if letter == "K" else ROLES[place], text)
                insert()
            if out:
                yield _batch(out, ["conv_id", "place", "role", "text"], batch.column(0).type)

    key_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(mend, f"conv_id {key_type}, place long, role string, text string")


def repaired_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the frame that `repaired_turns` gives: the SHA-256 of each
    conversation's lines role:text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, sha256()
        for batch in batches:
            done = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = conv, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield _batch(done, ["conv_id", "repaired_sha256"], batch.column(0).type)
        if key is not None:
            yield _batch([(key, digest.hexdigest())], ["conv_id", "repaired_sha256"],
                         batch.column(0).type)

    key_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "role", "text").mapInArrow(
        read, f"conv_id {key_type}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What `plan_repairs` gives, with the digest of each mended conversation (of an empty text where
    no turn is left)."""
    plans = stored(plan_repairs(turns, conversations))
    digests = repaired_digests(repaired_turns(turns, plans))
    return plans.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
