"""Repairs of made-up conversations against a plain search over all edits."""

import heapq
import re
from hashlib import md5, sha256
from random import Random

from mercato.llm.conversation_repair import plan_repairs, repair_report, repaired_turns

ZEROS = dict(gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="",
             repaired_sha256=sha256(b"").hexdigest())


def plainly(rows):
    """The report of one conversation's (turn, role, text), by shortest path."""
    rows = sorted(((t, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).digest()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else
                      "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    report = {k: faults.count(k) for k in ("blank", "duplicate", "truncated")}
    report["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    report["illegal"] = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au")
                            for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            digest = sha256("\n".join(out).encode()).hexdigest()
            return report | dict(cost=cost, audit=audit, repaired_sha256=digest)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        due = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        ways = [(3, "I", i, r, r + ":") for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, out))
            if faults[i] in (None, "truncated"):
                more = 3 * (faults[i] == "truncated")
                ways += [(3 + more, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
                ways.append((more, "K", i + 1, role, f"{role}:{text}"))
        for price, letter, after, role, line in ways:
            if role[:1] and role[0] in due:
                heapq.heappush(heap, (cost + price, audit + letter, after, roles + role[0],
                                      (*out, line)))


def test_repairs_equal_a_plain_search(spark):
    rng, rows = Random(3), []
    for conv in range(300):  # invented turns with every fault, ties and NULLs
        for _ in range(rng.choice((1, 2, 5, 12))):
            rows.append((conv, rng.choice((None, *range(9))),
                         rng.choice(("system", "user", "user", "assistant", "assistant", "tool", "", None)),
                         rng.choice(("Yes.", "No!", "Why?  ", "and then", " \n", "", None, "ß. é"))))
    rows += [(900, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(3000)]
    rows.append((None, 1, "user", "No conversation."))
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    named = spark.createDataFrame([(900,), (901,), (901,), (None,)], "conv_id long")
    got = {r.conv_id: r.asDict() for r in repair_report(turns.repartition(5), named).collect()}
    want = {c: plainly([r[1:] for r in rows if r[0] == c]) for c in range(300)}
    want |= {900: plainly([r[1:] for r in rows if r[0] == 900]), 901: ZEROS}
    assert got == {c: {"conv_id": c, **w} for c, w in want.items()}


def test_mended_turns_follow_the_grammar(spark):
    turns = spark.createDataFrame([("a", 1, "assistant", "Hello."), ("b", 1, "user", " ")],
                                  "conv_id string, turn int, role string, text string")
    mended = repaired_turns(turns, plan_repairs(turns)).collect()
    assert [tuple(r) for r in mended] == [("a", 0, "user", ""), ("a", 1, "assistant", "Hello.")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none).count() == 0
