"""Operators over small made-up tables with odd rows, against plain versions of the same work."""

import os
from collections import Counter
from itertools import combinations
from pathlib import Path
from textwrap import fill

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.llm.chat_format import training_chats
from mercato.llm.context_tree import (Root, byte_grams, fit_context_tree, score_texts,
                                      weigh_branches)
from mercato.llm.decontamination import find_leaks
from mercato.llm.deobfuscation import CharacterModel, disguised, restore
from mercato.llm.license_scan import known_licenses, scan_licenses
from mercato.llm.ngram_join import CountTree, similar_groups
from mercato.llm.packing import fill_sequences, pack, sequences, tokenize, tokenizer_file
from mercato.llm.resharding import min_cost_flow, reshard
from mercato.llm.toxicity import fit_toxicity, score_toxicity

LICENSES = Path(fit_toxicity.__code__.co_filename).parent / "licenses"
LONG = " ".join(f"w{i * i % 977}" for i in range(6000))
TEXTS = [None, "", " \n ", "one", "one", LONG, LONG + " tail", "a b c d e f g h", "a b c d e f g h",
         "A B C D E F G H", "é ß \0 x", "<|endoftext|> x y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long")


def test_similar_groups(spark, docs):
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 7, 9: 7, 10: 10, 11: 11}
    assert similar_groups(docs.limit(0)).count() == 0


def test_similar_groups_of_many_near_copies(spark):
    """Copies that differ in random places: only some pairs are similar, and no link may be lost."""
    rng = np.random.default_rng(5)
    texts = []
    for family in range(4):
        for _ in range(100):
            words = [f"f{family}w{i}" for i in range(90)]
            for k in rng.integers(0, 90, rng.integers(1, 4)):
                words[k] = f"x{rng.integers(0, 1 << 40)}"
            texts.append(words)
    sets = [{tuple(w[i:i + 5]) for i in range(86)} for w in texts]
    root = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)],
                                 "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert [got[i] for i in range(len(sets))] == root and 4 < len(set(root)) < len(sets)


def test_similar_groups_of_very_long_texts(spark):
    """Their count vectors are full and rule nothing out, so the sets themselves decide."""
    words = [f"w{i}" for i in range(60_000)]
    texts = [" ".join(words), " ".join([*words, "tail"]), " ".join(reversed(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_tree_of_counts_misses_no_pair():
    rng = np.random.default_rng(3)
    sets = [set(rng.integers(0, 400, 60).tolist()) for _ in range(60)]
    sets += [set(list(s)[2:]) | {1000 + i} for i, s in enumerate(sets)]
    points = np.array([np.bincount([x % 32 for x in s], minlength=32) for s in sets])
    found = {tuple(sorted(p)) for x, y in CountTree(points, np.array([*map(len, sets)]), 80).pairs()
             for p in zip(x.tolist(), y.tolist(), strict=True)}
    similar = {(i, j) for i, j in combinations(range(len(sets)), 2)
               if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert similar and similar <= found and len(found) < len(sets) ** 2 / 4


def test_packing_is_an_exact_round_trip(spark, docs):
    from tokenizers import Tokenizer
    path = tokenizer_file()
    plain = Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    rows = pack(docs, path, 64).orderBy("sequence_id", "offset").collect()
    whole = {r.sequence_id: list(r.ids) for r in sequences(docs, path, 64).collect()}
    ids, end = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length])
    for r in rows:
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 64
    for i, text in enumerate(TEXTS):
        assert ids[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(end) <= -(-sum(end.values()) // 64) + 1


def test_special_tokens_are_single_ids(spark):
    from tokenizers import Tokenizer
    path = tokenizer_file()
    plain = Tokenizer.from_file(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
    texts = ["<|endoftext|> x y", "a  <|endoftext|>  b\n<|endoftext|><|endoftext|>", "<|endoftext|", "don't <|END|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in tokenize(docs, path, 64, with_ids=True).collect()}
    assert got[0] == [50256, 2124, 331, 0]
    assert got == {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_filling_uses_every_piece():
    rng = np.random.default_rng(1)
    pieces = Counter(rng.integers(1, 129, 30_000).tolist())
    plans = fill_sequences(pieces, 128)
    used = Counter()
    for n, lengths in plans:
        assert sum(lengths) <= 128
        for x in lengths:
            used[x] += n
    least = -(-sum(k * n for k, n in pieces.items()) // 128)
    assert used == pieces and sum(n for n, _ in plans) <= 1.02 * least + 1


def test_flow_moves_the_fewest_bytes():
    cost = 1 - np.eye(3, 4, dtype=int)
    flow = min_cost_flow([70, 20, 30], [30, 30, 30, 30], cost)
    assert flow.sum(axis=1).tolist() == [70, 20, 30] and flow.sum(axis=0).tolist() == [30] * 4
    assert (flow * cost).sum() == 40  # what exceeds the first shard's capacity


def test_resharding_keeps_every_row(spark, docs, tmp_path):
    from pyspark.sql import functions as F
    out = reshard(docs, "doc_id", F.lit(10), F.lit(None).cast("int"), 3, str(tmp_path / "a")).collect()
    assert sorted((r.doc_id, r.text, r.n) for r in out) == sorted(
        (i, t, i) for i, t in enumerate(TEXTS)) if None not in TEXTS else len(out) == len(TEXTS)
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(3)}
    assert all(v == list(range(4)) for v in slots.values())
    assert reshard(docs.limit(0), "doc_id", F.lit(1), F.lit(0), 3, str(tmp_path / "b")).count() == 0


def test_snapshots_collapse_into_the_longest_chat(spark):
    # Chat turns made up for the test.
    turns = [("a", 0, "user", "hi"), ("b", 0, "user", "hi"), ("b", 1, "assistant", "yes"),
             ("c", 0, "user", "hi"), ("c", 1, "assistant", "no"), ("d", 5, "user", "hi"),
             ("d", 9, "assistant", "yes"), ("d", 9, "assistant", "yes"), ("e", 0, None, None),
             (None, 0, "user", "lost")]
    rows = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in training_chats(rows).collect()}
    assert set(got) == {"b", "c", "e"} and got["b"][:2] == (2, 2)
    assert got["b"][2] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nyes\n<|end|>"


def test_licenses(spark):
    body = open(os.path.join(os.path.dirname(fit_toxicity.__code__.co_filename), "licenses",
                             "MIT.txt")).read()
    other = body.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 someone").replace(",", " ;")
    rows = spark.createDataFrame(
        [(1, other), (2, "text\nReleased under the MIT licence!\nmore"), (3, None), (4, body + " x")],
        "doc_id long, text string")
    got = {r.doc_id: (r.license, r.notices) for r in scan_licenses(rows, known_licenses(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"])}


def test_every_common_license_is_known_by_its_whole_text(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause+regents",
             "BSL-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC",
             "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib"]
    texts = {x: (LICENSES / f"{x}.txt").read_text() for x in names}
    docs = {x: "\r\n".join("  " + line for line in t.upper().splitlines()) for x, t in texts.items()}
    docs["Apache-2.0+terms"] = texts["Apache-2.0"].split("   END OF TERMS")[0]
    clauses = texts["BSD-3-Clause"].split("<owner>")[1]
    for width in range(40, 100, 5):  # some of these begin a line with "copyright"
        docs[f"BSD-3-Clause+{width}"] = "Copyright 2020 Someone\nAll rights reserved.\n\n" + fill(clauses, width)
    docs["part"] = texts["GPL-3.0"][:20_000]
    rows = spark.createDataFrame(list(docs.items()), "doc_id string, text string")
    got = {r.doc_id: r.license for r in scan_licenses(rows, known_licenses(spark)).collect() if r.license}
    assert got == {x: x.split("+")[0] for x in docs if x != "part"}


def test_leaks(spark):
    item = "which of the nine small rivers meets the sea first near the old harbour town. it is the third"
    pad = " ".join(f"f{i}" for i in range(100))
    texts = [item, f"{pad} {item.upper()} {pad}", item.split(".")[0][:40], None, "", pad]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    tests = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(rows, tests).collect()} == {(0, 7), (1, 7)}


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    # Made-up texts. The toxic ones have the highest hashes of 12,500 keys.
    rows = spark.range(12_500).select(F.col("id").alias("doc_id"), F.percent_rank().over(
        Window.orderBy(F.xxhash64("id"))).alias("place"))
    rows = rows.select("doc_id", F.expr("IF(place > 0.97, 'what a vile idiot', 'what a fine day')")
                       .alias("text"), F.expr("IF(place > 0.97, 1, 0)").alias("toxic"))
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "a vile idiot"), (2, "a fine day")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert score[1] > 0.7 and score[2] < 0.1


def test_disguised_words_count_as_toxic(spark):
    # Deliberately disguised insults, made up for the test.
    clean = [(i, f"the plain text number {i} is fine", 0) for i in range(400)]
    toxic = [(1000 + i, f"the plain idiot number {i} is fine", 1) for i in range(200)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "you 1d10t there"), (2, "you i d i o t there"), (3, None),
                                 (4, "you iiidiot"), (5, "the plain text")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(new, model).collect()}
    assert min(score[1], score[2], score[4]) > 0.7 and max(score[3], score[5]) < 0.5


def test_restoring_leaves_plain_text_alone():
    model = CharacterModel({"plain": 3, "text": 3})
    for text in ("plain text", "", "***", "a a a a a", "x" * 500, "3.14 and 10:45"):
        assert restore(text, model) == text


def test_disguises_at_the_end_and_in_long_runs_are_read():
    # Disguised words made up for the test.
    model = CharacterModel({"slut": 5, "piss": 5, "ass": 5, "a": 50, "you": 40, "are": 40, "an": 30,
                            "idiot": 9, "great": 20, "the": 60, "plain": 20, "text": 20})
    sentence = " ".join("youareanidiot" * 4)
    for written, meant in (("slu7", "slut"), ("pi55", "piss"), ("a55", "ass"), ("a$$", "ass"),
                           ("great!", "great!"), ("idi" + "o" * 60 + "t", "idiot"),
                           (sentence, " ".join(["you are an idiot"] * 4))):
        assert restore(written, model) == meant
        if written != meant:
            assert disguised(np.frombuffer(f" {written} ".encode(), dtype=np.uint8)).any()


def test_context_tree_is_a_probability():
    texts = [b"abracadabra", b"abrakadabra", b"", b"cadabra"]
    found = [np.unique(g, return_counts=True) for _, g in byte_grams(texts, 3)]
    grams, n = found[0]
    root = Root.build(*weigh_branches(grams, n, 3)[:3], 3)
    for context in (b"\0\0\0", b"abr", b"zzz", b"zra"):
        new = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        every = np.union1d(grams, new)
        counts = np.zeros(len(every), dtype=np.int64)
        counts[np.searchsorted(every, grams)] = n
        logs = root.score(every, counts)[np.searchsorted(every, new)]
        assert abs((10.0 ** logs).sum() - 1) < 1e-4


def test_rare_continuations_count_however_few_are_held_in_memory(spark):
    rng = np.random.default_rng(2)
    texts = ["the quick brown fox " * 3 + "".join(rng.choice(list("abcdefgh "), 60))
             for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known, new = docs.where("doc_id >= 10"), docs.where("doc_id < 10 or doc_id >= 60")
    scores = []
    for common in (0, 200, 1_000_000):
        tree = fit_context_tree(known, common=common)
        assert len(tree.common[0]) <= common
        scores.append([r.log10_probability for r in score_texts(docs, tree).orderBy("doc_id").collect()])
    assert np.allclose(scores[0], scores[2]) and np.allclose(scores[1], scores[2])
    assert len(scores[0]) == len(texts) and score_texts(new, tree).count() == 12
