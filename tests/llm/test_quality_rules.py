import re
from collections import Counter

from mercato.llm.quality_rules import FEATURES, learn_rules, rate_quality, text_statistics

# Deliberately odd texts, made up for the tests.
TEXTS = [None, "", " \n\t ", "a b", "a b c", "a b c a b c d", "a a a a a", "x y z\nx y z\n\nx y z",
         "# * é$ ÉA", "one two three four one two three", "w " * 3000, "l m n\x0bo\x0cp"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_counts(spark, small_dir):
    made = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs = made.union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = text_statistics(docs).collect()
    assert len(out) == len(texts)
    for r in out:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(texts[r.doc_id]), texts[r.doc_id]


def test_learned_rule_finds_the_planted_threshold(spark):
    rows = [(5.0, (i % 10) / 10, 0.0, 0.0, 1.0, 0.0, float(100 + i), int(i % 10 > 6), i % 3 == 0)
            for i in range(600)]
    labelled = spark.createDataFrame(rows, [*FEATURES, "poor", "pruning"])
    (rule,) = learn_rules(labelled)
    assert [(c.feature, c.below) for c in rule] == [("symbol_share", False)]
    assert 0.6 <= rule[0].value < 0.7


def test_documents_without_labels_are_judged_by_the_fixed_limits(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "short"), (3, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in rate_quality(docs, labels).collect()} == {
        1: True, 2: False, 3: False}
