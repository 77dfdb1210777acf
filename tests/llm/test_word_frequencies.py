"""The word-frequency score beside the context tree's, against a plain count."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import pytest

from mercato.llm.context_tree import document_likelihood


def test_base_score_is_a_plain_word_model(spark, tmp_path):
    texts = [None, "", "a b", "A  b\tc\n", "é a é", "a " * 5000, "x y z", "b", "b"] * 4
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x or "")
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", lower(x)), None] for i, x in enumerate(texts)}
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in tokens}
    known = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    n = sum(known.values())
    got = document_likelihood(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) and any(held_out.values())
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[r.doc_id], len(own), sum(t in known for t in own), n)
        assert r.base_score == pytest.approx(
            sum(log10((known[t] + 0.5) / (n + 0.5 * (len(known) + 1))) for t in own))
        assert r.score < 0
