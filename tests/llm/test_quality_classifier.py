"""The quality classifier on made-up texts, good and poor ones."""

import numpy as np

from mercato.llm.quality_classifier import LOSS, fit_hinge, fit_quality, score_quality, text_grams


def test_texts_give_words_signs_and_pairs():
    text, grams = text_grams([b"", b"a b a b", "é é é ** !!".encode(), b"A B"])
    sets = [set(grams[text == k].tolist()) for k in range(4)]
    assert [len(x) for x in sets] == [0, 4, 7, 3] and sets[3] < sets[1]


def test_hinge_weights_are_the_best():
    rng = np.random.default_rng(2)
    values = rng.normal(size=12)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(150)]
    good = np.array([values[r].sum() + rng.normal() > 0.3 for r in rows])

    def price(w):
        x = np.r_[values, 1]
        margin = np.array([(w * x)[np.r_[r, 12]].sum() for r in rows])
        return w @ w / 2 + LOSS * np.maximum(0, 1 - np.where(good, 1, -1) * margin).sum()

    best = fit_hinge(rows, good, values, passes=3000)
    assert all(price(best) <= 1.001 * price(best + rng.normal(size=13) * s)
               for s in (0.001, 0.01, 0.1, 1) for _ in range(200))


def made_up(n, seed):
    """Every third text is poor: it shouts, or repeats one word."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in rng.integers(0, 300, 60)]
        if i % 3 == 0:
            words = [w + "!!" for w in words] if i % 2 else [words[0]] * 60
        rows.append((i, " ".join(words), "x"))
    return rows


def test_unseen_texts(spark):
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([*made_up(300, 1), (300, None, "x"), (301, "", "x")], schema)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] * 2 + [(301, None), (None, 1)],
                                   "doc_id long, quality long")
    model = fit_quality(docs, labels)
    others = spark.createDataFrame([*made_up(200, 2), (900, None, "x"), (900, None, "x"),
                                    (901, "w1 w2 " * 200_000, "x")], schema).repartition(3)
    scored = score_quality(others, model)
    got = [(r.doc_id, r.score) for r in scored.collect()]
    assert scored.columns == ["doc_id", "text", "score"] and len(got) == 203
    assert all((score >= 0.7) == (key % 3 > 0) for key, score in got if key < 200)
    assert all(0 <= score <= 1 for _, score in got)


def test_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame(made_up(5, 1), "doc_id long, text string, other string")
    alike = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    for labels, low, high in ((alike, 0.9, 1), (alike.limit(0), 0.5, 0.5)):
        scores = [r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()]
        assert len(scores) == 5 and all(low <= x <= high for x in scores)
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), alike)).count() == 0
