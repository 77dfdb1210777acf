"""How few sequences packing needs, on mixes of lengths whose optimum is known."""

from collections import Counter

import numpy as np
import pytest

from mercato.llm.packing import fill_sequences, sequences, tokenizer_file


def cut_in_three(n):
    rng, pieces = np.random.default_rng(1), Counter()
    for a, b in rng.integers(550, 800, (n, 2)).tolist():
        pieces.update((a, b, 2048 - a - b))
    return pieces


@pytest.mark.parametrize("pieces, fewest, more", [
    ({900: 10_000, 600: 20_000, 574: 20_000}, 16_667, 0.001),
    ({900: 10, 600: 20, 574: 20}, 17, 0),
    ({1024: 7, 2048: 3}, 7, 0),
    ({2047: 5, 1: 5}, 5, 0),
    # 700 different lengths that only fit together in the right threes
    (cut_in_three(20_000), 20_000, 0.03),
], ids=["known", "few", "halves", "edges", "threes"])
def test_few_sequences_are_needed(pieces, fewest, more):
    plans = fill_sequences(dict(pieces), 2048)
    used = Counter()
    for count, lengths in plans:
        assert count > 0 and sum(lengths) <= 2048
        for x in lengths:
            used[x] += count
    assert used == Counter(pieces)
    assert sum(count for count, _ in plans) <= fewest * (1 + more)


def test_repeated_rows_and_null_keys_keep_their_tokens(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three four five")],
                                 "doc_id long, text string")
    rows = sequences(docs, tokenizer_file(), 64).collect()
    assert [len(r.ids) for r in rows] == [3 + 3 + 4] and Counter(rows[0].doc_ids) == {1: 2, None: 1}
    assert sequences(docs.limit(0), tokenizer_file(), 64).count() == 0
