"""Hashes of the words of many texts at once, for use inside tasks.

Texts are joined into one array of UTF-8 bytes and worked on in blocks, so that memory does not
grow with the length of a text. A word's hash is a polynomial over its bytes, taken from running
sums, then mixed; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0xD1342543DE82EF95
_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z

#: Bytes of words: anything but ASCII white space, or letters, digits and non-ASCII characters.
NOT_SPACE = np.array([b not in (32, *range(9, 14)) for b in range(256)])
WORD_CHARACTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_hashes(data: np.ndarray, inside: np.ndarray, prefixes: Sequence[int]):
    """Word hashes, starts, and hashes of the words' first bytes (0 for shorter words)."""
    edge = np.zeros(len(data) + 2, dtype=bool)
    edge[1:-1] = inside[data]
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) < BLOCK else (
        _powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1))
    run = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=run[1:])
    before, back = run[start], down[start]
    heads = []
    for k in prefixes:
        far = np.minimum(start + k, len(data))
        heads.append(np.where(end >= far, mix((run[far] - before) * back + np.uint64(k)), 0))
    return mix((run[end] - before) * back), start, heads


def word_hashes(texts: Sequence[bytes], inside: np.ndarray = NOT_SPACE,
                prefixes: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashes of all words; where each text's words begin (one more entry than texts); prefix hashes.

    A-Z are taken as a-z. An empty text has no words.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    hashes, starts, heads, at = [], [], [], 0
    while at < len(data):
        end = min(at + BLOCK - 1, len(data))
        while end < len(data):  # end the block after a word
            gaps = np.flatnonzero(~inside[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK, len(data))
        h, s, p = _block_hashes(data[at:end], inside, prefixes)
        hashes.append(h)
        starts.append(s + at)
        heads.append(p)
        at = end
    start = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    whole = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
    return (whole, np.searchsorted(start, begins),
            [np.concatenate([p[k] for p in heads]) for k in range(len(prefixes))])


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; shorter texts give one run of all their words, if any."""
    n = len(hashes)
    if not n:
        return hashes
    size_used = min(size, n)
    out = np.full(n - size_used + 1, size_used, dtype=np.uint64)
    for k in range(size_used):
        out *= _ODD
        out += hashes[k:n - size_used + 1 + k]
        out = mix(out)
    return out


def texts_of(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; NULL is the empty text."""
    return [x or b"" for x in column.cast("large_binary").to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], column: int,
           limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
        for a, b in zip(starts, np.r_[starts[1:], len(part)], strict=True):
            yield batch.slice(int(a), int(b - a))


class Lookup:
    """Position of 64-bit numbers in a fixed set of them, -1 for others."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in `hashes`, positions in the set) of those that are in the set."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        if not len(at) or not len(self.keys):
            return at[:0], at[:0]
        k = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        hit = self.keys[k] == hashes[at]
        return at[hit], self.order[k[hit]]
