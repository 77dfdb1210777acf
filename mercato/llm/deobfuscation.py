"""Read disguised words: digits and signs for letters, spaced-out letters, repeated letters.

Each written character may stand for several letters, or for none between spaced letters. These
choices form a lattice; Viterbi decoding picks the path that is most probable under a character
model of real words and the costs of each disguise.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t",
              "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
              "*": "aeiou"}
SUBSTITUTE, REPEAT, DROP = -1.0, -0.5, -0.1
#: Signs that may follow a word without being part of it, and what leaving one out costs.
TRAILING = {"!": -0.1, "*": -0.1, "|": -0.1, "+": -0.5, "$": -5.0, "€": -5.0, "@": -5.0}

_DISGUISE = np.array([chr(b) in STANDS_FOR for b in range(256)])
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_SINGLE = re.compile(r"(?<!\S)\S(?:[ .\-_]\S){2,}(?!\S)")
_BETWEEN = re.compile(r"[\s.,;:?\"'()\[\]<>=/\\&#%-]|$")
#: What every disguised token has: a digit or sign that stands for a letter, or a letter three times.
_HINT = re.compile(rf"[{re.escape(''.join(STANDS_FOR))}]|([^\W\d_])\1\1")


class CharacterModel:
    """Trigrams of characters within words, interpolated with shorter contexts."""

    def __init__(self, counts: Mapping[str, int]):
        self.next: dict[str, Counter] = defaultdict(Counter)
        for word, n in counts.items():
            padded = "^^" + word + "$"
            for i in range(2, len(padded)):
                for k in (0, 1, 2):
                    self.next[padded[i - k:i]][padded[i]] += n
        self.total = {c: sum(x.values()) for c, x in self.next.items()}
        n_words = sum(counts.values())
        self.words = {word: math.log(n / n_words) for word, n in counts.items()}
        self.longest = max(map(len, counts), default=0)
        self.known: dict[tuple[str, str], float] = {}

    def log(self, context: str, letter: str) -> float:
        if (context, letter) not in self.known:
            p = 1e-4
            for k in (0, 1, 2):
                c = context[2 - k:]
                n = self.total.get(c, 0)
                p = (self.next[c][letter] + 5 * p) / (n + 5) if n else p
            self.known[context, letter] = math.log(p)
        return self.known[context, letter]


def decode(written: str, model: CharacterModel) -> tuple[str, float]:
    """The most probable word behind the written characters, and its log probability."""
    # A path's word is a chain of letters, last one first, so that long runs take linear time.
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    previous, lower = "", written.lower()
    end = len(lower.rstrip("".join(TRAILING)))
    for i, c in enumerate(lower):
        options = [(c, 0.0)] if c.isalpha() else []
        options += [(x, SUBSTITUTE) for x in STANDS_FOR.get(c, "")]
        drop = TRAILING[c] if i >= end else None if options else DROP
        grown: dict[str, tuple[float, tuple | None]] = {}
        for context, (score, word) in paths.items():
            steps = [(context[1] + x, score + cost + model.log(context, x), (word, x))
                     for x, cost in options]
            if c == previous and word:
                steps.append((context, score + REPEAT, word))
            if drop is not None:
                steps.append((context, score + drop, word))
            for state, worth, text in steps:
                if state not in grown or worth > grown[state][0]:
                    grown[state] = worth, text
        paths, previous = grown, c
    best, word = max(((score + model.log(context, "$"), word)
                      for context, (score, word) in paths.items()), key=lambda x: x[0])
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters)), best


def split_words(run: str, worth: float, model: CharacterModel) -> str:
    """The run as known words with spaces, if that is more probable than one word of this worth."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        best.append(max((best[k][0] + model.words.get(run[k:end], -math.inf), k)
                        for k in range(max(0, end - max(1, model.longest)), end)))
    if best[-1][0] <= worth:
        return run
    words, end = [], len(run)
    while end:
        words.append(run[best[end][1]:end])
        end = best[end][1]
    return " ".join(reversed(words))


def disguised(data: np.ndarray) -> np.ndarray:
    """Byte places that hint at a disguise: a sign or digit beside a letter, one letter three times,
    or letters that stand alone one after another."""
    letter = _LETTER[data]
    out = np.zeros(len(data), dtype=bool)
    sign = _DISGUISE[data]
    out[:-1] = (sign[:-1] & letter[1:]) | (letter[:-1] & sign[1:])
    out[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    gap = (data == 32) | (data == 45) | (data == 46) | (data == 95)
    out[4:] |= gap[:-4] & ~gap[1:-3] & gap[2:-2] & ~gap[3:-1] & gap[4:]
    return out


def restore(text: str, model: CharacterModel, known: dict[str, str] | None = None) -> str:
    """The text with disguised words replaced by what they stand for; other words stay as written."""
    known = {} if known is None else known

    def read(written: str, spaced: bool = False) -> str:
        key = " " + written if spaced else written
        if key not in known:
            if len(known) > 200_000:
                known.clear()
            word, worth = decode(written, model)
            known[key] = split_words(word, worth, model) if spaced else word
        return known[key]

    def spaced(m: re.Match) -> str:
        letters = re.sub(r"[ .\-_]", "", m[0])
        return read(letters, True) if len(set(letters)) > 1 and any(map(str.isalpha, letters)) else m[0]

    def token(written: str) -> str:
        if len(set(written)) == 1 or not any(map(str.isalpha, written)):
            return written  # one letter over and over isn't a word
        core = written.rstrip("".join(TRAILING))
        odd = any(c in STANDS_FOR for c in core) or re.search(r"([^\W\d_])\1\1", core)
        plain = read(core) if odd else core
        if core == written:
            return plain
        whole = read(written)
        return plain + written[len(core):] if whole == plain.lower() else whole

    text, parts, done = _SINGLE.sub(spaced, text), [], 0
    for hint in _HINT.finditer(text):
        start = hint.start()
        if start < done:
            continue  # in a token that was read already
        while start > done and not _BETWEEN.match(text[start - 1]):
            start -= 1
        end = _BETWEEN.search(text, hint.end()).start()
        parts += [text[done:start], token(text[start:end])]
        done = end
    return "".join(parts) + text[done:]
