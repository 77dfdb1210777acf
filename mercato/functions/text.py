"""Text folding for place names and category slugs."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that fold to more than one letter, or that have no Unicode
# decomposition: sharp s, the ae and oe ligatures and the slashed o.
SPECIAL_FOLDS = {
    "ß": "ss", "ẞ": "SS",
    "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O",
}

# Unicode blocks holding accented Latin letters: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: each accented Latin letter
    whose canonical decomposition is an ASCII letter plus combining marks maps
    to that ASCII letter. Generated from the Unicode database."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            if ch in SPECIAL_FOLDS:
                continue
            d = unicodedata.normalize("NFD", ch)
            if (len(d) > 1 and d[0].isascii() and d[0].isalpha()
                    and all(unicodedata.combining(x) for x in d[1:])):
                src.append(ch)
                dst.append(d[0])
    return "".join(src), "".join(dst)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_latin_marks(c) -> Column:
    """Remove diacritics from Latin letters; other scripts pass unchanged."""
    src, dst = latin_fold_table()
    out = F.translate(_col(c), src, dst)
    for k, v in SPECIAL_FOLDS.items():
        out = F.regexp_replace(out, k, v)
    # Combining marks written as separate code points after a Latin letter.
    return F.regexp_replace(out, r"(?<=\p{IsLatin})\p{M}+", "")


def fold_name(c) -> Column:
    """Fold a place name so spelling variants compare equal.

    Diacritics are removed from Latin letters, then leading and trailing white
    space (tabs and line breaks included) is stripped, then the text is lower
    cased. Inner spaces stay. NULL stays NULL.
    """
    stripped = F.regexp_replace(strip_latin_marks(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(stripped)


def slug_to_words(c) -> Column:
    """``garden_tools`` to ``garden tools``."""
    return F.translate(_col(c), "_", " ")


def words_to_slug(c) -> Column:
    """``outils de jardin`` to ``outils_de_jardin``."""
    return F.translate(_col(c), " ", "_")
