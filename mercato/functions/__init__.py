"""Column expressions used by the jobs; all run inside Spark's code generation."""

from mercato.functions.dates import month_end, seconds_between
from mercato.functions.text import fold_name, slug_to_words, words_to_slug

__all__ = ["month_end", "seconds_between",
           "fold_name", "slug_to_words", "words_to_slug"]
