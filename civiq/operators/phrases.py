"""Phrases of consecutive words in texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but letters, combining marks, decimal digits and Unicode white space ends a phrase.
_BREAKS = r"(?U)[^\p{L}\p{M}\p{Nd}\s]+"


def word_phrases(text: Column, width: int = 3) -> Column:
    """The distinct phrases of ``width`` words with only white space between them, lower-cased.

    Words are written with single spaces between them; phrases may overlap. Null for a null text.
    """
    def phrases(part: Column) -> Column:
        words = F.array_remove(F.split(part, r"(?U)\s+"), "")
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.slice(words, i, width))

    found = F.flatten(F.transform(F.split(F.lower(text), _BREAKS), phrases))
    whole = F.filter(found, lambda words: F.size(words) == width)
    return F.array_distinct(F.transform(whole, lambda words: F.array_join(words, " ")))
