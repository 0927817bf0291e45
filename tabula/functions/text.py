"""Word lists from raw text.

Words are the text split on single space characters with empty strings removed: no case folding,
punctuation stripping or Unicode normalisation, so ``Great`` and ``great.`` stay different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Split on ' ' and drop empty strings. An empty text gives an empty list, NULL stays NULL."""
    return F.array_remove(F.split(text, " ", -1), "")


def word_count(text: Column) -> Column:
    """Number of words of ``words(text)``."""
    return F.size(words(text))
