"""Expressions over arrays that stay inside a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` uses it for every element
    of an array."""
    return F.transform(F.array(value), body)[0]


def tallies(words: Column) -> Column:
    """The different elements of an array as structs ``word, tf``, with how often each occurs."""

    def run_lengths(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
        starts = F.filter(placed, lambda x: (x["at"] == 0) | (F.get(ordered, x["at"] - 1) != x["word"]))

        def counted(runs: Column) -> Column:
            end = lambda k: F.coalesce(F.get(runs, k + 1)["at"], F.size(ordered))
            return F.transform(runs, lambda x, k: F.struct(x["word"].alias("word"), (end(k) - x["at"]).cast("bigint").alias("tf")))

        return let(starts, counted)

    return let(F.array_sort(words), run_lengths)
