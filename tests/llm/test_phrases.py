"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabula.llm import phrases


def plain_counts(rows: list[tuple]) -> collections.Counter:
    counts: collections.Counter = collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").replace("A", "a")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang, ""] += len(words)
            counts.update((lang, " ".join(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def test_frequent_phrases_equal_plain_counts(spark):
    rng = random.Random(5)
    parts = ["a", "A", "b", "é", "中文", "x\x00", "\x1c", ",", ".", "\n", "\t", " "]
    rows = [(rng.choice(["en", "de", "", None]), " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", "solo"), (None, "a b " * 5000), *rows[:9]]
    frame = spark.createDataFrame(rows, "lang string, text string").withColumn("row", F.lit("clash")).repartition(5)
    got = {(r["lang"], r["phrase"]): r["n"] for r in phrases.frequent_phrases(frame, least=20).collect()}
    assert got == {k: n for k, n in plain_counts(rows).items() if n >= 20}


def test_no_phrases_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.frequent_phrases(empty).count() == 0


def test_phrases_with_one_fingerprint_are_counted_apart():
    words = phrases.split_words([b"a b. c d. a b. a b"])
    starts = phrases.phrase_starts(words, 2)
    same = np.zeros(len(starts), np.uint64)
    batches = list(phrases._counted(words, starts, 2, same, np.array([0]), np.array([7])))
    assert sorted(b.column("n").to_pylist() for b in batches) == [[1], [3]]
    assert sum(b.column("place").to_pylist() == [2] for b in batches) == 1


def test_fingerprints_do_not_depend_on_the_place():
    values = np.array([5, 6, 7, 5, 6, 7, 1], np.uint64)
    one, two, three = phrases.polynomial_hashes(values, np.array([0, 3, 1]), np.array([3, 6, 4]), phrases.WORD_BASE)
    assert one == two != three


def test_weakest_cut_and_covered_phrases(spark):
    counts = {"a": 100, "b": 50, "c": 40, "d": 2**62, "a b": 50, "b c": 30, "a b c": 30, "d d": 2**61}
    rows = [("en", p, len(p.split()), n) for p, n in counts.items()]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long"))
    got = {r["phrase"]: (r["a"], r["l"], r["r"], r["score"]) for r in found.collect()}
    # "b c" only occurs inside "a b c"; "a b" has 60% of its occurrences there.
    assert got == {"a b": (50, 100, 50, 666666), "a b c": (30, 100, 30, 461538), "d d": (2**61, 2**62, 2**62, 500000)}


def test_ranks_break_ties_by_count_then_bytes(spark):
    rows = [("en", "b b", 5, 9), ("en", "é a", 5, 9), ("en", "a z", 5, 9), ("en", "z z", 6, 9), ("de", "q q", 1, 1)]
    ranked = phrases.best(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3)
    assert sorted((r["lang"], r["rank"], r["phrase"]) for r in ranked.collect()) == [("de", 1, "q q"), ("en", 1, "z z"), ("en", 2, "a z"), ("en", 3, "b b")]
