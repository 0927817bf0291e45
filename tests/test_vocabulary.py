"""Word numbers and count vectors built by joins."""

from __future__ import annotations

import collections

from tabula.operators.vocabulary import count_vectors, numbered_words


def test_vectors_hold_the_counts_of_all_words(spark):
    texts = ["b a b", "", "c c c é", None, "a " * 500]
    docs = spark.createDataFrame([(i, t.split() if t is not None else None) for i, t in enumerate(texts)], "id long, words array<string>").repartition(3)
    vocabulary = numbered_words(docs)
    numbers = {r["index"]: r["word"] for r in vocabulary.collect()}
    assert numbers == dict(enumerate(["a", "b", "c", "é"]))
    got = {r["id"]: r["features"] for r in count_vectors(docs, vocabulary, "id").collect()}
    assert got.keys() == set(range(len(texts))) and {v.size for v in got.values()} == {4}
    for i, text in enumerate(texts):
        assert {numbers[k]: int(n) for k, n in zip(got[i].indices, got[i].values)} == collections.Counter((text or "").split())
