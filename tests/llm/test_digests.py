"""Fingerprints of improbable features: exact entropies, and texts that stay or don't stay alike."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from tabula.llm import digests

RANK = np.arange(digests.LEVELS, dtype=np.int32)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_levels_follow_the_entropy_of_each_window():
    data = (prose(1, 30) + "a" * 40 + "ababab" * 9).encode()
    levels = digests.entropy_levels(np.frombuffer(data, np.uint8))
    width = digests.WINDOW
    assert len(levels) == len(data) - width + 1
    for i, level in enumerate(levels):
        counts = collections.Counter(data[i : i + width]).values()
        entropy = -sum(n / width * math.log2(n / width) for n in counts)
        assert level == pytest.approx((1 - entropy / math.log2(width)) * (digests.LEVELS - 1), abs=1.01)


def test_fingerprint_of_a_text_does_not_depend_on_its_neighbours():
    texts = [prose(i, n) for i, n in enumerate([300, 5, 1, 40, 3000, 60_000])]
    together = digests.chains([t.encode() for t in texts] + [b""], RANK)
    assert together == [digests.chains([t.encode()], RANK)[0] for t in texts] + [""]


@pytest.mark.parametrize("words", [6, 40, 400, 9000])
def test_edited_texts_stay_alike_and_others_do_not(words):
    text, other = prose(1, words), prose(2, words)
    edited = text[: len(text) * 3 // 4] + other[: len(text) // 4]
    one, two, three = digests.chains([x.encode() for x in (text, edited, other)], RANK)
    assert digests.chain_likeness(one, one) == 1
    assert 0.4 < digests.chain_likeness(one, two) < 1
    assert digests.chain_likeness(one, three) < 0.1
    assert digests.chain_likeness(one, "") == 0 and digests.chain_likeness("", "") == 1


def test_fingerprint_columns_take_the_place_of_texts(spark):
    rows = [(1, prose(1, 50), None, 9), (1, prose(1, 50), "", 9), (None, "", "x", 9), (4, None, prose(1, 50), 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint int")
    rank = digests.fit_rarity(frame)
    assert sorted(rank.tolist()) == list(range(digests.LEVELS))
    got = digests.fingerprints(frame, rank, fingerprint="text", second="other")
    assert got.columns == ["doc_id", "fingerprint", "second"]
    one, two, three, four = sorted(got.collect(), key=lambda r: (r["doc_id"] or 3, r["second"]))
    assert one["fingerprint"] == two["fingerprint"] == four["second"] != ""
    assert one["second"] == two["second"] == three["fingerprint"] == four["fingerprint"] == ""
    assert digests.fingerprints(frame.limit(0), digests.fit_rarity(frame.limit(0)), a="text").count() == 0
