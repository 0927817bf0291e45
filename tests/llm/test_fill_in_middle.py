"""Fill-in-the-middle texts against cutting every text with a regular expression."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabula.llm import fill_in_middle as fim


def test_rank_index_is_exact():
    rng = np.random.default_rng(2)
    steps = [rng.integers(1, 90, 5000), np.full(700, 60), rng.integers(1, 50_000, 50), np.full(300, 1), [2**40]]
    for offsets in (np.cumsum(np.concatenate(steps)), np.array([0]), np.array([0, 5])):
        index = fim.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all()
        assert np.abs(index.corrections.astype(int)).max() <= fim.ERROR + 1
    assert len(fim.RankIndex(np.arange(0, 60_000, 60)).first) == 1


def expected(doc_id: int, text: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    one, two = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_plain_cuts_and_give_back_the_text(spark):
    rng = random.Random(3)
    parts = ["\n", "\n\n", "a", "é中", "<", "P>", "S", "$1\\", "\r\n", "long line " * 30]
    texts = ["", None, "\n", "x", "a<P>b\n", "line\n" * 40_000, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("draws", F.lit(1))
    got = fim.fill_in_middle(frame.repartition(3), moved_percent=90)
    rows = got.withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], text)
        assert r["again"] == text


def test_null_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc")], "doc_id long, text string")
    one, two = fim.fill_in_middle(frame).collect()
    assert one == two and one["doc_id"] is None
    assert fim.fill_in_middle(frame.limit(0)).count() == 0
