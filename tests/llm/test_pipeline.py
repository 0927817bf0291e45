"""What the stages of the corpus pipeline keep and drop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LINE = "this line stands in several of the documents"


def test_repeated_lines_go_and_other_columns_stay(spark):
    rows = [(1, f"{LINE}\none", 9), (2, LINE, 9), (3, f"{LINE}\nthree", 9), (4, None, 9), (5, "", 9), (None, LINE, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn("had_text", F.lit("x")).withColumn("row", F.lit(1))
    got = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    kept = {r["doc_id"]: (r["text"], r["n_chars"], r["had_text"]) for r in got.collect()}
    whole = f"{LINE}\nthree"
    assert kept == {1: ("one", 3, "x"), 3: (whole, len(whole), "x"), 4: (None, None, "x"), 5: ("", 0, "x"), None: (LINE, len(LINE), "x")}


def test_one_of_each_group_of_copies_stays(spark):
    copy = " ".join(f"word{i}" for i in range(60))
    rows = [(3, copy), (7, copy), (8, "something else " * 9), (None, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rejected_id", F.lit(3))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 8, None}


def test_whole_pipeline_gives_full_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    sizes = {r["size"] for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("size")).collect()}
    assert sizes and all(0 < n <= 2048 and n & (n - 1) == 0 for n in sizes)
