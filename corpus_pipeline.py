"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, and is written as Parquet to the folder that
``spark.checkpoint.dir`` names before the next begins. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.decontamination import benchmark_leaks
from tabula.llm.line_dedup import dedup_lines
from tabula.llm.packing import pack
from tabula.llm.simhash import near_duplicate_groups
from tabula.llm.storage import stored, table
from tabula.llm.toxicity import fit_severity, labelled_sample, severities


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``rejected``. Rows without an id always stay."""
    ids = rejected.select("doc_id").distinct().alias("rejected")
    return docs.alias("docs").join(ids, F.col("docs.doc_id") == F.col("rejected.doc_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity is below a half."""
    model = fit_severity(*labelled_sample(docs, table(spark, sf_dir, "labels")))
    return _without(docs, severities(docs, model).where("toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that later documents repeat. One that had text and has none left
    goes. ``n_chars`` follows the text where there is such a column."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    blank = lambda text: F.coalesce(F.btrim(text), F.lit("")) == ""
    kept = dedup_lines(whole).where(~blank(F.col("text")) | blank(F.col("row.text")))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions, re-parameterised ones included."""
    return _without(docs, benchmark_leaks(docs, table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the ids of every piece of every document, and its place."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
