"""Word counts as sparse vectors for ``pyspark.ml``, with the vocabulary kept as a table.

``CountVectorizer`` gathers all words on the driver and sends them to every task. Here words are numbered
in a table, and each document's counts meet their numbers in a join; no list of words exists anywhere.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.operators.prep import position_numbers
from tabula.operators.text import term_frequencies
from tabula.session import fresh_dir

#: The first field of a stored vector: sparse.
SPARSE = 0


def numbered_words(docs: DataFrame, words: str = "words") -> DataFrame:
    """``word, index``: every distinct word with its place in alphabetical order, from 0."""
    distinct = docs.select(F.explode(words).alias("word")).where(F.col("word").isNotNull()).distinct()
    return position_numbers(distinct, ["word"], "seq").select("word", (F.col("seq") - 1).cast("int").alias("index"))


def count_vectors(docs: DataFrame, vocabulary: DataFrame, doc_id: str, words: str = "words", output: str = "features") -> DataFrame:
    """``doc_id, <output>``: the word counts of every row as a sparse vector over ``vocabulary`` (see
    `numbered_words`). The vectors are stored in the shared checkpoint folder, so that a fit that passes over
    them many times builds them once. Words outside the vocabulary are left out; ``doc_id`` must not repeat."""
    spark, size = docs.sparkSession, max(1, vocabulary.count())
    counts = term_frequencies(docs, doc_id, words).join(vocabulary, "word")
    held = counts.groupBy(doc_id).agg(F.array_sort(F.collect_list(F.struct("index", F.col("tf").cast("double").alias("tf")))).alias("held"))
    field = lambda name, kind: F.coalesce(F.transform("held", lambda x: x[name]), F.array().cast(f"array<{kind}>")).alias(name)
    vector = F.struct(F.lit(SPARSE).cast("byte").alias("type"), F.lit(size).alias("size"), field("index", "int").alias("indices"), field("tf", "double").alias("values"))
    path = fresh_dir(spark, "count-vectors")
    docs.select(doc_id).join(held, doc_id, "left").select(doc_id, vector.alias(output)).write.parquet(path)
    return spark.read.schema(T.StructType([docs.schema[doc_id], T.StructField(output, VectorUDT())])).parquet(path)
