"""Exact token counts of texts under a published tokenizer, by table lookup.

The lengths of frequent chunks (see `chunks`) are taken from a bounded sample and broadcast as one
small table. Every other chunk is encoded once by the tokenizer library and kept in a cache of its
worker. Each text is counted where it is read: nothing but the sample's commonest chunks moves.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.chunks import END_OF_TEXT, ChunkCache, chunk_encoder
from tabula.llm.storage import table

SAMPLE_FILES, SAMPLE_ROWS, CHUNKS_PER_TASK, FREQUENT = 16, 4000, 8192, 65536


def frequent_chunks(sample: DataFrame, ranks_path: str) -> dict[str, int]:
    """Token counts of the commonest chunks in ``sample``, which must be small (a few thousand
    texts). They only save work: counts are the same whatever the sample holds."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(c for c in (text or "").split(" ")[1:] if c and not c[0].isspace())
        top = seen.most_common(CHUNKS_PER_TASK)
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["chunk", "n"])

    total: Counter = Counter()
    for row in sample.select("text").mapInArrow(common, "chunk string, n long").collect():
        total[row["chunk"]] += row["n"]
    encode = chunk_encoder(ranks_path)
    return {chunk: len(encode(" " + chunk)) for chunk, _ in total.most_common(FREQUENT)}


def token_counts(documents: DataFrame, ranks_path: str, frequent: dict[str, int], limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` for every row of ``documents``.

    Tokens are those of the byte-level BPE in ``ranks_path`` for the whole text, with none added; the
    vocabulary's special string inside a text counts as its one token. A null text is empty and has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_encoder(ranks_path)
        lengths = ChunkCache(lambda chunk: len(encode(chunk)), shared.value)
        for batch in batches:
            counts = []
            for text in batch.column("text").to_pylist():
                parts = (text or "").split(END_OF_TEXT)
                counts.append(sum(sum(lengths.of(part)) for part in parts) + len(parts) - 1)
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with those over 512 tokens marked."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = table(spark, data_dir, "documents")
    files = sorted(documents.inputFiles())
    some = spark.read.schema(documents.schema).parquet(*files[:: -(-len(files) // SAMPLE_FILES)])
    sample = some.sample(min(1.0, SAMPLE_ROWS / max(1, some.count())), seed=1)
    return token_counts(documents, path, frequent_chunks(sample, path))
