"""Near-duplicate documents by SimHash: exact comparison of all fingerprints, tile by tile.

A document's 64-bit fingerprint has a bit set when it is set in more than half of its shingle
hashes. Distinct fingerprints are packed into tiles of equal population count; two tiles are
compared (exclusive-or and bit count) unless their population counts alone differ by more than the
radius. A tile pair reports a spanning forest of its links, not all of them, so a large group of
near copies costs no more rows than a small one.

The comparison is exhaustive: its work grows with the square of the distinct fingerprints, at about
a nanosecond a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.components import connected_components
from tabula.llm.storage import stored, table

SEED = 42
BLOCK = 1 << 16
PAIRS_PER_TASK, MOST_TASKS = 16, 20_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text: words are split at ASCII white space, A-Z lower-cased. A text
    with fewer words than a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, total, BLOCK):
        block = islice(shingles, min(BLOCK, total - start))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in block], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) of every row of ``documents``; a null text counts as empty."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(hash_texts, "doc_id long, fingerprint long")


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels after joining ``left[i]`` with ``right[i]``: each label hooks onto the
    smallest one it meets, then paths are shortened, until nothing changes."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        labels = parent[labels]


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int, strip: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs of ``left`` x ``right`` (uint64) that differ in at most
    ``max_bits`` bits, as two arrays of linked fingerprints."""
    values, labels = np.concatenate([left, right]), np.arange(len(left) + len(right))
    for start in range(0, len(left), strip):
        near = np.bitwise_count(left[start : start + strip, None] ^ right) <= max_bits
        if near.any():
            i, j = near.nonzero()
            labels = _merge(labels, i + start, j + len(left))
    linked = labels != np.arange(len(labels))
    return values[linked], values[labels[linked]]


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, tile_rows: int = 16384) -> DataFrame:
    """Links ``(a, b)`` between values of ``distinct`` (column ``fingerprint``, no repeats) that
    connect every two values within ``max_bits`` bits of each other, directly or over others."""
    ones = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    chunks = ones.groupBy("ones").agg(F.ceil(F.count("*") / tile_rows).alias("chunks"))  # 65 rows at most
    tiles = stored(
        ones.join(F.broadcast(chunks), "ones")
        .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), "chunks"))
        .groupBy("ones", "chunk")
        .agg(F.collect_list("fingerprint").alias("prints")),
        "simhash-tiles",
    )
    a, b = (tiles.select(F.col("ones").alias(f"{x}_ones"), F.col("chunk").alias(f"{x}_chunk")) for x in "ab")
    reach = a.withColumn("b_ones", F.explode(F.sequence("a_ones", F.col("a_ones") + max_bits)))
    pairs = reach.join(b, "b_ones").where("a_ones < b_ones or a_chunk <= b_chunk")
    for x in "ab":
        side = tiles.toDF(f"{x}_ones", f"{x}_chunk", f"{x}_prints")
        pairs = pairs.join(side, [f"{x}_ones", f"{x}_chunk"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a_prints, b_prints in zip(batch.column("a_prints"), batch.column("b_prints")):
                left, right = (np.asarray(x.values).view(np.uint64) for x in (a_prints, b_prints))
                links = tile_links(left, right, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

    # A pair is little to send and much to compare, so tasks are dealt by pairs, not by bytes.
    tasks = min(MOST_TASKS, 1 + tiles.count() ** 2 // PAIRS_PER_TASK)
    spread = pairs.repartition(tasks, "a_ones", "a_chunk", "b_ones", "b_chunk").select("a_prints", "b_prints")
    return spread.mapInArrow(compare, "a long, b long").where("a <> b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Texts without words share fingerprint 0 and are
    linked like any others. A null ``doc_id`` is kept and never names a component.
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    components = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    placed = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints of 4-word shingles within 4 bits."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
