"""Removing lines that repeat across documents, against levelled runs of line keys.

Each batch of documents adds one run: its distinct line keys, sorted, with the number of documents
and the largest document id that hold each. When a level has gathered ``fan_in`` runs they are merged
into one run of the next level, so the number of runs grows with the logarithm of the batches. A
batch then loses the lines it shares with the runs, except in the last document that holds them. The
runs stay in their folder, where the next delivery of documents meets them.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.arrays import let
from tabula.llm.expressions import LOWER, UPPER, trimmed
from tabula.llm.storage import stored, table
from tabula.session import fresh_dir
from tabula.sinks import CommittedBatches

KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """``line`` without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(trimmed(line), UPPER, LOWER)


def line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``position`` and the 128-bit hash of the key of every line whose
    key has at least ``min_chars`` characters."""
    lines = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(F.split("text", "\n"), line_key)).alias("position", "line"),
    ).where(F.char_length("line") >= min_chars)
    hashes = [F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")]
    return lines.select("doc_id", "text_hash", "position", *hashes)


class LineRuns:
    """Runs of line keys in a folder that outlives the job which wrote them.

    Batches are numbered 0, 1, 2, ... and each adds one run to level 0. Run ``i`` of level ``l`` covers the
    ``fan_in ** l`` batches from ``i * fan_in ** l`` on, so the number of batches alone tells which runs
    are in force. A batch or merge that is already stored is not stored again, and one that was cut off
    is made good when its run is next needed. Runs that went into a merge are left where they are.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 4):
        self.spark = spark
        self.path = path
        self.fan_in = fan_in

    def _level(self, level: int) -> CommittedBatches:
        return CommittedBatches(self.spark, posixpath.join(self.path, f"level-{level}"))

    def add(self, keys: DataFrame, batch: int) -> None:
        """The run of batch number ``batch`` from its line keys."""
        known = self._level(0).committed()
        if batch > len(known):
            raise ValueError(f"batch {batch} does not follow the {len(known)} stored ones")
        if batch not in known:
            counts = keys.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last_doc"))
            self._level(0).write(counts.sortWithinPartitions(*KEY), batch)

    def _run(self, level: int, number: int) -> DataFrame:
        """Run ``number`` of ``level``, merged from the level below if it isn't stored yet."""
        runs = self._level(level)
        if level and number not in runs.committed():
            below = [self._run(level - 1, number * self.fan_in + i) for i in range(self.fan_in)]
            runs.write(self._merged(below).sortWithinPartitions(*KEY), number)
        return runs.read(number)

    def in_force(self) -> list[DataFrame]:
        """The fewest runs that cover every batch once; merges levels that have become full."""
        batches, start, level = len(self._level(0).committed()), 0, 0
        while self.fan_in ** (level + 1) <= batches:
            level += 1
        runs = []
        while start < batches:
            size = self.fan_in**level
            if start + size <= batches:
                runs.append(self._run(level, start // size))
                start += size
            else:
                level -= 1
        return runs

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        both = reduce(DataFrame.unionByName, runs)
        return both.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def keys(self) -> DataFrame:
        """Every key with its documents and last document over all runs."""
        runs = self.in_force()
        return runs[0] if len(runs) == 1 else self._merged(runs)


def repeated_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, runs: LineRuns | None = None, delivery: int = 0, batches: int = 4
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``dropped`` (sorted line positions) of the documents that lose lines.

    A line goes when its key is in at least ``min_documents`` documents and another one with a larger
    id holds it too. How many documents hold a key is only known once every batch has added its run,
    so all runs are built before the first line goes. See `dedup_lines` for ``runs`` and ``delivery``.
    """
    spark = documents.sparkSession
    keys = stored(line_keys(documents, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line-keys", "batch")
    runs = runs or LineRuns(spark, fresh_dir(spark, "line-runs"))
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch), delivery * batches + batch)
    shared = runs.keys().where(F.col("documents") >= min_documents)
    lost = keys.join(shared, KEY).where("doc_id < last_doc")
    return lost.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted positions ``dropped``: the stretches between them."""

    def stretches(lines: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.coalesce(F.get(dropped, i - 1), F.lit(-1)) + 1
            return F.slice(lines, start + 1, F.coalesce(F.get(dropped, i), F.size(lines)) - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch)), "\n")

    return let(F.split(text, "\n"), stretches)


def _with_dropped(documents: DataFrame, lost: DataFrame) -> DataFrame:
    """``documents`` (as ``d``) beside the positions they lose (as ``l.dropped``, null for none)."""
    same = (F.col("d.doc_id") == F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_hash"))
    return documents.alias("d").join(lost.alias("l"), same, "left")


def dedup_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, runs: LineRuns | None = None, delivery: int = 0
) -> DataFrame:
    """``documents``, all columns, with repeated lines taken out of ``text`` (see `repeated_lines`).
    A document that loses its last line keeps an empty text. Null texts and null ids stay as they
    are; rows that repeat a whole document count as one.

    With ``runs``, ``documents`` is delivery number ``delivery`` (0, 1, 2, ...) of a growing corpus. Lines
    of all deliveries so far count, but only the new documents are read; they lose the same lines as if
    everything had come at once. A delivery given again adds nothing and is judged against all runs, which
    brings older documents up to date. A document belongs to one delivery, and ``min_chars`` must not
    change between them."""
    both = _with_dropped(documents, repeated_lines(documents, min_chars, min_documents, runs, delivery))
    text = F.when(F.col("l.dropped").isNull(), F.col("d.text")).otherwise(without_lines(F.col("d.text"), F.col("l.dropped")))
    return both.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the digest of the text that stays. Lines of
    20 characters or more in three documents or more stay only in the last of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    text, dropped = F.coalesce("d.text", F.lit("")), F.col("l.dropped")
    kept = F.when(dropped.isNull(), text).otherwise(without_lines(text, dropped))
    return _with_dropped(documents, repeated_lines(documents)).select(
        F.col("d.doc_id").alias("doc_id"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
