"""Quality rules: short or repetitive texts, and lines that a host prints on very many documents.

Text statistics are worked out inside each row. Line frequencies move only hashes: every line's
normalised form is hashed, distinct documents are counted per host and hash, and each document gets the
positions of the lines that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.arrays import let
from tabula.llm.expressions import trimmed, words
from tabula.llm.line_dedup import without_lines
from tabula.llm.storage import stored, table

WINDOW = 5


def repeated_window_words(of: Column, width: int = WINDOW) -> Column:
    """How many of the words ``of`` (an array) lie in a run of ``width`` words that the array holds
    twice or more, first occurrences included."""

    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        step = lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(width), p - s["last"])).alias("n"))
        return F.aggregate(positions, start, step, lambda s: s["n"])

    def repeated(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(sorted_runs: Column) -> Column:
            same = lambda run, k: F.coalesce(F.get(sorted_runs, k)["h"] == run["h"], F.lit(False))
            twice = F.filter(sorted_runs, lambda run, k: same(run, k - 1) | same(run, k + 1))
            return F.sort_array(F.transform(twice, lambda run: run["i"]))

        return covered(let(placed, twins))

    def of_words(array: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(array) - width + 1), lambda i: F.xxhash64(F.slice(array, i, width)))
        return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))

    return F.when(F.size(of) < width, 0).otherwise(let(of, of_words)).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and counts of every text: words, characters in words, symbols, lines
    equal to an earlier one, words in repeated runs of five. A null text has none of them."""
    split = documents.select("doc_id", "text", words(F.col("text")).alias("words"))
    symbols = F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: trimmed(line) != "")
    return split.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )


def frequent_lines(documents: DataFrame, max_documents: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``dropped`` (sorted line positions), ``frequent_words``: the lines of each
    document that are found in more than ``max_documents`` documents of its ``source``, and their words.

    Lines are compared in lower case, without digits and outer white space. Rows that repeat a ``doc_id``
    count as one document, rows without one by their text. A null ``source`` is a host of its own.
    """
    line = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines = documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), line).where(trimmed(F.col("line")) != "").select(
        "doc_id",
        "source",
        "text_hash",
        "position",
        F.xxhash64(F.regexp_replace(F.lower(trimmed(F.col("line"))), "[0-9]+", "0")).alias("line_hash"),
        F.size(F.split(trimmed(F.col("line")), "[ \t-\r]+")).alias("line_words"),
    )
    lines = stored(lines, "host-lines")
    document = F.coalesce(F.col("doc_id").cast("long"), "text_hash")
    counts = lines.groupBy("source", "line_hash").agg(F.count_distinct(document).alias("documents"))
    frequent = counts.where(F.col("documents") > max_documents).select(F.col("source").alias("host"), F.col("line_hash").alias("hash"))
    found = lines.join(frequent, F.col("source").eqNullSafe(F.col("host")) & (F.col("line_hash") == F.col("hash")))
    held = found.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("position", "line_words"))).alias("held"))
    words = F.aggregate("held", F.lit(0), lambda n, x: n + x["line_words"])
    return held.select("doc_id", "text_hash", F.transform("held", lambda x: x["position"]).alias("dropped"), words.alias("frequent_words"))


def _of_document(frequent: DataFrame) -> tuple[DataFrame, Column]:
    """``frequent`` with names of its own, and what ties it to the rows ``d`` of the same documents."""
    lost = frequent.toDF("lost_id", "lost_hash", "dropped", "frequent_words").alias("l")
    return lost, F.col("d.doc_id").eqNullSafe(F.col("l.lost_id")) & F.col("d.text_hash").eqNullSafe(F.col("l.lost_hash"))


def without_frequent_lines(documents: DataFrame, max_documents: int = 100) -> DataFrame:
    """``documents``, all columns, with the lines taken out of ``text`` that its host prints on more than
    ``max_documents`` documents (see `frequent_lines`). Null texts stay null."""
    lost, same = _of_document(frequent_lines(documents, max_documents))
    own = [F.col(f"`{c}`") for c in documents.columns]
    rows = documents.select(F.struct(*own).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
    text = F.when(F.col("l.dropped").isNull(), F.col("d.row.text")).otherwise(without_lines(F.col("d.row.text"), F.col("l.dropped")))
    return rows.join(lost, same, "left").select(*[text.alias(c) if c == "text" else F.col(f"d.row.`{c}`") for c in documents.columns])


def quality_verdicts(
    documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_documents: int = 100, max_lost_percent: int = 50
) -> DataFrame:
    """The statistics of every document with ``base_failed``, ``frequent_words`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or too many in repeated runs. A text
    that passes loses its frequent lines (see `without_frequent_lines`) and is kept unless they held more
    than ``max_lost_percent`` of its words or leave fewer than ``min_words``. Every row has a verdict of its
    own; repeating rows changes none.
    """
    lost, same = _of_document(frequent_lines(documents, max_documents))
    both = text_statistics(documents).alias("d").join(lost, same, "left").withColumn("frequent_words", F.coalesce("frequent_words", F.lit(0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    depleted = (100 * F.col("frequent_words") > max_lost_percent * F.col("n_words")) | (F.col("n_words") - F.col("frequent_words") < min_words)
    return both.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted).drop("text_hash", "lost_id", "lost_hash", "dropped")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent_words"]
    return quality_verdicts(table(spark, data_dir, "documents")).select(*columns)
