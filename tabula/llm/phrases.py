"""Phrases that stand together more often than their parts would: collocations of two to four words.

Tasks give every run of words a Rabin-Karp fingerprint, read off prefix sums of a polynomial, and count
equal fingerprints. Only fingerprints, counts and a pointer to one occurrence are shuffled. Longer
phrases are counted where all pairs of words inside them are frequent, since no phrase is more
frequent than its parts. Fingerprints that are frequent over all tasks are then looked up in the texts
that they point to. Counts are added up by phrase, not by fingerprint, so a collision joins no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.blocks import text_blocks
from tabula.llm.storage import stored, table

LONGEST = 4
#: Bytes that end a piece of text, and those that only part words. A-Z are read as a-z.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
ONLY_BLANKS = bytes.maketrans(BREAKS + BLANKS, b" " * len(BREAKS + BLANKS))
KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)], KIND[list(BREAKS)] = 1, 2
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Bases of the two polynomials; odd, so that their powers can be divided out modulo 2^64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Text that a task takes apart at a time; its arrays take some 20 times as much.
BLOCK_BYTES = 1 << 23
#: 64-bit words of the filter of frequent pairs (8 MB), which is sent to every task.
FILTER_WORDS = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def polynomial_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Fingerprints, modulo 2^64, of the stretches ``values[start:end]``: differences of one prefix
    polynomial, divided by the power at which the stretch starts."""
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(values.astype(np.uint64) * _powers(base, len(values))[:-1], dtype=np.uint64)])
    return (prefix[ends] - prefix[starts]) * _powers(pow(base, -1, 2**64), len(values))[starts]


def _spread(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts in order: exact numbers for equal words, their hashes, the piece and the
    text they lie in, and where each text's words start."""

    number: np.ndarray
    hash: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    kind = np.concatenate([[2], KIND[data]])
    edge = np.diff((kind == 0).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = pa.py_buffer(data[kind[1:] == 0].tobytes())
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), letters]).dictionary_encode()
    distinct = coded.dictionary
    bounds = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1)
    spelt = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    hashes = _spread(polynomial_hashes(spelt.astype(np.uint64) + np.uint64(1), bounds[:-1], bounds[1:], BYTE_BASE))
    number = coded.indices.to_numpy(zero_copy_only=False)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    text = np.searchsorted(text_ends, starts, "right").astype(np.int32)
    piece = np.cumsum(kind[1:] == 2, dtype=np.int32)[starts]
    return Words(number, hashes[number], piece, text, np.searchsorted(text, np.arange(len(texts))))


def phrase_starts(words: Words, length: int) -> np.ndarray:
    """Where phrases of ``length`` words start: those that stay inside one piece."""
    last = len(words.piece) - length + 1
    return np.flatnonzero(words.piece[:last] == words.piece[length - 1 :]) if last > 0 else np.empty(0, np.int64)


def in_filter(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = (fingerprints >> np.uint64(6)) % np.uint64(len(bits))
    return (bits[slots] >> (fingerprints & np.uint64(63))) & np.uint64(1) == 1


COUNTS = "hash long, words int, n long, row long, place int"


def _counted(words: Words, starts: np.ndarray, length: int, prints: np.ndarray, group: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and one place of every fingerprint. Occurrences whose words or language differ from those at
    that place have only the fingerprint in common with it: they are counted again apart."""
    while len(starts):
        order = np.argsort(prints)
        starts, prints = starts[order], prints[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        times = np.diff(np.append(first, len(starts)))
        at, told = starts[first], np.repeat(starts[first], times)
        same = group[words.text[starts]] == group[words.text[told]]
        for k in range(length):
            same &= words.number[starts + k] == words.number[told + k]
        text, times = words.text[at], np.add.reduceat(same, first, dtype=np.int64)
        columns = [prints[first].view(np.int64), np.full(len(at), length, np.int32), times, rows[text], (at - words.first[text]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "words", "n", "row", "place"])
        starts, prints = starts[~same], prints[~same]


def phrase_counts(documents: DataFrame, lengths: range, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    """``hash``, ``words``, ``n`` and one place (``row``, ``place``) of the phrases of each task, by the
    ``lang`` of ``documents`` (``row``, ``lang``, ``text``). Length 0 counts all words of a language.
    With ``frequent_pairs``, phrases that hold any other pair of words are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, BLOCK_BYTES):
            words, held = split_words(texts), rows.column("row").to_numpy()
            coded = rows.column("lang").dictionary_encode()
            group, tongues = coded.indices.to_numpy(), [int.from_bytes(x.encode()[:64], "little") for x in coded.dictionary.to_pylist()]
            salt = _spread(np.array([x % (2**61 - 1) for x in tongues], np.uint64))[group] if len(group) else np.empty(0, np.uint64)
            every = np.arange(len(words.number))

            def prints(starts: np.ndarray, length: int) -> np.ndarray:
                return _spread(polynomial_hashes(words.hash, starts, starts + length, WORD_BASE) ^ salt[words.text[starts]])

            usable = None
            if shared.value is not None:
                pairs = phrase_starts(words, 2)
                usable = np.zeros(len(every) + LONGEST, bool)
                usable[pairs] = in_filter(prints(pairs, 2), shared.value)
            for length in lengths:
                starts = phrase_starts(words, length) if length else every
                if usable is not None:
                    starts = starts[np.logical_and.reduce([usable[starts + k] for k in range(length - 1)])]
                yield from _counted(words, starts, length, prints(starts, length), group, held)

    return documents.select("row", "lang", "text").mapInArrow(count, COUNTS)


def frequent(counts: DataFrame, least: int) -> DataFrame:
    """The rows of ``counts`` whose fingerprint occurs at least ``least`` times over all of them."""
    total = F.sum("n").over(Window.partitionBy("hash"))
    return counts.withColumn("total", total).where(F.col("total") >= least).drop("total")


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """The fingerprints of ``pairs`` as bits of a table of fixed size. The more there are, the more others
    pass as well; those are counted in vain and dropped afterwards."""
    slot = F.shiftrightunsigned("hash", 6) % FILTER_WORDS
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    held = pairs.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[held["slot"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_texts(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``n``: the phrases at the places of ``counts``, read in the texts of
    ``documents`` and added up by what they say."""
    places = counts.groupBy("row").agg(F.collect_list(F.struct("place", "words", "n")).alias("places"))  # at most one per word

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, BLOCK_BYTES):
            out = []
            places = rows.column("places")
            asked = zip(*(field.to_pylist() for field in places.flatten().flatten()))
            for lang, text, n in zip(rows.column("lang").to_pylist(), texts, places.value_lengths().to_pylist()):
                words = [w for w in text.lower().translate(ONLY_BLANKS).split(b" ") if w]
                out += [(lang, b" ".join(words[at : at + length]).decode(), length, times) for at, length, times in islice(asked, n)]
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["lang", "phrase", "words", "n"])

    found = documents.join(places, "row").select("lang", "text", "places").mapInArrow(read, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` (words with one space between them), ``words``, ``n`` of every phrase of up to
    four words with at least ``least`` occurrences in its language; the empty phrase of no words has the
    number of all words. Words are parted by spaces and tabs, A-Z in lower case; no phrase goes over
    punctuation or a line end. A null text is empty, a null ``lang`` is ``und``; rows that repeat
    another count again."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "phrase-texts")
    short = stored(frequent(phrase_counts(texts, range(3)), least), "short-phrases")
    pairs = pair_filter(short.where("words = 2"))
    long = frequent(phrase_counts(texts, range(3, LONGEST + 1), pairs), least)
    return phrase_texts(texts, short.unionByName(long)).where(F.col("n") >= least)


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(phrases: DataFrame, inside_percent: int = 80) -> DataFrame:
    """``lang``, ``phrase``, ``a`` (its count), ``l``, ``r``, ``score`` of the phrases of two words or more in
    the result of `frequent_phrases`.

    A phrase is cut in two where ``score`` = 2,000,000 a / (l + r), rounded down, is lowest (``l`` and ``r``
    count the parts; ties go to the shorter first part). Phrases with at least ``inside_percent`` of their
    occurrences inside one longer phrase are left out: that one says more.
    """
    long = phrases.where("words > 1").withColumn("w", F.split("phrase", " "))
    parts_of = lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _part(F.col("w"), i, n))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), parts_of))
    around = long.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    halves = lambda k: F.struct(k.alias("k"), _part(F.col("w"), F.lit(1), k).alias("left"), _part(F.col("w"), k + 1, F.col("words")).alias("right"))
    cut = F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), halves)).alias("cut")
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), cut).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    covered = F.expr(f"100 * cast(around as decimal(19,0)) >= {inside_percent} * cast(a as decimal(19,0))")
    return lowest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("around")


def best(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each ``lang`` by ``score``, ``a`` and ``phrase``, with their ``rank``. Parts of
    a language are ranked first, so that no task sorts all of it."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    some = some.where(F.col("rank") <= most).drop("part")
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language, among phrases with at least 30 occurrences."""
    phrases = stored(frequent_phrases(table(spark, data_dir, "documents")), "phrases")
    words = phrases.where("words = 0").select("lang", F.col("n"))
    top = best(collocations(phrases), 2000).join(F.broadcast(words), "lang")  # one row per language
    return top.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
