"""Document fingerprints that stay alike when part of a text changes.

A text's features are its most improbable byte windows. A window's entropy says how improbable it is:
the rarer its entropy level among all windows of the corpus, the better it tells texts apart. A window
becomes a feature when it is the rarest of its neighbourhood often enough. Features are hashed into
Bloom filters of fixed load; a text has as many filters, in a chain, as its features fill. Two chains are
compared by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabula.llm.blocks import text_blocks

#: Bytes in a window, and windows in a neighbourhood.
WINDOW = 32
#: Of its neighbourhoods, a feature is the rarest window of at least this many.
POPULAR = WINDOW // 4
#: Shorter texts have no neighbourhoods to speak of: all of their windows of ``SHORT_WINDOW`` bytes count.
SHORT, SHORT_WINDOW = 4 * WINDOW, 8
#: Windows of lower entropy (bits a byte) are runs of few characters: they are taken last.
WEAK_BITS = 2.0
LEVELS = 1024
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Texts are searched in stretches of at most this many bytes, which bounds a task's arrays.
STRETCH = 1 << 18
#: Rows whose texts a task holds at a time.
ROWS = 1024

#: What the n-th equal byte adds to the sum of n log n over a window, in whole numbers.
GAIN = np.concatenate([[0], np.diff(np.rint([65536 * n * np.log2(max(n, 1)) for n in range(WINDOW + 1)]))]).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of every window of ``data`` (bytes), from 0 for the highest entropy to ``LEVELS`` - 1."""
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    order = np.cumsum(GAIN[behind], dtype=np.int64)[WINDOW - 1 :]
    order[1:] -= np.cumsum(GAIN[ahead], dtype=np.int64)[: len(order) - 1]
    return order * (LEVELS - 1) // int(GAIN.sum())


def _stretches(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of at least a window, laid end to end: their bytes, and the end and text number of each
    stretch."""
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        for start in range(0, len(text) - WINDOW + 1, STRETCH):
            part = text[start : start + STRETCH]
            if len(part) < WINDOW:
                continue
            if size + len(part) > STRETCH:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
            parts.append(part)
            owners.append(owner)
            size += len(part)
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(owners)


def _whole(ends: np.ndarray) -> np.ndarray:
    """Which windows lie inside one stretch."""
    whole = np.ones(ends[-1], bool)
    whole[(ends[:, None] - np.arange(1, WINDOW)).ravel()] = False
    return whole[: ends[-1] - WINDOW + 1]


def fit_rarity(documents: DataFrame) -> np.ndarray:
    """Rank of every entropy level, rarest first, over all windows of all texts in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for _, texts in text_blocks(batches):
            for data, ends, _ in _stretches(texts):
                seen += np.bincount(entropy_levels(data)[_whole(ends)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "n"])

    levels = documents.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    seen = np.zeros(LEVELS, np.int64)
    for row in levels.collect():  # one row per level
        seen[row["level"]] = row["n"]
    weak = np.arange(LEVELS) > (LEVELS - 1) * (1 - WEAK_BITS / np.log2(WINDOW))
    rank = np.empty(LEVELS, np.int32)
    rank[np.lexsort((np.arange(LEVELS), seen, weak))] = np.arange(LEVELS)
    return rank


def _mixed(values: np.ndarray) -> np.ndarray:
    """One well spread 64-bit hash for each row of 64-bit values."""
    mixed = np.full(len(values), 0x9E3779B97F4A7C15, np.uint64)
    for column in values.T:
        mixed = (mixed ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def features(texts: list[bytes], rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every feature, by text and place. An empty text has none."""
    owners, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for i, text in enumerate(texts):
        if 0 < len(text) < SHORT:
            windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text.ljust(SHORT_WINDOW, b"\0"), np.uint8), SHORT_WINDOW)
            owners.append(np.full(len(windows), i))
            hashes.append(_mixed(np.ascontiguousarray(windows).view("<u8")))
    for data, ends, of in _stretches(text if len(text) >= SHORT else b"" for text in texts):
        whole = np.flatnonzero(_whole(ends))
        rarest = np.full(len(data) + WINDOW, np.iinfo(np.int64).max)
        rarest[whole + WINDOW - 1] = (rank[entropy_levels(data)[whole]].astype(np.int64) << 32) | whole
        for step in (1 << k for k in range(WINDOW.bit_length() - 1)):
            rarest = np.minimum(rarest[:-step], rarest[step:])
        rarest = rarest[rarest < np.iinfo(np.int64).max] & 0xFFFFFFFF
        chosen = np.flatnonzero(np.bincount(rarest) >= POPULAR)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
        owners.append(of[np.searchsorted(ends, chosen, "right")])
        hashes.append(_mixed(np.ascontiguousarray(windows).view("<u8")))
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owner, kind="stable")
    return owner[order], found[order]


def chains(texts: list[bytes], rank: np.ndarray) -> list[str]:
    """The filter chain of every text in base64; empty for an empty text."""
    owner, found = features(texts, rank)
    held = np.bincount(owner, minlength=len(texts))
    filters = -(-held // FILTER_FEATURES)
    last = np.cumsum(filters)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
    at = (last - filters)[owner] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), np.uint8)
    for k in range(HASHES):
        bits[at, (found >> np.uint64(11 * k)) % FILTER_BITS] = 1
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[end - n : end].tobytes()).decode() for end, n in zip(last.tolist(), filters.tolist())]


def fingerprints(rows: DataFrame, rank: np.ndarray, **columns: str) -> DataFrame:
    """``rows`` with a fingerprint for each of ``columns`` (new name: column of texts) in place of those
    texts. Equal texts have equal fingerprints; a null text counts as empty. A new column takes the
    place of an old one of its name."""
    shared = rows.sparkSession.sparkContext.broadcast(rank)
    kept = [c for c in rows.columns if c not in columns.values() and c not in columns]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, max(1, len(whole)), ROWS)):
            texts = {name: [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()] for name in columns}
            known = dict.fromkeys(text for of in texts.values() for text in of)
            known = dict(zip(known, chains(list(known), shared.value)))
            new = [pa.array([known[text] for text in of], pa.string()) for of in texts.values()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new], [*kept, *columns])

    read = rows.select(*kept, *[F.col(text).alias(name) for name, text in columns.items()])
    return read.mapInArrow(digest, read.schema)


def chain_likeness(one: str, two: str) -> float:
    """How much of the smaller chain the other one holds, from 0 to 1: each of its filters is set beside
    the filter that shares most bits with it, less what chance would share."""
    if one == two or not one or not two:
        return float(one == two)
    less, more = sorted((np.frombuffer(base64.b64decode(x), "<u8").reshape(-1, FILTER_BITS // 64) for x in (one, two)), key=lambda x: (len(x), np.bitwise_count(x).sum()))
    held = np.bitwise_count(more).sum(1, dtype=float)
    total = score = 0.0
    for bits in less:
        mine = float(np.bitwise_count(bits).sum())
        fewer, share = np.minimum(mine, held), np.maximum(mine, held) / FILTER_BITS
        chance = np.minimum(fewer * share + 3 * np.sqrt(fewer * share * (1 - share)), fewer - 1)
        both = np.bitwise_count(more & bits).sum(1, dtype=float)
        score += mine * max(0.0, float(((both - chance) / (fewer - chance)).max()))
        total += mine
    return score / total


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """`chain_likeness` of two fingerprint columns."""
    return pd.Series([chain_likeness(a, b) for a, b in zip(one, two)], dtype=float)
