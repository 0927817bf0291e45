"""Fill-in-the-middle training texts: a text cut at two line starts, its middle moved to the end.

Cuts are drawn as line numbers. Where a line starts is looked up in a learned rank index over the line
starts of a block of texts: straight segments predict every offset to within ``ERROR`` bytes, and one
stored byte per line corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.blocks import text_blocks
from tabula.llm.storage import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Predictions are rounded, so a correction is at most one larger than this and fits a signed byte.
ERROR = 120


class RankIndex:
    """A rising array of offsets as error-bounded segments and one correction byte per offset."""

    def __init__(self, offsets: np.ndarray):
        segments, start = [], 0
        while start < len(offsets):
            slope, end = self._segment(offsets, start)
            segments.append((start, offsets[start], slope))
            start = end
        first, base, slope = zip(*segments) if segments else [()] * 3
        self.first, self.base, self.slope = np.array(first, np.int64), np.array(base, np.int64), np.array(slope, float)
        self.corrections = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int) -> tuple[float, int]:
        """Slope and end of the longest line from ``offsets[start]`` that misses none behind it by more
        than ``ERROR``. Each offset narrows the slopes that are still possible."""
        low, high, at, size = -np.inf, np.inf, start + 1, 16
        while at < len(offsets):
            rise, run = offsets[at : at + size] - offsets[start], np.arange(at, min(at + size, len(offsets))) - start
            lows = np.maximum.accumulate(np.maximum((rise - ERROR) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + ERROR) / run, high))
            fits = int(np.argmin(lows <= highs)) if lows[-1] > highs[-1] else len(run)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            at += fits
            if fits < len(run):
                break
            size *= 2
        return ((low + high) / 2 if at > start + 1 else 0.0), at

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        of = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[of] + np.rint(self.slope[of] * (ranks - self.first[of])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at ``ranks``."""
        return self._predicted(ranks) + self.corrections[ranks]


def line_index(texts: list[bytes]) -> tuple[RankIndex, np.ndarray, np.ndarray]:
    """The index of all line starts and text ends of ``texts`` laid end to end, the rank at which each
    text starts, and how many lines it has. Lines end behind a newline or with their text."""
    ends = np.cumsum([len(text) for text in texts])
    starts = ends - [len(text) for text in texts]
    newlines = np.flatnonzero(np.frombuffer(b"".join(texts), np.uint8) == ord("\n")) + 1
    offsets = np.unique(np.concatenate([[0], newlines, ends]))
    first = np.searchsorted(offsets, starts)
    return RankIndex(offsets), first, np.searchsorted(offsets, ends) - first


def draws(key: Column, seed: int) -> Column:
    """Four whole numbers below 2^32 that depend on ``key`` and ``seed`` alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string")), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(documents: DataFrame, seed: int = 7, moved_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output`` of every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: a text
    left as it is, because it is empty, holds a mark or was not drawn. A null text is empty. Draws
    depend on ``doc_id``, so rows that repeat one are cut alike where they have as many lines; null ids
    share their draws. Other columns are ignored.
    """
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def moved(text: bytes, one: int, two: int, draw: list[int]) -> tuple:
        if not text or any(mark in text for mark in marks) or draw[2] % 100 >= moved_percent:
            return "plain", None, None, text
        prefix, middle, suffix = marks[0] + text[:one], marks[2] + text[one:two], marks[1] + text[two:]
        chars = [len(part.decode()) - len(PREFIX) for part in (prefix, middle)]
        if draw[3] % 100 < suffix_first_percent:
            return "spm", *chars, suffix + prefix + middle
        return "psm", *chars, prefix + suffix + middle

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            index, first, lines = line_index(texts)
            drawn = rows.column("draws").to_pylist()
            cuts = np.sort(np.array([d[:2] for d in drawn]) % (lines[:, None] + 1), axis=1)
            places = index[first[:, None] + cuts] - index[first][:, None]
            form, prefix, middle, output = zip(*(moved(t, *p, d) for t, p, d in zip(texts, places.tolist(), drawn)))
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(values, kind) for values, kind in zip((form, prefix, middle, output), kinds)]
            columns = [rows.column("doc_id"), pa.array(lines, pa.int64()), *columns[:3], columns[3].cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", draws(F.col("doc_id"), seed).alias("draws"))
    return rows.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: how it was cut, and digests of the output and of the
    text rebuilt from it."""
    cut = fill_in_middle(table(spark, data_dir, "documents"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
