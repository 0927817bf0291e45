"""Severity of toxic language: cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings whose presence depends on toxicity in a bounded sample of
labelled documents. One weight per feature is shared by all thresholds: with score ``s``, the chance
of a grade of at most ``k`` is ``sigmoid(threshold[k] - s)``, thresholds rising. The small fitted
model is sent to the tasks that read the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.storage import table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
SAMPLE_ROWS = 6000


def word_features(word: str) -> set[str]:
    """The word itself and its first letters, marked by a dash."""
    return {word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """Weights by feature, and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grades(self, scores: np.ndarray) -> np.ndarray:
        """A row of grade probabilities for each score."""
        below = _sigmoid(self.thresholds - scores[:, None])
        edge = np.ones((len(scores), 1))
        return np.diff(np.hstack([0 * edge, below, edge]), axis=1)


def text_features(text: str) -> set[str]:
    return set().union(*map(word_features, set(WORD.findall(text.lower()))))


def marker_features(texts: list[str], toxic: np.ndarray, least: float = 30.0) -> list[str]:
    """Features more common in toxic texts, by a chi-square statistic of at least ``least``. Only what
    several toxic texts hold is counted in the others, which keeps the counts small."""
    hits = Counter(f for text, label in zip(texts, toxic) if label for f in text_features(text))
    hits = {f: n for f, n in hits.items() if n > 2}
    others = Counter(f for text, label in zip(texts, toxic) if not label for f in text_features(text) & hits.keys())
    size, rest = float(toxic.sum()), float((~toxic).sum())
    scored = []
    for feature, n in hits.items():
        a, b = float(n), float(others[feature])
        c, d = size - a, rest - b
        if a * d > b * c:
            scored.append(((a * d - b * c) ** 2 * len(texts) / max(1.0, (a + b) * (c + d) * size * rest), feature))
    return [f for score, f in sorted(scored, key=lambda x: (-x[0], x[1])) if score >= least]


def fit_ordinal(
    holder: np.ndarray, feature: np.ndarray, n: int, grades: np.ndarray, penalty: float = 1e-5, steps: int = 1000, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``n`` features and thresholds that maximise the likelihood of ``grades`` (0, 1, ...),
    by Adam steps. Text ``holder[i]`` holds ``feature[i]``; only such pairs take memory. Thresholds are a
    first one plus positive gaps, so they stay in order."""
    top = int(grades.max(initial=1))
    share = np.clip([(grades <= k).mean() for k in range(top)], 0.01, 0.99)
    start = np.maximum.accumulate(np.log(share / (1 - share)) + 0.01 * np.arange(top))
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    theta = np.concatenate([np.zeros(n), start[:1], gaps])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        cuts = np.concatenate([theta[n : n + 1], theta[n] + np.cumsum(np.exp(theta[n + 1 :]))])
        score = np.bincount(holder, theta[feature], len(grades))
        upper = np.where(grades < top, _sigmoid(np.append(cuts, 0)[grades] - score), 1.0)
        lower = np.where(grades > 0, _sigmoid(np.append(0, cuts)[grades] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.array([up[grades == k].sum() - low[grades == k + 1].sum() for k in range(top)])
        later = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(feature, (low - up)[holder], n), later[:1], later[1:] * np.exp(theta[n + 1 :])]) / len(grades)
        slope[:n] -= penalty * theta[:n]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:n], np.concatenate([theta[n : n + 1], theta[n] + np.cumsum(np.exp(theta[n + 1 :]))])


def fit_severity(texts: list[str], toxic: list[int]) -> SeverityModel:
    """A model of three grades from texts labelled toxic (1) or not (0).

    Labels only say whether a text is toxic. Its grade is 1 or 2 by how many different marker words it
    holds, against the median of the toxic texts; others have grade 0.
    """
    toxic = np.array(toxic, bool)
    if not toxic.any():
        return SeverityModel({}, np.array([30.0, 31.0]))
    chosen = marker_features(texts, toxic)
    column = {f: i for i, f in enumerate(chosen)}
    held, markers = [], np.zeros(len(texts))
    for row, text in enumerate(texts):
        found = [f for word in set(WORD.findall(text.lower())) if (f := word_features(word) & column.keys())]
        held.append(np.array(sorted(column[f] for f in set().union(*found)), np.int64))
        markers[row] = len(found)
    grades = np.where(toxic, 1 + (markers > np.median(markers[toxic])), 0)
    holder = np.repeat(np.arange(len(texts)), [len(of) for of in held])
    weights, thresholds = fit_ordinal(holder, np.concatenate(held), len(chosen), grades)
    return SeverityModel(dict(zip(chosen, weights.tolist())), thresholds)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, the same ones on every run."""
    ids = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "toxic")
    some = ids.orderBy(F.xxhash64("id"), "id", "toxic").limit(rows)
    found = documents.select("doc_id", "text").join(F.broadcast(some), F.col("doc_id") == F.col("id")).where("text is not null").select("id", "text", some["toxic"])
    sample = sorted(tuple(r) for r in found.collect())
    return [text for _, text, _ in sample], [label for *_, label in sample]


def severities(documents: DataFrame, model: SeverityModel, reject_from: float = 0.5) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, 0 to 2), ``grade`` (likeliest) and ``toxic`` (severity
    at least ``reject_from``) of every row. A null or empty text has no feature and counts as clean."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, known = shared.value, {}

        def weighted(word: str) -> frozenset:
            if len(known) > 1 << 20:
                known.clear()
            return known.setdefault(word, frozenset(word_features(word) & fitted.weights.keys()))

        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                words = set(WORD.findall((text or "").lower()))
                found = set().union(*filter(None, (known[w] if w in known else weighted(w) for w in words)))
                scores.append(sum(map(fitted.weights.__getitem__, sorted(found))))
            chances = fitted.grades(np.array(scores, float))
            expected = chances @ np.arange(chances.shape[1])
            columns = [batch.column("doc_id"), pa.array(expected), pa.array(chances.argmax(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, severity double, grade int")
    return rows.withColumn("toxic", F.col("severity") >= reject_from)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    documents = table(spark, data_dir, "documents")
    model = fit_severity(*labelled_sample(documents, table(spark, data_dir, "labels")))
    return severities(documents, model)
