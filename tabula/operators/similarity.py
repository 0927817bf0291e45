"""Exact top-k cosine neighbours of every row of a table of small dense vectors.

Rows are hashed into blocks of bounded size. Every (left block, right block) pair meets in one
task through a co-grouped ``applyInPandas``: the task multiplies the two unit-vector blocks with
NumPy, a chunk of left rows at a time, and keeps only the k best partners of each left row. A row
is therefore sent once per block of the other side, never once per partner; large blocks keep that
replication low, and no task holds more than two blocks and one chunk of scores. A final window
per row picks the k best among its at most (blocks x k) candidates. Nothing is sampled or capped:
every pair is scored, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "id long, other_id long, cosine double"


def _top_k_pairs(k: int, chunk: int = 128):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "other_id": [], "cosine": []})
        lv = np.vstack(left["unit"].to_numpy()).astype(np.float64)
        rv = np.vstack(right["unit"].to_numpy()).astype(np.float64)
        lid = left["id"].to_numpy(dtype=np.int64)
        rid = right["id"].to_numpy(dtype=np.int64)
        m = len(rid)
        out_id, out_other, out_cos = [], [], []
        # Left rows are taken in chunks, so a task holds at most chunk x (right block) scores.
        for start in range(0, len(lid), chunk):
            ids = lid[start:start + chunk]
            # Products are added position by position: a matrix product may add them in another order
            # for another row, and equal vectors would then miss being ties.
            sims = np.zeros((len(ids), m))
            for position in range(lv.shape[1]):
                sims += lv[start:start + chunk, position, None] * rv[:, position]
            np.clip(sims, -1.0, 1.0, out=sims)
            sims[ids[:, None] == rid[None, :]] = -np.inf
            take = min(k, m)
            # The take-th largest score of each row; every partner at or above it is a candidate,
            # so ties at the boundary are all kept and then broken by the smaller id.
            threshold = np.partition(sims, m - take, axis=1)[:, m - take]
            for row in range(len(ids)):
                s = sims[row]
                cand = np.nonzero((s >= threshold[row]) & np.isfinite(s))[0]
                best = cand[np.lexsort((rid[cand], -s[cand]))][:take]
                out_id.append(np.full(len(best), ids[row], dtype=np.int64))
                out_other.append(rid[best])
                out_cos.append(s[best])
        return pd.DataFrame(
            {
                "id": np.concatenate(out_id),
                "other_id": np.concatenate(out_other),
                "cosine": np.concatenate(out_cos),
            }
        )

    return run


def top_k_cosine(
    vectors: DataFrame, id_col: str, vec_col: str, k: int = 10, block_size: int = 8192
) -> DataFrame:
    """``id, rank, other_id, cosine``: the ``k`` most similar other rows of every row.

    Rows whose vector is all zeros have no cosine and take part on neither side. Ties are
    broken by the smaller ``other_id``.
    """
    squares = F.aggregate(F.col("v"), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    units = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("v"))
        .withColumn("norm", F.sqrt(squares))
        .where(F.col("norm") > 0)
        .select("id", F.transform("v", lambda x: x.cast("double") / F.col("norm")).alias("unit"))
    )
    n = units.count()
    blocks = max(1, math.ceil(n / block_size))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = units.select("id", "unit", block.alias("lb"), F.explode(every).alias("rb"))
    right = units.select("id", "unit", F.explode(every).alias("lb"), block.alias("rb"))
    candidates = (
        left.groupBy("lb", "rb")
        .cogroup(right.groupBy("lb", "rb"))
        .applyInPandas(_top_k_pairs(k), OUTPUT_SCHEMA)
    )
    order = Window.partitionBy("id").orderBy(F.col("cosine").desc(), F.col("other_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("id", "rank", "other_id", "cosine")
    )
