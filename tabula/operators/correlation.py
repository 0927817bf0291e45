"""Correlation of two columns, per group or overall, and correlation matrices of any width.

Pairwise coefficients are SQL aggregates. A matrix is worked out in tiles: every column is standardised,
and tasks multiply strips of columns with each other, so that none holds all pairs. A Spearman matrix is
the same over mean ranks; ranks come from per-value counts and running totals over range partitions, so
neither a single task nor the driver holds a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.stats import ols_slope, pearson
from tabula.operators.running import running_totals_before
from tabula.session import checkpoint_root

#: Columns in a strip, rows multiplied at a time, and tiles that a task adds up before it sends them.
STRIP, ROWS, HELD_TILES = 256, 4096, 64
METHODS = ("pearson", "spearman")


def pearson_by(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, r``: Pearson coefficient of ``x`` and ``y`` (rows with both non-null)."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), pearson(xc, yc).alias("r")]
    return both.groupBy(*by).agg(*aggs) if by else both.agg(*aggs)


def pearson_and_slope_by(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """``by..., n, r, slope``: coefficient and least-squares slope of ``y`` on ``x``."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    return both.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        pearson(xc, yc).alias("r"),
        ols_slope(xc, yc).alias("slope"),
    )


def pearson_matrix(df: DataFrame, array: str, output: str = "pearson") -> DataFrame:
    """``i, j, <output>``: coefficients between all positions of an ``array<double>`` column whose arrays
    are equally long. Rows with a null array or element are left out. The diagonal is 1.0; a coefficient
    is NULL for a constant position or fewer than two rows."""
    complete = df.where(F.col(array).isNotNull() & ~F.exists(array, lambda x: x.isNull())).select(F.col(array).alias("xs"))
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(array_to_vector("xs"))
    found = complete.groupBy(F.lit(1)).agg(metrics.alias("s")).select("s.*").first()  # none without rows
    n, d = (found["count"], len(found["mean"])) if found else (0, 0)
    mean, variance, least, most = (found[m].toArray() if d else np.zeros(0) for m in ("mean", "variance", "min", "max"))
    varies = least < most
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, variance, 1) * max(n - 1, 1)), 0.0)
    shared = df.sparkSession.sparkContext.broadcast((mean, scale))  # two numbers per position
    strips = [(start, min(start + STRIP, d)) for start in range(0, d, STRIP)]
    tiles = [(a, b) for a in strips for b in strips if a <= b]

    def entries(tile: tuple, values: np.ndarray) -> pa.RecordBatch:
        (top, _), (left, _) = tile
        i, j = np.indices(values.shape, np.int32)
        return pa.RecordBatch.from_arrays([pa.array((i + top).ravel()), pa.array((j + left).ravel()), pa.array(values.ravel())], ["i", "j", "r"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale = shared.value
        sums: dict[tuple, np.ndarray] = {}
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            rows = batch.column(0).flatten().to_numpy().reshape(len(batch), len(mean))
            for (a, b), (c, e) in tiles:
                left, right = ((rows[:, k:m] - mean[k:m]) * scale[k:m] for k, m in ((a, b), (c, e)))
                tile = left.T @ right
                if len(tiles) > HELD_TILES:
                    yield entries(((a, b), (c, e)), tile)
                else:
                    sums[(a, b), (c, e)] = sums.get(((a, b), (c, e)), 0.0) + tile
        for tile, values in sums.items():
            yield entries(tile, values)

    products = complete.mapInArrow(multiply, "i int, j int, r double").where("i < j").groupBy("i", "j").agg(F.sum("r").alias("r"))
    changing = F.broadcast(df.sparkSession.createDataFrame([(k, bool(v)) for k, v in enumerate(varies)], "k int, varies boolean"))
    known = products.join(changing.toDF("i", "i_varies"), "i").join(changing.toDF("j", "j_varies"), "j")
    above = known.select("i", "j", F.when(F.col("i_varies") & F.col("j_varies"), F.col("r")).alias(output))
    diagonal = df.sparkSession.range(d).select(F.col("id").cast("int").alias("i"), F.col("id").cast("int").alias("j"), F.lit(1.0).alias(output))
    return above.unionByName(above.select(F.col("j").alias("i"), F.col("i").alias("j"), output)).unionByName(diagonal)


def mean_ranks(long: DataFrame) -> DataFrame:
    """``k, x, rank`` for a long table ``k, x``: every distinct value of every position with its
    rank among that position's rows, ties taking the mean of their ranks. Values are counted first
    (map-side, so a value shared by many rows becomes one row), and the count of smaller values
    comes from running totals over range partitions of (position, value)."""
    counts = long.groupBy("k", "x").agg(F.count(F.lit(1)).cast("long").alias("n"))
    before = running_totals_before(counts, "k", ["x"], ["n"])
    return before.select("k", "x", (F.col("before_n") + (F.col("n") + 1) / 2.0).alias("rank"))


def ranked(df: DataFrame, array: str, key: str) -> DataFrame:
    """``xs``: every array with its elements replaced by their mean ranks at their position. ``key`` tells
    rows apart and must not repeat."""
    long = df.select(key, F.posexplode(array).alias("k", "x"))
    placed = long.join(mean_ranks(long), ["k", "x"]).groupBy(key).agg(F.array_sort(F.collect_list(F.struct("k", "rank"))).alias("ranks"))
    return placed.select(F.transform("ranks", lambda r: r["rank"]).alias("xs"))


def correlation_of_arrays(df: DataFrame, array: str, methods: Sequence[str] = METHODS, key: str | None = None) -> DataFrame:
    """``i, j, <method>...``: correlation matrices of an ``array<double>`` column; rows with a null array or
    element are left out. Ranks are put back together by ``key``, a column without repeats; without one, the
    rows are stored with numbers first."""
    if unknown := set(methods) - set(METHODS):
        raise ValueError(f"unknown correlation methods {sorted(unknown)}")
    rows = df.where(F.col(array).isNotNull() & ~F.exists(array, lambda x: x.isNull()))
    matrices = [pearson_matrix(rows, array)] if "pearson" in methods else []
    if "spearman" in methods:
        checkpoint_root(df.sparkSession)
        if key is None:
            key, rows = "row", rows.select(F.monotonically_increasing_id().alias("row"), array).checkpoint()
        # The matrix reads its rows twice, and ranks take several shuffles.
        ranks = ranked(rows, array, key).checkpoint()
        matrices.append(pearson_matrix(ranks, "xs", "spearman"))
    both = matrices[0] if len(matrices) == 1 else matrices[0].join(matrices[1], ["i", "j"])
    return both.select("i", "j", *methods)


def correlation_matrix(df: DataFrame, columns: Sequence[str], method: str | Sequence[str] = METHODS, key: str | None = None) -> DataFrame:
    """``i, j, <method>...`` for the numeric ``columns`` (numbered in the given order), over the rows that
    have all of them. ``key`` as in `correlation_of_arrays`."""
    methods = (method,) if isinstance(method, str) else tuple(method)
    arrays = df.select(*([key] if key else []), F.array(*[F.col(c).cast("double") for c in columns]).alias("xs"))
    return correlation_of_arrays(arrays, "xs", methods, key)
