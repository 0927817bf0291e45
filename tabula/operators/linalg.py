"""Table-scale vector and matrix work on array columns.

Matrices are long tables of ``(i, j, value)`` entries, so they are as distributed as any other
table. For the Gram matrix every task multiplies its rows in blocks and sends one partial matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(df: DataFrame, vec: str) -> int:
    """The length shared by every vector; fails when lengths differ."""
    row = df.agg(F.min(F.size(vec)).alias("lo"), F.max(F.size(vec)).alias("hi")).first()
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors have lengths from {row['lo']} to {row['hi']}; they must agree")
    return int(row["lo"])


def gram_matrix(df: DataFrame, vec: str, d: int | None = None) -> DataFrame:
    """``i, j, value``: the sum over rows of ``v vᵀ``, all d x d entries (symmetric). Null vectors are
    left out and null elements count as 0. A task holds one d x d matrix."""
    d = common_length(df, vec) if d is None else d

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            values = batch.column(0).flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
            rows = values.reshape(batch.num_rows, d)
            total += rows.T @ rows
        i, j = np.indices((d, d), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "value"])

    vectors = df.where(F.col(vec).isNotNull()).select(F.col(vec).cast("array<double>"))
    return vectors.mapInArrow(partial_sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))


def matrix_entries(df: DataFrame, row_id: str, vals: str, indices: str | None = None) -> DataFrame:
    """``i, j, value``: the non-zero entries of the matrix whose row ``i`` is the vector of ``row_id``. With
    ``indices``, rows that have them hold only the values at those positions; no zeros are made for the rest."""
    at = F.when(F.col(indices).isNotNull(), F.get(indices, F.col("pos"))).otherwise(F.col("pos")) if indices else F.col("pos")
    placed = df.select(F.col(row_id).alias("i"), *([indices] if indices else []), F.posexplode(vals).alias("pos", "value"))
    return placed.where(F.col("value") != 0).select("i", at.cast("int").alias("j"), F.col("value").cast("double"))


def transpose_entries(entries: DataFrame) -> DataFrame:
    """The transpose of a long-table matrix: swap ``i`` and ``j``."""
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def column_major_entries(df: DataFrame, values: str, rows: int) -> DataFrame:
    """``i, j, value`` of a matrix given as column-major values with ``rows`` rows."""
    return df.select(F.posexplode(values).alias("pos", "value")).select(
        (F.col("pos") % rows).cast("int").alias("i"), F.floor(F.col("pos") / rows).cast("int").alias("j"), "value"
    )
