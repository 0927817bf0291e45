"""Correlation matrices wider than one tile, against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabula.operators.correlation import correlation_of_arrays


def as_matrix(entries, d: int, column: str) -> np.ndarray:
    found = entries.toPandas()
    assert len(found) == d * d
    matrix = np.full((d, d), np.nan)
    matrix[found["i"], found["j"]] = found[column].astype(float)
    return matrix


def test_two_thousand_columns_equal_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(1e6, 1, (60, 2000)) + rng.normal(size=(60, 1))
    values[:, 7] = 5.0
    frame = spark.createDataFrame([(row.tolist(),) for row in values], "xs array<double>").repartition(3)
    got = as_matrix(correlation_of_arrays(frame, "xs", ["pearson"]), 2000, "pearson")
    with np.errstate(invalid="ignore"):
        expected = np.corrcoef(values.T)
    expected[7, 7] = 1.0
    assert np.allclose(got, expected, atol=1e-9, equal_nan=True)


def test_ranks_over_several_strips_equal_pandas(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 6, (90, 300)).astype(float)
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values)], "id long, xs array<double>").repartition(3)
    got = as_matrix(correlation_of_arrays(frame, "xs", ["spearman"], key="id"), 300, "spearman")
    assert np.allclose(got, pd.DataFrame(values).corr("spearman").to_numpy(), atol=1e-9)


def test_rows_with_gaps_are_left_out(spark):
    rows = [([1.0, 2.0],), ([2.0, 1.0],), ([None, 9.0],), (None,), ([3.0, 0.0],)]
    got = correlation_of_arrays(spark.createDataFrame(rows, "xs array<double>"), "xs").collect()
    assert {(r["i"], r["j"]): (round(r["pearson"], 9), round(r["spearman"], 9)) for r in got} == {(0, 0): (1, 1), (0, 1): (-1, -1), (1, 0): (-1, -1), (1, 1): (1, 1)}
    assert correlation_of_arrays(spark.createDataFrame(rows[3:4], "xs array<double>"), "xs").count() == 0


def test_ranks_are_worked_out_once(spark):
    rows = [(1, [1.0, 4.0]), (2, [2.0, 4.0]), (3, [2.0, 1.0]), (4, None), (5, [None, 1.0])]
    frame = spark.createDataFrame(rows, "id long, xs array<double>")
    matrix = correlation_of_arrays(frame, "xs", ["spearman"], key="id")
    plan = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" not in plan and "collect_list" not in plan
    assert {(r["i"], r["j"]): round(r["spearman"], 9) for r in matrix.collect()} == {(0, 0): 1, (0, 1): -0.5, (1, 0): -0.5, (1, 1): 1}
