"""Regression helpers on held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabula.operators.isotonic import isotonic_curve, on_curve


def isotonic_predictions(train: DataFrame, test: DataFrame, feature: str, label: str) -> DataFrame:
    """Fit the least-squares non-decreasing function of ``feature`` on ``train`` (equal feature
    values share one fitted value) and add ``prediction`` to ``test``: linear interpolation
    between neighbouring training values, clamped to the end values outside them. A null feature has no
    prediction."""
    return test.join(on_curve(isotonic_curve(train, feature, label), test, feature), feature, "left")
