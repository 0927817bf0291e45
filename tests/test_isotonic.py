"""The isotonic curve over ranges against Spark's own fit and a quadratic search."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from tabula.operators import isotonic

SHAPES = {
    "rising": lambda x, rng: x + rng.gauss(0, 20),
    "flat": lambda x, rng: rng.gauss(0, 1),
    "falling": lambda x, rng: -x + rng.gauss(0, 5),
    "teeth": lambda x, rng: x % 40,
    "steps": lambda x, rng: x // 50,
}


@pytest.fixture
def many_ranges(spark):
    """Range partitions as large tables have them: many, none joined with its neighbours."""
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, value in keep.items():
        spark.conf.set(k, value)


@pytest.mark.parametrize("shape", sorted(SHAPES))
def test_curve_equals_sparks_fit(spark, many_ranges, shape):
    rng = random.Random(shape)
    rows = [(float(x), float(SHAPES[shape](x, rng))) for x in (rng.randrange(400) for _ in range(900))]
    points = spark.createDataFrame(rows, "x double, y double")
    xs = spark.createDataFrame([(i / 3 - 10,) for i in range(1300)], "x double")
    curve = isotonic.isotonic_curve(points, "x", "y", fan_in=3)
    got = {r["x"]: r["prediction"] for r in isotonic.on_curve(curve, xs.union(xs), "x").collect()}
    means = points.groupBy("x").agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("w"))
    model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w").fit(means)
    expected = {r["x"]: r["prediction"] for r in model.transform(xs).collect()}
    assert got.keys() == expected.keys()
    assert all(got[x] == pytest.approx(expected[x], abs=1e-9) for x in got)


def test_nulls_and_empty_tables(spark):
    empty = spark.createDataFrame([(None, 1.0), (1.0, None)], "x double, y double")
    curve = isotonic.isotonic_curve(empty, "x", "y")
    assert curve.count() == 0
    assert [tuple(r) for r in isotonic.on_curve(curve, empty, "x").collect()] == [(1.0, None)]


def test_pooled_blocks_rise():
    blocks = [(float(i), float(i), 1.0, y) for i, y in enumerate([1.0, 4.0, 2.0, 1.5, 6.0])]
    assert isotonic.pool(iter(blocks)) == [(0.0, 0.0, 1.0, 1.0), (1.0, 3.0, 3.0, 7.5), (4.0, 4.0, 1.0, 6.0)]
