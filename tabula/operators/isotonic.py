"""Isotonic regression over range partitions: the least-squares non-decreasing curve through points.

The curve is made of blocks, stretches of the feature that share one fitted value. Every range of the
feature is pooled into blocks in its own task. A block is final once it lies above all blocks of earlier
ranges and below all of later ones; the others, near the seams, are pooled again among neighbouring
ranges, in a tree. Only two numbers per range reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabula.session import checkpoint_root

FIELDS = ["low", "high", "weight", "total"]
SCHEMA = "part long, low double, high double, weight double, total double"
#: Neighbouring ranges that are pooled together in one step.
FAN_IN = 16


def pool(blocks: Iterator[tuple[float, float, float, float]]) -> list[tuple[float, float, float, float]]:
    """Joins neighbouring blocks (low, high, weight, total) until their means rise."""
    pooled: list[tuple[float, float, float, float]] = []
    for low, high, weight, total in blocks:
        while pooled and pooled[-1][3] / pooled[-1][2] >= total / weight:
            before = pooled.pop()
            low, weight, total = before[0], before[2] + weight, before[3] + total
        pooled.append((low, high, weight, total))
    return pooled


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part = 0

    def points() -> Iterator[tuple]:
        nonlocal part
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            yield from batch[FIELDS].itertuples(index=False, name=None)

    pooled = pd.DataFrame(pool(points()), columns=FIELDS)
    pooled.insert(0, "part", part)
    yield pooled


def _pool_neighbours(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    rows = blocks.sort_values("low")[FIELDS].itertuples(index=False, name=None)
    pooled = pd.DataFrame(pool(rows), columns=FIELDS)
    pooled.insert(0, "part", key[0])
    return pooled


def isotonic_curve(points: DataFrame, feature: str, label: str, fan_in: int = FAN_IN) -> DataFrame:
    """``part, low, high, value``: the blocks of the curve through ``points``, by range of ``feature``.

    Rows with equal features share one value; rows with a null in either column are left out.
    """
    checkpoint_root(points.sparkSession)
    x, y = F.col(feature).cast("double"), F.col(label).cast("double")
    sums = points.where(x.isNotNull() & y.isNotNull()).groupBy(x.alias("low")).agg(F.count(y).cast("double").alias("weight"), F.sum(y).alias("total"))
    ranged = sums.repartitionByRange("low").sortWithinPartitions("low").withColumn("part", F.spark_partition_id().cast("long"))
    blocks = ranged.select("part", "low", F.col("low").alias("high"), "weight", "total").mapInPandas(_pool_range, SCHEMA).checkpoint()
    value = F.col("total") / F.col("weight")
    while True:
        ends = blocks.groupBy("part").agg(F.min(value).alias("least"), F.max(value).alias("most")).orderBy("part").collect()  # one row per range
        seams = _seams([tuple(r) for r in ends], fan_in)
        if all(least > before and most < after for (_, _, before, after), (_, least, most) in zip(seams, ends)):
            return blocks.select("part", "low", "high", value.alias("value"))
        limits = blocks.sparkSession.createDataFrame(seams, "part long, next long, before double, after double")
        placed = blocks.join(F.broadcast(limits), "part").withColumn("part", F.col("next"))
        final = (value > F.col("before")) & (value < F.col("after"))
        loose = placed.where(~final).select("part", *FIELDS).groupBy("part").applyInPandas(_pool_neighbours, SCHEMA)
        blocks = placed.where(final).select("part", *FIELDS).unionByName(loose).checkpoint()


def _seams(ends: list[tuple[int, float, float]], fan_in: int) -> list[tuple[int, int, float, float]]:
    """For each range: its number, that of the wider range it becomes part of, the largest value before it
    and the smallest behind it."""
    before, after = [-float("inf")], [float("inf")]
    for _, _, most in ends[:-1]:
        before.append(max(before[-1], most))
    for _, least, _ in ends[:0:-1]:
        after.append(min(after[-1], least))
    return [(part, i // fan_in, b, a) for i, ((part, _, _), b, a) in enumerate(zip(ends, before, after[::-1]))]


def on_curve(curve: DataFrame, xs: DataFrame, feature: str, output: str = "prediction") -> DataFrame:
    """``feature, output``: the curve at every different value of ``xs``, interpolated between blocks and
    level outside them. Values and blocks meet by range, so neither side is sent everywhere whole. Null
    without any block."""
    xs = xs.select(F.col(feature).cast("double").alias(feature)).where(F.col(feature).isNotNull()).distinct()
    ends = curve.groupBy("part").agg(F.min("low").alias("low"), F.min("value").alias("value")).orderBy("low").collect()  # one row per range
    if not ends:
        return xs.withColumn(output, F.lit(None).cast("double"))
    later = [*[(r["low"], r["value"]) for r in ends[1:]], (None, None)]
    edges = [(r["part"], float(i), *after) for i, (r, after) in enumerate(zip(ends, later))]
    edges = curve.sparkSession.createDataFrame(edges, "part long, bucket double, later_low double, later_value double")
    splits = [-float("inf"), *([r["low"] for r in ends[1:]] or [sys.float_info.max]), float("inf")]
    asked = Bucketizer(splits=splits, inputCol=feature, outputCol="bucket").transform(xs)

    order = Window.partitionBy("bucket").orderBy("low")
    block = F.struct(
        "high", "value",
        F.coalesce(F.lead("low").over(order), "later_low").alias("next_low"),
        F.coalesce(F.lead("value").over(order), "later_value").alias("next_value"),
    )
    knots = curve.join(F.broadcast(edges), "part").select("bucket", F.col("low").alias("x"), F.lit(False).alias("asked"), block.alias("block"))
    both = knots.unionByName(asked.select("bucket", F.col(feature).alias("x"), F.lit(True).alias("asked")), allowMissingColumns=True)
    last = F.last("block", ignorenulls=True).over(Window.partitionBy("bucket").orderBy("x", "asked").rowsBetween(Window.unboundedPreceding, 0))
    run = (F.col("x") - F.col("b.high")) / (F.col("b.next_low") - F.col("b.high"))
    between = F.col("b.value") + (F.col("b.next_value") - F.col("b.value")) * run
    level = (F.col("x") <= F.col("b.high")) | F.col("b.next_low").isNull()
    at = F.when(F.col("b").isNull(), F.lit(ends[0]["value"])).when(level, F.col("b.value")).otherwise(between)
    return both.withColumn("b", last).where("asked").select(F.col("x").alias(feature), at.alias(output))
