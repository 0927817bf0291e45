"""Column summaries: count, extremes, mean, spread and non-zero count, in one aggregate.

All statistics of all columns are computed by a single ``agg`` (partial aggregation on the map
side, one small final merge), then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.stats import nonzeros, sample_variance


def _stats(c: Column, name: str) -> list[Column]:
    return [
        F.count(c).alias(f"{name}__n"),
        F.max(c).cast("double").alias(f"{name}__max"),
        F.avg(c).cast("double").alias(f"{name}__mean"),
        F.min(c).cast("double").alias(f"{name}__min"),
        sample_variance(c).cast("double").alias(f"{name}__variance"),
        nonzeros(c).alias(f"{name}__nonzeros"),
    ]


def _row(name: str, label: Column) -> Column:
    return F.struct(
        label.alias("column_name"),
        F.col(f"{name}__n").cast("bigint").alias("n"),
        F.col(f"{name}__max").alias("max"),
        F.col(f"{name}__mean").alias("mean"),
        F.col(f"{name}__min").alias("min"),
        F.col(f"{name}__variance").alias("variance"),
        F.col(f"{name}__nonzeros").cast("bigint").alias("nonzeros"),
    )


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, n, max, mean, min, variance, nonzeros``.

    Statistics run over non-null values; variance is the sample variance (0.0 for one value,
    NULL for none).
    """
    aggs = [a for c in columns for a in _stats(F.col(c).cast("double"), c)]
    one = df.agg(*aggs)
    rows = F.array(*[_row(c, F.lit(c)) for c in columns])
    return one.select(F.inline(rows))


def summary_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys..., n, max, mean, min, variance, nonzeros`` of one value column per key."""
    c = F.col(value).cast("double")
    return df.groupBy(*keys).agg(
        F.count(c).cast("bigint").alias("n"),
        F.max(c).alias("max"),
        F.avg(c).alias("mean"),
        F.min(c).alias("min"),
        sample_variance(c).alias("variance"),
        nonzeros(c).cast("bigint").alias("nonzeros"),
    )


def grouped_column_summary(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """One row per group and column: ``group, column_name, n, mean, stddev, min, max``.

    ``stddev`` is the sample deviation, NULL below two values; a column without values in a group
    still has a row with n = 0. NULL keys form their own group.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    per_group = df.groupBy(group).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("bigint").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return per_group.select(group, F.inline(rows))
