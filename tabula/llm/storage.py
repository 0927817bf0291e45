"""Intermediate tables in the shared checkpoint folder, and the input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tabula.session import fresh_dir


def stored(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``rows`` written once as Parquet and read back: later steps neither recompute them nor lose
    them with an executor."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))
