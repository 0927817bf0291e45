"""Fixed schemas of the input tables and a reader that applies them.

Every table is read with its schema stated here, never inferred, so a job sees the same column
types on every run and Parquet scans only the columns a plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.FloatType()),
            T.StructField("rated_at", T.TimestampType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "rating_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
    ),
    "flowers": T.StructType(
        [
            T.StructField("flower_id", T.LongType()),
            T.StructField("sepal_length", T.DoubleType()),
            T.StructField("sepal_width", T.DoubleType()),
            T.StructField("petal_length", T.DoubleType()),
            T.StructField("petal_width", T.DoubleType()),
            T.StructField("species", T.StringType()),
        ]
    ),
    "flower_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
    ),
    "house_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
    ),
    "body_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("sex", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "review_lines": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("polarity", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "rain_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("station_id", T.LongType()),
            T.StructField("layout", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "feature_vectors": T.StructType(
        [
            T.StructField("vec_id", T.LongType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("indices", T.ArrayType(T.IntegerType())),
            T.StructField("vals", T.ArrayType(T.DoubleType())),
            T.StructField("delta", T.ArrayType(T.DoubleType())),
        ]
    ),
}

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables: the file ``<name>.parquet`` and
    any parts appended later as ``<name>-<suffix>.parquet``."""
    return os.path.join(data_dir, f"{{{name}.parquet,{name}-*.parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its fixed schema when one is declared."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
