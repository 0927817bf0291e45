"""Readers for raw text files, feeding the same parsers as the line tables.

Every reader returns ``line_id, line`` rows (or the parsed result of them). ``line_id`` follows
the order of the lines within the files and of the files as listed, so "the first line" and
"lines in file order" keep their meaning; it is increasing but not consecutive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabula.functions.parsing import is_decimal, split_keep_empty
from tabula.sources.bodies import parse_body_lines
from tabula.sources.flowers import parse_flower_lines
from tabula.sources.houses import parse_house_lines
from tabula.sources.parsed import Parsed
from tabula.sources.ratings import parse_rating_lines
from tabula.sources.reviews import review_words


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row ``line_id, line`` per line of the text file(s) at ``path``."""
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Comma-separated rows typed by position with ``schema``; malformed rows fail the read."""
    return spark.read.csv(path, schema=schema, header=False, mode="FAILFAST")


def read_csv_with_header(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited rows named by the header line, as strings (cast them by name afterwards)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=False, mode="FAILFAST")


def read_number_list(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``line_id, pos, value``: every number of every line, in order; empty fields are skipped and
    anything that is not a decimal number fails the job."""
    lines = read_text_lines(spark, path)
    fields = lines.select("line_id", F.posexplode(split_keep_empty(F.col("line"), sep)).alias("pos", "field"))
    kept = fields.where(F.trim("field") != "")
    checked = F.when(is_decimal(F.trim("field")), F.trim("field").try_cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), F.col("field")))
    )
    return kept.select("line_id", F.col("pos").cast("int").alias("pos"), checked.alias("value"))


def read_flower_csv(spark: SparkSession, path: str) -> Parsed:
    """The headerless flower CSV: typed measurements with class codes, and a quarantine."""
    return parse_flower_lines(read_text_lines(spark, path))


def read_house_csv(spark: SparkSession, path: str) -> Parsed:
    """Semicolon house files whose first line names the fields."""
    return parse_house_lines(read_text_lines(spark, path))


def read_body_files(spark: SparkSession, paths_by_sex: Mapping[str, str]) -> Parsed:
    """Height and weight lists, one file per class (``{"male": path, "female": path}``)."""
    frames = [
        _offset_ids(read_text_lines(spark, p), k).withColumn("sex", F.lit(sex))
        for k, (sex, p) in enumerate(paths_by_sex.items())
    ]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    return parse_body_lines(lines)


# Each file's ids are shifted by its position times 2^50, above any id one file can produce
# (partition number below 2^17, shifted by 33 bits), so ids stay unique and in file order.
FILE_ID_SHIFT = 50


def _offset_ids(lines: DataFrame, file_index: int) -> DataFrame:
    return lines.withColumn("line_id", F.col("line_id") + F.lit(file_index << FILE_ID_SHIFT))


def read_rating_file(spark: SparkSession, path: str) -> Parsed:
    """The tab-separated rating file: ``user, item, stars`` and fields that are ignored."""
    return parse_rating_lines(read_text_lines(spark, path))


def read_review_files(spark: SparkSession, paths_by_polarity: Mapping[str, str]) -> DataFrame:
    """One review per line, one file per polarity (``{"pos": path, "neg": path}``), as word lists
    with numeric labels."""
    frames = [
        _offset_ids(read_text_lines(spark, p), k).select(
            F.col("line_id").alias("review_id"), F.lit(polarity).alias("polarity"), F.col("line").alias("text")
        )
        for k, (polarity, p) in enumerate(paths_by_polarity.items())
    ]
    reviews = frames[0]
    for f in frames[1:]:
        reviews = reviews.unionByName(f)
    return review_words(reviews)
