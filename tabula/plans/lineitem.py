"""Chi-square test of independence between two categorical columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.chisquare import chi_square_independence
from tabula.sources.tables import read_table


def lineitem_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flag against line status in ``lineitem``: statistic, degrees of freedom, p-value."""
    lineitem = read_table(spark, data_dir, "lineitem").select("l_returnflag", "l_linestatus")
    return chi_square_independence(lineitem, "l_returnflag", "l_linestatus")


def contingency_chi_square(counts: DataFrame, a: str, b: str, weight: str) -> DataFrame:
    """The same test on ready-made counts: one row per cell with its weight, such as a 2 x 2
    table given as four (row, column, count) rows."""
    return chi_square_independence(counts, a, b, F.col(weight))
