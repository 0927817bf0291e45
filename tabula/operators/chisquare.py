"""Pearson chi-square test of independence between two categorical columns.

Cell counts come from one ``groupBy(a, b)``; margins from the cell table. Empty cells are not
materialised: observed cells add (O - E)² / E, and what their expected counts E leave of the grand
total is the share of the empty ones. No large numbers cancel, whatever the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabula.functions.stats import chi2_p_value


def chi_square_independence(df: DataFrame, a: str, b: str, weight: Column | None = None) -> DataFrame:
    """``statistic, dof, p_value``; rows with a NULL in either column are left out.

    No continuity correction. ``p_value`` is NULL when dof is 0.
    """
    w = F.lit(1) if weight is None else weight
    cells = (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.sum(w).cast("double").alias("__obs"))
    )
    rows = cells.groupBy(a).agg(F.sum("__obs").alias("__row_total"))
    cols = cells.groupBy(b).agg(F.sum("__obs").alias("__col_total"))
    joined = cells.join(rows, a).join(cols, b)
    obs = F.col("__obs")
    share = F.col("__row_total") / cells.agg(F.sum("__obs")).scalar()
    joined = joined.where(obs > 0).withColumn("__expected", share * F.col("__col_total"))
    expected = F.col("__expected")
    summary = joined.agg(
        F.sum(obs).alias("__n"),
        F.sum(expected).alias("__expected"),
        F.sum((obs - expected) * (obs - expected) / expected).alias("__s"),
        F.count(F.lit(1)).alias("__cells"),
        F.count_distinct(a).alias("__rows"),
        F.count_distinct(b).alias("__cols"),
    )
    dof = ((F.col("__rows") - 1) * (F.col("__cols") - 1)).cast("int")
    full = F.col("__cells") == F.col("__rows") * F.col("__cols")
    empty = F.when(full, F.lit(0.0)).otherwise(F.greatest(F.col("__n") - F.col("__expected"), F.lit(0.0)))
    statistic = F.when(F.col("__n") > 0, F.col("__s") + empty)
    result = summary.select(statistic.alias("statistic"), F.coalesce(dof, F.lit(0)).alias("dof"))
    return result.select(
        "statistic",
        "dof",
        F.when(F.col("dof") > 0, chi2_p_value(F.col("statistic"), F.col("dof"))).alias("p_value"),
    )
