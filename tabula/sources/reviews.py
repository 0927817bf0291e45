"""Labelled reviews as word lists with a numeric class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.text import words

# Class code of each review file, by its polarity.
POLARITY_CODES = {"neg": 0, "pos": 1}


def review_words(reviews: DataFrame) -> DataFrame:
    """``review_id, polarity, label, text, words`` for every review with non-null text."""
    label = F.when(F.col("polarity") == "neg", F.lit(POLARITY_CODES["neg"])).when(
        F.col("polarity") == "pos", F.lit(POLARITY_CODES["pos"])
    )
    return reviews.where(F.col("text").isNotNull()).select(
        "review_id",
        "polarity",
        label.cast("int").alias("label"),
        "text",
        words(F.col("text")).alias("words"),
    )
