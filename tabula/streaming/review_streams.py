"""Scoring a stream of reviews with a sentiment model fitted and saved beforehand."""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabula.plans.reviews import sentiment_pipeline, split_reviews
from tabula.session import fresh_dir
from tabula.sources.reviews import review_words
from tabula.streaming.runner import run_available, stream_table


def fit_sentiment_model(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Fit TF-IDF and naive Bayes on the 70% training texts and save the pipeline."""
    train = split_reviews(spark, data_dir).where(F.col("side") == "train")
    sentiment_pipeline().fit(train).save(model_dir)
    return model_dir


def review_stream_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """One prediction per review with text, scored as the reviews stream in.

    The model is fitted and saved before streaming starts (unless ``model_dir`` already holds
    one), so a restart scores the remaining reviews with the very same model.
    """
    work_dir = work_dir or fresh_dir(spark, "review-stream-scoring")
    model_dir = model_dir or posixpath.join(work_dir, "model")
    if not _exists(spark, model_dir):
        fit_sentiment_model(spark, data_dir, model_dir)
    model = PipelineModel.load(model_dir)
    reviews = review_words(stream_table(spark, data_dir, "review_lines"))
    scored = model.transform(reviews).select(
        "review_id", "label", F.col("prediction").cast("int").alias("prediction")
    )
    out = posixpath.join(work_dir, "predictions")
    run_available(scored.writeStream.format("parquet").option("path", out), posixpath.join(work_dir, "checkpoint"))
    return spark.read.schema(scored.schema).parquet(out)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline is saved in ``path``; one that can't be read still counts."""
    try:
        spark.read.text(posixpath.join(path, "metadata"))
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
