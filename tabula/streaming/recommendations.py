"""Recommendations kept current from the rating stream with a saved model.

The factors of the titles stay as they were fitted. A user's factors follow from their own ratings by
ridge regression on those of the titles, so a new rating or a new user needs no refit: only the users of
a micro-batch are worked out again.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.current import CurrentRatingsTable, is_valid_rating
from tabula.operators.top_products import top_products
from tabula.plans.job import JobResult
from tabula.plans.promotion import saved_model
from tabula.plans.recommend import RANK, REG
from tabula.session import fresh_dir
from tabula.streaming.runner import ChangelogSink, run_available, stream_table

TITLES = "item_id bigint, features array<float>"
LISTS = "user_id bigint, titles array<struct<rank: int, item_id: bigint, score: float>>"


def user_factors(ratings: DataFrame, titles: DataFrame, reg: float = REG, rank: int = RANK) -> DataFrame:
    """``user_id, features``: the factors ``x`` that minimise the sum of ``(rating - x·f)^2`` plus
    ``reg * n * |x|^2`` over a user's ``n`` ratings of ``titles`` (``item_id, features``).

    A user's ratings are brought together with the titles' factors: the 65 sums of an equation take more
    room than the factors of a few titles. Users without a rating of these titles have no row.
    """
    f = [F.get("features", i).cast("double") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = [F.sum(f[i] * f[j]) for i, j in pairs] + [F.sum(f[i] * F.col("rating").cast("double")) for i in range(rank)]
    rows, columns = np.array(pairs).T

    @F.pandas_udf("array<double>")
    def solved(n: pd.Series, equation: pd.Series) -> pd.Series:
        if not len(n):
            return pd.Series([], dtype=object)
        values = np.vstack(equation)
        left = np.zeros((len(n), rank, rank))
        left[:, rows, columns] = left[:, columns, rows] = values[:, : len(rows)]
        left[:, range(rank), range(rank)] += reg * n.to_numpy()[:, None]
        return pd.Series(list(np.linalg.solve(left, values[:, len(rows) :, None])[:, :, 0]))

    rated = ratings.join(titles, "item_id").select("user_id", "rating", "features").repartition("user_id")
    equations = rated.groupBy("user_id").agg(F.count("*").alias("n"), F.array(*sums).alias("equation"))
    return equations.select("user_id", solved("n", "equation").alias("features"))


def saved_titles(spark: SparkSession, data_dir: str, work_dir: str, fitted_before: str) -> DataFrame:
    """The title factors of the model that `saved_model` keeps in ``work_dir``; none without a model."""
    path = saved_model(spark, data_dir, work_dir, fitted_before)
    if path is None:
        return spark.createDataFrame([], TITLES)
    return ALSModel.load(path).itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")


def recommend_from_stream_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, fitted_before: str = "2025-07-01", k: int = 10
) -> JobResult:
    """Each user's ``k`` best unrated titles after all events that have arrived, and the title factors.

    Started again with the same ``work_dir``, the job keeps its model and goes on behind the last event.
    """
    work_dir = work_dir or fresh_dir(spark, "recommend-from-stream")
    titles = saved_titles(spark, data_dir, work_dir, fitted_before)
    ratings = CurrentRatingsTable(spark, posixpath.join(work_dir, "current"))
    lists = ChangelogSink(spark, posixpath.join(work_dir, "lists"))

    def renew(batch: DataFrame, batch_id: int) -> None:
        ratings.upsert(batch, batch_id)
        active = batch.where(is_valid_rating()).select("user_id").distinct()
        theirs = ratings.read().join(active, "user_id", "left_semi")
        best = top_products(user_factors(theirs, titles), titles, theirs.select("user_id", "item_id"), k)
        listed = F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("titles")
        lists.write_batch(best.groupBy("user_id").agg(listed), batch_id)

    if not titles.isEmpty():
        events = stream_table(spark, data_dir, "movie_ratings")
        run_available(events.writeStream.foreachBatch(renew), posixpath.join(work_dir, "checkpoint"))
    newest = lists.latest(["user_id"], ["titles"], LISTS)
    return JobResult(newest.select("user_id", F.inline("titles")), {"title_factors": titles})


def recommend_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated titles for every user, new ones included, kept current from the rating stream with a
    model that is never refitted."""
    return recommend_from_stream_job(spark, data_dir).main
