"""Versions of the rating model, and which of them is in service.

A version is named by the day before which its ratings were loaded. It is recorded only once its files
are complete, and comes into service by a record of its own, so readers never meet half a model.
"""

from __future__ import annotations

import posixpath

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.models.evaluation import rmse
from tabula.operators.current import current_ratings, is_valid_rating
from tabula.plans.job import JobResult
from tabula.plans.recommend import fit_ratings
from tabula.session import fresh_dir
from tabula.sinks import CommittedBatches, stored
from tabula.sources.tables import read_table


def _midnight(day: str) -> Column:
    return F.to_timestamp(F.lit(f"{day}T00:00:00Z"))


def _for_model(ratings: DataFrame) -> DataFrame:
    return ratings.select(F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"), "rating")


def saved_model(spark: SparkSession, data_dir: str, work_dir: str, day: str) -> str | None:
    """The folder of the rating model fitted on what was loaded before ``day`` (UTC, ``yyyy-mm-dd``); it is
    fitted and saved first where ``work_dir`` has no such version. None without any such rating."""
    versions, version = CommittedBatches(spark, posixpath.join(work_dir, "models")), int(day.replace("-", ""))
    if version not in versions.committed():
        early = read_table(spark, data_dir, "movie_ratings").where(F.col("loaded_at") < _midnight(day))
        known = stored(_for_model(current_ratings(early)), "known-ratings")
        path = None if known.isEmpty() else fresh_dir(spark, "rating-model")
        if path:
            fit_ratings(known).save(path)
        versions.write(spark.createDataFrame([(path,)], "path string"), version)
    return versions.read(version).first()["path"]


def recommender_model_promotion_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, live_day: str = "2025-07-01", candidate_day: str = "2025-10-01"
) -> JobResult:
    """Compare a model of newer data with the one in service on ratings that neither has seen.

    ``work_dir`` keeps the versions. The live model is the last one that came into service there before the
    candidate's day, and the model of ``live_day`` on the first run. The second output names the model in
    service afterwards.
    """
    work_dir = work_dir or fresh_dir(spark, "model-promotion")
    service = CommittedBatches(spark, posixpath.join(work_dir, "in-service"))
    candidate_version = int(candidate_day.replace("-", ""))
    served = max((v for v in service.committed() if v < candidate_version), default=None)
    if served is None:
        live = saved_model(spark, data_dir, work_dir, live_day)
        served = int(live_day.replace("-", ""))
        service.write(spark.createDataFrame([(live,)], "path string"), served)
    else:
        live = service.read(served).first()["path"]
    candidate = saved_model(spark, data_dir, work_dir, candidate_day)
    newest = read_table(spark, data_dir, "movie_ratings").where(is_valid_rating() & (F.col("loaded_at") >= _midnight(candidate_day)))
    test = _for_model(newest.distinct())
    if live and candidate:
        # Both models leave out users and titles they don't know; the candidate knows all of the live one's.
        test = ALSModel.load(live).transform(test).withColumnRenamed("prediction", "live")
        test = ALSModel.load(candidate).transform(test).withColumnRenamed("prediction", "candidate")
    else:
        test = test.limit(0).withColumns({"live": F.lit(None).cast("float"), "candidate": F.lit(None).cast("float")})
    found = test.agg(F.count("*").alias("n"), rmse("rating", "live").alias("live"), rmse("rating", "candidate").alias("candidate")).first()
    better = bool(found["n"]) and found["candidate"] < found["live"]
    if better:
        service.write(spark.createDataFrame([(candidate,)], "path string"), candidate_version)
    main = spark.createDataFrame([(*found, better)], "n_test bigint, rmse_live double, rmse_candidate double, promoted boolean")
    now = spark.createDataFrame([(candidate_version, candidate) if better else (served, live)], "version bigint, path string")
    return JobResult(main, {"in_service": now})


def recommender_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the rating model in service and of one fitted on newer data, on the newest ratings, and
    whether the newer one took over."""
    return recommender_model_promotion_job(spark, data_dir).main
