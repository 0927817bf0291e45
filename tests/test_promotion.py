"""The better of two rating models is in service afterwards, and stays there over a second run."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from tabula.plans.promotion import recommender_model_promotion_job
from tabula.sources.tables import read_table


def test_better_model_takes_over(spark, small_dir, scratch):
    result = recommender_model_promotion_job(spark, small_dir, work_dir=scratch)
    row, now = result.main.first(), result.sides["in_service"].first()
    live = recommender_model_promotion_job(spark, small_dir, work_dir=scratch)  # nothing is fitted again
    assert (live.main.first(), live.sides["in_service"].first()) == (row, now)
    assert row["n_test"] > 0 and row["promoted"] == (row["rmse_candidate"] < row["rmse_live"])
    assert now["version"] == (20251001 if row["promoted"] else 20250701)
    model = ALSModel.load(now["path"])
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    titles = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    early = read_table(spark, small_dir, "movie_ratings").where("rating between 1 and 5 and loaded_at < timestamp'2025-07-01T00:00:00Z'").collect()
    new = read_table(spark, small_dir, "movie_ratings").where("rating between 1 and 5 and loaded_at >= timestamp'2025-10-01T00:00:00Z'")
    known = {r["user_id"] for r in early}, {r["item_id"] for r in early}
    test = [r for r in new.distinct().collect() if r["user_id"] in known[0] and r["item_id"] in known[1]]
    assert len(test) == row["n_test"]
    error = np.sqrt(np.mean([(users[r["user_id"]] @ titles[r["item_id"]] - r["rating"]) ** 2 for r in test]))
    assert error == pytest.approx(min(row["rmse_live"], row["rmse_candidate"]), rel=1e-4)


def test_without_newer_ratings_the_live_model_stays(spark, small_dir, scratch):
    result = recommender_model_promotion_job(spark, small_dir, work_dir=scratch, live_day="2000-01-01", candidate_day="2000-02-01")
    assert tuple(result.main.first())[1:] == (None, None, False)
