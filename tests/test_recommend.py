"""Laws of the rating-model jobs at sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tabula.plans import recommend


def _sd(values):
    return float(np.std(np.asarray(values, dtype=float)))


def test_factors_cover_exactly_the_training_ids(spark, medium_dir):
    factors = recommend.als_fit_factors(spark, medium_dir)
    train = recommend.rating_pairs(spark, medium_dir).where("side = 'train'")
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    items = {r[0] for r in train.select("item_id").distinct().collect()}
    got = factors.collect()
    assert {r["id"] for r in got if r["kind"] == "user"} == users
    assert {r["id"] for r in got if r["kind"] == "item"} == items
    assert all(len(r["factors"]) == 10 for r in got)
    u = {r["id"]: np.array(r["factors"]) for r in got if r["kind"] == "user"}
    i = {r["id"]: np.array(r["factors"]) for r in got if r["kind"] == "item"}
    pairs = train.select("user_id", "item_id", "rating").collect()
    err = np.sqrt(np.mean([(u[p[0]] @ i[p[1]] - p[2]) ** 2 for p in pairs]))
    assert err < 0.5 * _sd([p[2] for p in pairs])


def test_cold_start_pairs_are_dropped(spark, medium_dir):
    scored = recommend.als_predict_cold_start(spark, medium_dir)
    pairs = recommend.rating_pairs(spark, medium_dir)
    train = pairs.where("side = 'train'")
    test = pairs.where("side = 'test'")
    known = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi"
    )
    assert scored.count() == known.count() > 0
    rows = scored.collect()
    assert not any(np.isnan(r["prediction"]) for r in rows)
    err = np.sqrt(np.mean([(r["prediction"] - r["rating"]) ** 2 for r in rows]))
    assert err < _sd([r["rating"] for r in rows])


def test_top_k_lists(spark, medium_dir):
    recs = recommend.als_recommend_top_k(spark, medium_dir).collect()
    train = recommend.rating_pairs(spark, medium_dir).where("side = 'train'")
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    n_items = train.select("item_id").distinct().count()
    per_user = {}
    for r in recs:
        per_user.setdefault(r["user_id"], []).append(r)
    assert set(per_user) == users
    for rows in per_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, n_items) + 1))
        assert len({r["item_id"] for r in rows}) == len(rows)
        scores = [r["score"] for r in rows]
        assert all(b <= a + 1e-6 for a, b in zip(scores, scores[1:]))


def test_persisted_model_scores_with_saved_factors(spark, medium_dir):
    result = recommend.recommender_model_persist_job(spark, medium_dir)
    model = ALSModel.load(result.sides["model_dir"].first()["path"])
    u = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    i = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    rows = result.main.collect()
    assert len(rows) == recommend.rating_pairs(spark, medium_dir).count()
    for r in rows[:2000]:
        assert r["prediction"] == pytest.approx(float(u[r["user_id"]] @ i[r["item_id"]]), rel=1e-4, abs=1e-4)
    err = np.sqrt(np.mean([(r["prediction"] - r["rating"]) ** 2 for r in rows]))
    assert err < 0.5 * _sd([r["rating"] for r in rows])


def test_similar_items_are_exact(spark, medium_dir):
    result = recommend.similar_items_job(spark, medium_dir)
    factors = {r["item_id"]: np.array(r["features"], dtype=float) for r in result.sides["item_factors"].collect()}
    ids = [k for k, v in factors.items() if np.linalg.norm(v) > 0]
    unit = {k: factors[k] / np.linalg.norm(factors[k]) for k in ids}
    got = {}
    for r in result.main.collect():
        got.setdefault(r["item_id"], []).append(r)
    assert set(got) == set(ids)
    for k, rows in got.items():
        rows.sort(key=lambda r: r["rank"])
        sims = sorted(((-(float(unit[k] @ unit[j])), j) for j in ids if j != k))[: len(rows)]
        assert len(rows) == min(10, len(ids) - 1)
        assert all(r["other_id"] != k for r in rows) and len({r["other_id"] for r in rows}) == len(rows)
        for r, (neg, _) in zip(rows, sims):
            assert r["cosine"] == pytest.approx(-neg, abs=1e-9)
            assert -1 - 1e-12 <= r["cosine"] <= 1 + 1e-12


def test_hyperparameter_search(spark, medium_dir):
    rows = recommend.als_hyperparameter_search(spark, medium_dir).collect()
    assert len(rows) == 6 and len({r["n_test"] for r in rows}) == 1
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in rows)


def test_movie_recommend(spark, medium_dir):
    result = recommend.movie_recommend_job(spark, medium_dir)
    row = result.main.first()
    assert row["n_train"] > 0 and row["n_test"] > 0 and row["rmse"] < row["sd"]
    top = result.sides["top_titles"]
    assert top.select("user_id").distinct().count() >= 1
    assert top.groupBy("user_id").agg(F.max("rank").alias("m")).where("m > 10").count() == 0


def test_blocks_of_the_rating_model_follow_the_slots_not_the_ratings():
    from tabula.plans.recommend import als_blocks

    assert als_blocks(20_000, 12) == als_blocks(18_000_000, 12) == (12, 7)
    assert als_blocks(110_000_000, 12) == als_blocks(135_000_000, 12) == (12, 7)
    assert als_blocks(280_000_000, 12) == (15, 15)
