"""Jobs on saved models, time-ordered tests, cross-validation, title sets and the streamed lateness report."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tabula.operators.current import current_ratings
from tabula.plans import flowers, ratings, recommend, reviews
from tabula.sources.tables import read_table
from tabula.streaming import rating_streams


def test_saved_flower_pipeline_scores_raw_lines(spark, medium_dir):
    job = flowers.flower_pipeline_persist_job(spark, medium_dir)
    rows = {r["line_id"]: r for r in job.main.collect()}
    again = flowers.flower_pipeline_persist_job(spark, medium_dir, job.sides["model_dir"].first()["path"])
    assert {r["line_id"]: r for r in again.main.collect()} == rows
    assert len(rows) == read_table(spark, medium_dir, "flower_lines").count()
    parsed = {r["line_id"]: r["label"] for r in flowers.flower_prep(spark, medium_dir).collect()}
    assert {i: r["label"] for i, r in rows.items() if r["label"] is not None} == parsed
    assert all((r["prediction"] is not None) == r["scored"] for r in rows.values())
    held_out = [r for r in rows.values() if r["label"] is not None]
    right = np.mean([r["prediction"] == r["label"] for r in held_out])
    assert right > np.bincount([r["label"] for r in held_out]).max() / len(held_out)


def test_chosen_users_get_the_best_titles_of_the_saved_model(spark, medium_dir):
    job = recommend.recommend_chosen_users_job(spark, medium_dir)
    model = ALSModel.load(job.sides["model_dir"].first()["path"])
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    titles = np.array([r["features"] for r in model.itemFactors.collect()])
    lists = defaultdict(list)
    for r in job.main.orderBy("user_id", "rank").collect():
        lists[r["user_id"]].append(r["score"])
    assert lists and set(lists) <= set(users)
    for user, scores in lists.items():
        best = np.sort(titles @ users[user])[::-1][:10]
        assert np.allclose(scores, best, atol=1e-4)


def test_backtest_splits_by_time(spark, medium_dir):
    events = read_table(spark, medium_dir, "movie_ratings").where("rating between 1 and 5").distinct().toPandas()
    times = events["rated_at"].sort_values().reset_index(drop=True)
    cutoff = times[int(np.ceil(len(times) * 0.8)) - 1]
    job = recommend.recommender_time_backtest_job(spark, medium_dir)
    row = job.main.first()
    assert row["cutoff"] == cutoff.to_pydatetime()
    past = events[events["rated_at"] <= cutoff]
    known = set(zip(past["user_id"], past["item_id"]))
    users, titles = set(past["user_id"]), set(past["item_id"])
    pairs = set(zip(events["user_id"], events["item_id"])) - known
    later = {(user, title) for user, title in pairs if user in users and title in titles}
    assert row["n_train"] == len(known)
    assert {(r["user_id"], r["item_id"]) for r in job.sides["predictions"].collect()} == later
    assert row["n_test"] == len(later)


def test_smoothing_is_chosen_once(spark, medium_dir):
    rows = reviews.review_sentiment_cross_validation(spark, medium_dir).collect()
    docs = reviews.reviews(spark, medium_dir)
    assert [r["smoothing"] for r in rows] == [0.1, 1.0, 10.0]
    assert {r["reviews"] for r in rows} == {docs.count()}
    best = max(r["mean_accuracy"] for r in rows)
    assert [r["mean_accuracy"] == best for r in rows if r["best"]] == [True]
    larger = docs.groupBy("label").count().agg(F.max("count")).first()[0] / docs.count()
    assert all(r["mean_accuracy"] > larger for r in rows)


def test_title_sets_equal_counting_all_sets(spark, medium_dir):
    liked = defaultdict(set)
    for r in current_ratings(read_table(spark, medium_dir, "movie_ratings")).where("rating >= 4").collect():
        liked[r["item_id"]].add(r["user_id"])
    n = len(set().union(*liked.values()))
    often = {(t,): users for t, users in sorted(liked.items()) if 20 * len(users) >= n}
    expected, level = {}, often
    while level:
        bigger = {}
        for (a, x), (b, y) in combinations(level.items(), 2):
            if a[:-1] == b[:-1] and 20 * len(x & y) >= n:
                bigger[(*a, b[-1])] = x & y
        expected |= {titles: (len(users), len(users) / n) for titles, users in bigger.items()}
        level = bigger
    rows = recommend.titles_liked_together(spark, medium_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(r["titles"]): (r["users"], pytest.approx(r["share"])) for r in rows} == expected


def test_streamed_lateness_report_equals_the_batch_report(spark, medium_dir, scratch):
    expected = sorted(map(tuple, ratings.rating_late_arrivals(spark, medium_dir).collect()))
    for _ in range(2):  # the second run resumes and finds nothing new
        report = rating_streams.rating_stream_late_report(spark, medium_dir, work_dir=scratch)
        assert sorted(map(tuple, report.collect())) == expected


def test_full_run_goes_on_behind_finished_stages(spark, medium_dir, scratch):
    first = recommend.recommender_full_run_job(spark, medium_dir, scratch)
    again = recommend.recommender_full_run_job(spark, medium_dir, scratch)
    assert again.sides["model_dir"].first() == first.sides["model_dir"].first()
    rows = first.main.collect()
    assert sorted(again.main.collect()) == sorted(rows)
    rated = {tuple(r) for r in first.sides["ratings"].select("user_id", "item_id").collect()}
    titles = len({i for _, i in rated})
    seen = {u: titles - n for u, n in first.sides["ratings"].groupBy("user_id").count().collect()}
    lists = defaultdict(set)
    for r in rows:
        lists[r["user_id"]].add(r["item_id"])
    assert not rated & {(r["user_id"], r["item_id"]) for r in rows}
    assert {u: len(items) for u, items in lists.items()} == {u: min(10, n) for u, n in seen.items() if n}
