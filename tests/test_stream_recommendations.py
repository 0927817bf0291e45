"""Recommendations from the stream: factors against a direct solution, lists against all scores."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tabula.sources.tables import SCHEMAS
from tabula.streaming.recommendations import recommend_from_stream_job, user_factors

UTC = dt.timezone.utc


def _events(users, month, seed):
    """Made-up ratings: some repeated, some invalid, some given again later."""
    rng, rows = np.random.default_rng(seed), []
    for user in users:
        for item in rng.choice(30, 12, replace=False).tolist():
            at = dt.datetime(2025, month, 1 + int(rng.integers(20)), tzinfo=UTC)
            rows.append((user, item, float(rng.integers(0, 7)), at, at + dt.timedelta(hours=1)))
    return rows + rows[:5]


def _write(spark, rows, path):
    columns = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
    table = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating float, rated_at timestamp, loaded_at timestamp")
    wanted = spark.createDataFrame([], SCHEMAS["movie_ratings"]).columns
    assert set(wanted) == set(columns)
    table.select(*wanted).coalesce(1).write.parquet(path)


def _current(rows):
    latest = {}
    for user, item, rating, at, _ in rows:
        if 1 <= rating <= 5:
            latest[user, item] = max(latest.get((user, item), (at, rating)), (at, rating))
    return {key: rating for key, (_, rating) in latest.items()}


def _check(result, rows):
    factors = {r["item_id"]: np.array(r["features"], float) for r in result.sides["title_factors"].collect()}
    got, rated = defaultdict(list), defaultdict(dict)
    for r in result.main.collect():
        got[r["user_id"]].append((r["rank"], r["item_id"], r["score"]))
    for (user, item), rating in _current(rows).items():
        rated[user][item] = rating
    assert set(got) == {user for user, items in rated.items() if set(items) & set(factors)}
    for user, places in got.items():
        known = [i for i in rated[user] if i in factors]
        f = np.array([factors[i] for i in known])
        x = np.linalg.solve(f.T @ f + 0.01 * len(known) * np.eye(10), f.T @ [rated[user][i] for i in known])
        scores = sorted((float(x @ v) for i, v in factors.items() if i not in rated[user]), reverse=True)[:10]
        places.sort()
        assert [p[0] for p in places] == list(range(1, len(scores) + 1))
        assert len({p[1] for p in places}) == len(places) and not {p[1] for p in places} & set(rated[user])
        assert [p[2] for p in places] == pytest.approx(scores, rel=1e-4, abs=1e-4)


def test_lists_follow_the_stream_over_a_restart(spark, tmp_path):
    data, work = tmp_path / "data", str(tmp_path / "work")
    data.mkdir()
    first, later = _events(range(1, 9), 5, 1), _events(range(6, 12), 8, 2)
    _write(spark, first, str(data / "movie_ratings.parquet"))
    result = recommend_from_stream_job(spark, str(data), work_dir=work)
    _check(result, first)
    titles = sorted(result.sides["title_factors"].collect())
    _write(spark, later, str(data / "movie_ratings-2.parquet"))
    result = recommend_from_stream_job(spark, str(data), work_dir=work)
    _check(result, first + later)
    assert sorted(result.sides["title_factors"].collect()) == titles  # never refitted


def test_no_early_rating_gives_no_lists(spark, tmp_path):
    _write(spark, _events([1], 9, 3), str(tmp_path / "movie_ratings.parquet"))
    assert recommend_from_stream_job(spark, str(tmp_path), work_dir=str(tmp_path / "work")).main.isEmpty()


def test_sums_of_a_users_equation_are_not_shuffled(spark):
    ratings = spark.range(100).selectExpr("id % 7 AS user_id", "id AS item_id", "float(1 + id % 5) AS rating")
    titles = spark.range(100).selectExpr("id AS item_id", "transform(sequence(1, 10), i -> float(i * id % 11)) AS features")
    plan = user_factors(ratings, titles)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("partial_sum") < plan.index("Exchange")
