"""Streaming jobs: a run stopped after part of the input and restarted from its checkpoint gives
the same final result as one uninterrupted run, and the same as the batch definition."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabula.plans import ratings, reviews
from tabula.streaming import rating_streams, review_streams
from tabula.streaming.runner import ChangelogSink


def _split_table(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in row order; repeats of a row may land in other parts."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = os.path.join(dest, f"{name}-{k:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def _restart_equals_one_run(spark, tmp_path, small_dir, name, job, **kw):
    staged = tmp_path / "staged"
    live = tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    paths = _split_table(small_dir, name, str(staged), 3)
    work = str(tmp_path / "work")
    os.rename(paths[0], live / os.path.basename(paths[0]))
    first = _rows(job(spark, str(live), work_dir=work, **kw))
    for p in paths[1:]:
        os.rename(p, live / os.path.basename(p))
    resumed = _rows(job(spark, str(live), work_dir=work, **kw))
    again = _rows(job(spark, str(live), work_dir=work, **kw))  # nothing new: a no-op run
    fresh = _rows(job(spark, str(live), work_dir=str(tmp_path / "fresh"), **kw))
    assert resumed == fresh == again
    assert len(first) <= len(resumed)
    return str(live), resumed


def test_ingest_drops_repeats_across_restarts(spark, tmp_path, small_dir):
    live, got = _restart_equals_one_run(spark, tmp_path, small_dir, "movie_ratings", rating_streams.rating_stream_ingest)
    expected = _rows(ratings.distinct_events(spark, small_dir))
    assert got == expected


def test_user_stats_across_restarts(spark, tmp_path, small_dir):
    live, got = _restart_equals_one_run(spark, tmp_path, small_dir, "movie_ratings", rating_streams.rating_stream_user_stats)
    events = ratings.distinct_events(spark, small_dir)
    assert len(got) == events.select("user_id").distinct().count()
    total = sum(r[1] for r in got)
    assert total == events.count()


def test_current_upsert_across_restarts(spark, tmp_path, small_dir):
    live, got = _restart_equals_one_run(spark, tmp_path, small_dir, "movie_ratings", rating_streams.rating_stream_current_upsert)
    assert got == _rows(ratings.current_ratings_of(spark, small_dir))


def test_hourly_and_daily_reports_across_restarts(spark, tmp_path, small_dir):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    _restart_equals_one_run(spark, tmp_path / "a", small_dir, "movie_ratings", rating_streams.rating_stream_item_hourly)
    _, top = _restart_equals_one_run(
        spark, tmp_path / "b", small_dir, "movie_ratings", rating_streams.rating_stream_daily_top_items
    )
    per_day = {}
    for day, rank, item, n in top:
        per_day.setdefault(day, []).append((rank, n, item))
    for rows in per_day.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all((a[1], -a[2]) >= (b[1], -b[2]) for a, b in zip(rows, rows[1:]))


def test_hourly_distinct_users_within_tolerance(spark, tmp_path, small_dir):
    got = rating_streams.rating_stream_hourly_users_approx(spark, small_dir, work_dir=str(tmp_path / "w")).collect()
    events = ratings.read_table(spark, small_dir, "movie_ratings").where(
        (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) <= 24 * 3600 * 1_000_000
    )
    exact = {
        r["w"]: (r["rows"], r["users"])
        for r in events.groupBy(F.window("rated_at", "1 hour").start.alias("w")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    assert len(got) == len(exact)
    for r in got:
        rows, users = exact[r["window_start"]]
        assert r["rows"] == rows and r["users"] <= rows
        assert abs(r["users"] - users) <= (2 if users < 20 else 0.1 * users)


def test_rating_lines_parse_across_restarts(spark, tmp_path, small_dir):
    _, got = _restart_equals_one_run(spark, tmp_path, small_dir, "rating_lines", rating_streams.rating_lines_stream_parse)
    assert got == _rows(ratings.rating_ingest(spark, small_dir))


def test_review_scoring_across_restarts(spark, tmp_path, small_dir):
    model_dir = str(tmp_path / "model")
    review_streams.fit_sentiment_model(spark, small_dir, model_dir)
    _, got = _restart_equals_one_run(
        spark, tmp_path, small_dir, "review_lines", review_streams.review_stream_scoring, model_dir=model_dir
    )
    from pyspark.ml import PipelineModel

    batch = PipelineModel.load(model_dir).transform(reviews.reviews(spark, small_dir)).select(
        "review_id", "label", F.col("prediction").cast("int")
    )
    assert got == _rows(batch)


def test_model_refresh_serves_top_lists_of_the_latest_fit(spark, tmp_path, small_dir):
    served = rating_streams.rating_stream_model_refresh(spark, small_dir, work_dir=str(tmp_path / "w")).collect()
    users = {r["user_id"] for r in ratings.current_ratings_of(spark, small_dir).select("user_id").distinct().collect()}
    titles = ratings.current_ratings_of(spark, small_dir).select("item_id").distinct().count()
    per_user = {}
    for r in served:
        per_user.setdefault(r["user_id"], []).append(r)
    assert set(per_user) == users
    assert len({r["model_version"] for r in served}) == 1
    for rows in per_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, titles) + 1))
        assert all(b["score"] <= a["score"] + 1e-6 for a, b in zip(rows, rows[1:]))


def test_changelog_reads_start_from_the_last_snapshot(spark, scratch):
    sink, expected = ChangelogSink(spark, scratch, compact_every=3), {}
    for batch in range(8):
        rows = [(batch % 3, batch), (10 + batch, batch)]
        sink.write_batch(spark.createDataFrame(rows, "key long, value long"), batch)
        expected.update(rows)
        if batch != 5:
            assert dict(sink.latest(["key"], ["value"]).collect()) == expected
    assert sorted(sink.snapshots.committed()) == [2, 6]
