"""Physical plans: no row-at-a-time Python, filters pushed to the scan, only needed columns read."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import datetime

import pytest

from tabula.plans import bodies, flowers, rain, ratings, reviews, vectors
from tabula.sources.tables import SCHEMAS

SQL_JOBS = {
    "flower_column_summary": flowers.flower_column_summary,
    "flower_quality_report": flowers.flower_quality_report,
    "flower_random_preview": flowers.flower_random_preview,
    "body_summary_by_sex": bodies.body_summary_by_sex,
    "rain_station_summary": rain.rain_station_summary,
    "rain_year_correlation": rain.rain_year_correlation,
    "rating_daily_activity": ratings.rating_daily_activity,
    "item_rating_summary": ratings.item_rating_summary,
    "item_distinct_users_approx": ratings.item_distinct_users_approx,
    "review_tfidf": reviews.review_tfidf,
    "review_doc_freq": reviews.review_doc_freq,
    "review_term_counts": reviews.review_term_counts,
    "vector_gram_matrix": vectors.vector_gram_matrix,
    "vector_add": vectors.vector_add,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_no_row_at_a_time_python(spark, small_dir, name):
    plan = _plan(SQL_JOBS[name](spark, small_dir))
    assert "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(flowers.flower_naive_bayes(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "In(species" in pushed and "IsNotNull(sepal_length)" in pushed


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(ratings.item_distinct_users_approx(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<user_id:bigint,item_id:bigint>"
    plan = _plan(rain.rain_station_summary(spark, small_dir))
    assert "layout" in re.search(r"PushedFilters: \[(.*)\]", plan).group(1)


def _window_partition_specs(plan: str) -> list[str]:
    specs = []
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if re.match(r"\(\d+\) Window\b", line.strip()):
            args = next(x for x in lines[i:] if x.strip().startswith("Arguments:"))
            specs.append(re.search(r"\], \[(.*?)\], \[", args).group(1))
    return specs


def test_windows_are_partitioned_or_after_a_limit(spark, small_dir):
    # Rainfall positions use range-partitioned running totals: no window over a station at all.
    assert _window_partition_specs(_plan(rain.rain_year_pairs(spark, small_dir))) == []
    specs = _window_partition_specs(_plan(ratings.user_rating_summary(spark, small_dir)))
    assert all(s for s in specs)
    preview = _plan(flowers.flower_random_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in preview


def test_user_summary_sends_the_latest_rating_time_once(spark, scratch):
    day = [None, *(datetime(2025, 1, d) for d in range(1, 10))]
    rows = [  # made up for this test
        (1, 10, 4.0, day[2], day[2]),
        (1, 10, 4.0, day[2], day[2]),
        (1, 10, 3.0, day[5], day[5]),
        (1, 10, 9.0, day[9], day[9]),
        (1, 11, 5.0, None, day[1]),
        (2, 10, None, day[1], day[1]),
        (3, 10, 2.0, None, None),
        (None, 12, 1.0, day[3], day[3]),
    ]
    spark.createDataFrame(rows, SCHEMAS["movie_ratings"]).write.parquet(f"{scratch}/movie_ratings.parquet")
    summary = ratings.user_rating_summary(spark, scratch)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max(CASE WHEN") == 1
    assert {tuple(r) for r in summary.collect()} == {
        (1, 2, 4.0, day[2], day[5], 1),
        (3, 1, 2.0, None, None, 0),
        (None, 1, 1.0, day[3], day[3], 0),
    }
