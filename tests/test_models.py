"""Laws of the model jobs at sf0.01, where exact outputs depend on the fitting algorithm."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.plans import bodies, flowers, reviews, vectors


def _beats_majority(df):
    row = df.first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["accuracy"] > row["majority"]
    return row


def test_flower_classifiers_beat_the_majority(spark, medium_dir):
    for job in (flowers.flower_decision_tree, flowers.flower_linear_svc, flowers.flower_pca_tree,
                flowers.flower_csv_decision_tree, bodies.body_decision_tree):
        _beats_majority(job(spark, medium_dir))


def test_tree_scores_each_test_row_once(spark, medium_dir):
    result = flowers.flower_decision_tree_job(spark, medium_dir)
    preds = result.sides["predictions"]
    assert preds.count() == preds.select("flower_id").distinct().count() == result.main.first()["n_test"]


def test_body_tree_predicts_file_codes(spark, medium_dir):
    preds = bodies.body_decision_tree_job(spark, medium_dir).sides["predictions"]
    assert {r["prediction"] for r in preds.select("prediction").distinct().collect()} <= {1, 2}


def test_kmeans_assigns_nearest_centre(spark, medium_dir):
    result = flowers.flower_kmeans_job(spark, medium_dir)
    centres = np.array([r["centre"] for r in result.sides["centres"].orderBy("cluster").collect()])
    test = (
        flowers.labelled_flowers(spark, medium_dir).where("side = 'test'")
        .join(result.main, "flower_id").collect()
    )
    assert len(test) == result.main.count() > 0
    for r in test:
        x = np.array([r[m] for m in ("sepal_length", "sepal_width", "petal_length", "petal_width")])
        d = np.linalg.norm(centres - x, axis=1)
        assert r["dist"] == pytest.approx(d[r["cluster"]], rel=1e-9)
        assert d.min() >= r["dist"] - 1e-9


def test_kmeans_cost_by_k(spark, medium_dir):
    rows = flowers.flower_kmeans_cost_by_k(spark, medium_dir).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(2, 9))
    assert len({r["n"] for r in rows}) == 1
    for r in rows:
        assert len(r["sizes"]) == r["k"] and sum(r["sizes"]) == r["n"]
        assert r["sizes"] == sorted(r["sizes"], reverse=True) and r["cost"] > 0


def test_lda_bounds_and_mixtures(spark, medium_dir):
    result = flowers.flower_lda_job(spark, medium_dir)
    row = result.main.first()
    assert row["log_likelihood"] < 0
    assert row["log_perplexity"] == pytest.approx(-row["log_likelihood"] / row["total"], rel=1e-9)
    sums = result.sides["topic_mixture"].select(F.aggregate("topics", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-6).count() == 0
    top = result.sides["top_terms"].orderBy("topic", "rank").collect()
    assert len(top) == 9
    for t in range(3):
        w = [r["weight"] for r in top if r["topic"] == t]
        assert w == sorted(w, reverse=True)


def test_cross_validation_marks_one_best(spark, medium_dir):
    rows = flowers.flower_tree_cross_validation(spark, medium_dir).collect()
    assert sorted(r["depth"] for r in rows) == [3, 5, 8]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_accuracy"] == max(r["mean_accuracy"] for r in rows)
    assert all(r["mean_accuracy"] > 0.4 for r in rows)


def test_batch_score_uses_the_saved_model(spark, medium_dir):
    result = flowers.flower_model_batch_score_job(spark, medium_dir)
    df = result.main
    assert df.count() == df.select("flower_id").distinct().count()
    assert df.where("scored and prediction is null").count() == 0
    assert df.where("not scored and prediction is not null").count() == 0
    fitted = flowers.labelled_flowers(spark, medium_dir).join(df, "flower_id")
    hit = fitted.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    majority = fitted.groupBy("label").count().agg(F.max("count")).first()[0] / fitted.count()
    assert hit > majority


def test_text_classifiers(spark, medium_dir):
    nb = reviews.review_sentiment_job(spark, medium_dir)
    row = _beats_majority(nb.main)
    assert nb.sides["predictions"].count() == row["n_test"]
    _beats_majority(reviews.review_sentiment_svc(spark, medium_dir))


def test_term_counts(spark, medium_dir):
    counts = reviews.review_term_counts(spark, medium_dir)
    words = reviews.reviews(spark, medium_dir).select(
        "review_id", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("d")
    )
    bad = counts.join(words, "review_id").where(
        (F.col("n_terms") != F.col("n")) | (F.col("n_buckets") > F.col("d"))
        | ((F.col("n") > 0) & (F.col("n_buckets") < 1))
    )
    assert bad.count() == 0


def test_review_topics(spark, medium_dir):
    result = reviews.review_topics_job(spark, medium_dir)
    q = result.sides["fit_quality"].first()
    assert q["log_likelihood"] < 0
    assert q["log_perplexity"] == pytest.approx(-q["log_likelihood"] / q["tokens"], rel=1e-9)
    top = result.sides["top_terms"].collect()
    assert len(top) == 9 and all(0 < r["weight"] <= 1 for r in top)
    sized = result.main.join(reviews.reviews(spark, medium_dir).select("review_id", F.size("words").alias("n")), "review_id")
    mix = sized.select("n", "topics", F.aggregate("topics", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert mix.where((F.col("n") > 0) & (F.abs(F.col("s") - 1) > 1e-6)).count() == 0
    assert mix.where(F.exists("topics", lambda x: x < 0)).count() == 0
    assert mix.where(F.size("topics") != 3).count() == 0


def test_pca_components_are_orthonormal_and_signed(spark, medium_dir):
    vecs = vectors.valid_vectors(spark, medium_dir)
    comps = np.array(vectors.principal_components(vecs, "vec", 3))
    assert np.allclose(comps @ comps.T, np.eye(3), atol=1e-9)
    for c in comps:
        assert c[np.argmax(np.abs(c))] > 0
    data = np.array([r["vec"] for r in vecs.collect()])
    w, v = np.linalg.eigh(np.cov(data, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:3]].T
    for a, b in zip(comps, top):
        assert abs(abs(float(a @ b)) - 1) < 1e-6


def test_class_metrics_agree_with_accuracy(spark, medium_dir):
    result = flowers.flower_decision_tree_job(spark, medium_dir)
    metrics = flowers.flower_tree_class_metrics(spark, medium_dir).collect()
    report = result.main.first()
    assert sum(r["support"] for r in metrics) == report["n_test"] == sum(r["predicted"] for r in metrics)
    hits = sum(r["true_positives"] for r in metrics)
    assert hits / report["n_test"] == pytest.approx(report["accuracy"])
    for r in metrics:
        if r["precision"] is not None and r["recall"] is not None and r["precision"] + r["recall"] > 0:
            assert r["f1"] == pytest.approx(2 * r["precision"] * r["recall"] / (r["precision"] + r["recall"]))


def test_discriminative_words_are_the_top_statistics(spark, medium_dir):
    top = reviews.review_discriminative_words(spark, medium_dir).orderBy("rank").collect()
    every = reviews.review_word_chi_square(spark, medium_dir).where("statistic is not null").collect()
    best = sorted(every, key=lambda r: (-r["statistic"], r["word"]))[:20]
    assert [r["word"] for r in top] == [r["word"] for r in best]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert {r["leaning"] for r in top} <= {"pos", "neg", "none"}


def test_distinct_raters_estimate_within_tolerance(spark, medium_dir):
    from tabula.plans import ratings

    got = {r["item_id"]: r for r in ratings.item_distinct_users_approx(spark, medium_dir).collect()}
    exact = {
        r["item_id"]: (r["rows"], r["users"])
        for r in ratings.read_table(spark, medium_dir, "movie_ratings").groupBy("item_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
        ).collect()
    }
    assert set(got) == set(exact)
    for item, (rows, users) in exact.items():
        assert got[item]["rows"] == rows and got[item]["users"] <= rows
        assert abs(got[item]["users"] - users) <= (2 if users < 20 else 0.1 * users)


def test_review_length_quantiles_within_rank_error(spark, medium_dir):
    df = reviews.review_length_quantiles_approx(spark, medium_dir).collect()
    lengths = {}
    for r in reviews.reviews(spark, medium_dir).select("polarity", F.size("words").alias("n")).collect():
        lengths.setdefault(r["polarity"], []).append(r["n"])
    for r in df:
        vals = sorted(lengths[r["polarity"]])
        n = len(vals)
        assert r["n"] == n and r["max_len"] == vals[-1]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"]), (0.99, r["p99"])):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
