"""The estimator constructors build working pipelines on small made-up tables."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabula.models import estimators as est


def test_feature_and_classifier_constructors(spark):
    rows = [(float(i % 7), float(i % 5), float((i % 7) > 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "a double, b double, label double")
    for model in (est.naive_bayes(), est.linear_svc(), est.decision_tree(), est.logistic_regression(max_iter=5)):
        fitted = Pipeline(stages=[est.assemble_features(["a", "b"], "features"), model]).fit(df)
        acc = fitted.transform(df).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        assert acc > 0.5
    pca = Pipeline(stages=[est.assemble_features(["a", "b"], "raw"), est.pca_project(k=1)]).fit(df)
    assert len(pca.transform(df).first()["features"]) == 1
    lin = Pipeline(stages=[est.assemble_features(["a"], "features"), est.linear_regression(label="b")]).fit(df)
    assert lin.stages[-1].coefficients.size == 1
    iso = est.isotonic_regression("a", "b").fit(df)
    assert iso.boundaries.size > 0


def test_text_cluster_topic_and_rating_constructors(spark):
    # Made-up documents and ratings.
    docs = spark.createDataFrame([(i, ["a", "b"] if i % 2 else ["c", "d", "c"]) for i in range(20)], "id long, words array<string>")
    tfidf = Pipeline(stages=[est.hashing_tf(num_features=64), est.tf_idf()]).fit(docs).transform(docs)
    assert tfidf.first()["features"].size == 64
    km = est.kmeans(k=2).fit(tfidf)
    assert len(km.clusterCenters()) == 2
    lda = est.lda(features="tf", k=2, max_iter=5).fit(tfidf)
    top = est.lda_top_terms(lda, 2).collect()
    assert len(top) == 4 and all(r["rank"] in (1, 2) for r in top)
    ratings = spark.createDataFrame([(u, i, float((u + i) % 5 + 1)) for u in range(6) for i in range(5)], "user int, item int, rating double")
    model = est.als(rank=2, max_iter=5).fit(ratings)
    recs = est.als_recommend(model, spark.createDataFrame([(1,), (99,)], "user int"), k=3).collect()
    assert sorted({r["user"] for r in recs}) == [1] and [r["rank"] for r in recs] == [1, 2, 3]
