"""The estimators of the modelling programs, with those programs' settings as defaults.

Each function returns a configured ``pyspark.ml`` estimator (or a fitted model's derived table),
so it composes into a ``Pipeline``. Seeds are always fixed: the default estimator seed is a hash
of the class name that differs between Python processes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans, LDA, LDAModel
from pyspark.ml.feature import IDF, PCA, HashingTF, VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def assemble_features(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack numeric columns into one vector, in order; a NULL fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def hashing_tf(words: str = "words", output: str = "tf", num_features: int = 262144) -> HashingTF:
    """Raw term counts in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=words, outputCol=output, numFeatures=num_features)


def tf_idf(tf: str = "tf", output: str = "features", min_doc_freq: int = 0) -> IDF:
    """Counts times ``ln((N + 1) / (df + 1))``, with df counted per bucket on the fit data."""
    return IDF(inputCol=tf, outputCol=output, minDocFreq=min_doc_freq)


def pca_project(features: str = "raw", output: str = "features", k: int = 3) -> PCA:
    """Projection on the top-k covariance eigenvectors (the mean is not subtracted)."""
    return PCA(k=k, inputCol=features, outputCol=output)


def naive_bayes(features: str = "features", label: str = "label", smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes; features must not be negative."""
    return NaiveBayes(featuresCol=features, labelCol=label, modelType="multinomial", smoothing=smoothing)


def linear_svc(features: str = "features", label: str = "label", max_iter: int = 20, reg: float = 0.1) -> LinearSVC:
    """Binary linear SVM, hinge loss and L2 penalty; labels 0 and 1."""
    return LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg)


def decision_tree(features: str = "features", label: str = "label", max_depth: int = 5,
                  max_bins: int = 32) -> DecisionTreeClassifier:
    """Gini classification tree."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=SEED
    )


def logistic_regression(features: str = "features", label: str = "label", max_iter: int = 1, reg: float = 0.3,
                        l1_ratio: float = 0.8, family: str = "auto") -> LogisticRegression:
    """Elastic-net logistic regression, binomial or multinomial by the class count."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio, family=family
    )


def linear_regression(features: str = "features", label: str = "label", max_iter: int = 10, reg: float = 0.3,
                      l1_ratio: float = 0.8) -> LinearRegression:
    """Elastic-net least squares with intercept and standardisation."""
    return LinearRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio,
        standardization=True, fitIntercept=True, solver="normal",
    )


def isotonic_regression(feature: str = "features", label: str = "label") -> IsotonicRegression:
    """Non-decreasing least-squares fit; predictions interpolate and clamp."""
    return IsotonicRegression(featuresCol=feature, labelCol=label, isotonic=True)


def kmeans(features: str = "features", k: int = 3, max_iter: int = 10) -> KMeans:
    """Euclidean k-means."""
    return KMeans(featuresCol=features, k=k, maxIter=max_iter, seed=SEED)


def lda(features: str = "features", k: int = 3, max_iter: int = 40) -> LDA:
    """Latent Dirichlet allocation, online optimiser with 5% mini-batches."""
    return LDA(featuresCol=features, k=k, maxIter=max_iter, seed=SEED)


def lda_top_terms(model: LDAModel, n: int = 3) -> DataFrame:
    """``topic, rank, term, weight``: the ``n`` heaviest terms of every topic."""
    return model.describeTopics(n).select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t"),
    ).select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
             F.col("t.termIndices").alias("term"), F.col("t.termWeights").alias("weight"))


def als(user: str = "user", item: str = "item", rating: str = "rating", rank: int = 10, max_iter: int = 20,
        reg: float = 0.01, cold_start: str = "drop") -> ALS:
    """Explicit-feedback ALS; pairs with an unseen user or item are dropped when scoring."""
    return ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter, regParam=reg,
               seed=SEED, coldStartStrategy=cold_start)


def als_recommend(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """``user, rank, item, score``: top-k items per listed user; unknown users get no rows."""
    recs = model.recommendForUserSubset(users, k)
    user_col = model.getUserCol()
    item_col = model.getItemCol()
    return recs.select(user_col, F.posexplode("recommendations").alias("pos", "rec")).select(
        user_col, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item_col}").alias(item_col), F.col("rec.rating").alias("score"),
    )
