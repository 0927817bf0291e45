"""Jobs over the labelled film reviews: word lists, term statistics, classifiers, topic models.

Words are the text split on single spaces with empty strings dropped, case and punctuation kept.
The text classifiers split by a hash of the text, so identical texts under several ids always
fall on the same side and cannot flatter the held-out accuracy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.keys import fold_of, hash_unit, side_by_weights
from tabula.models.estimators import lda, lda_top_terms
from tabula.models.evaluation import holdout_report
from tabula.models.partitioning import spread_for_fitting
from tabula.operators.text import (
    NUM_BUCKETS,
    document_frequencies,
    hashed_term_counts,
    tf_idf,
    word_chi_square,
    word_presence_statistics,
)
from tabula.functions.stats import chi2_p_value
from tabula.operators.vocabulary import count_vectors, numbered_words
from tabula.plans.job import JobResult
from tabula.sources.files import read_review_files
from tabula.sources.reviews import review_words
from tabula.sources.tables import read_table

SEED = 42
TRAIN_SHARE = 0.7
PARALLEL_FITS = 4
TOPICS = 3
LDA_ITERATIONS = 40


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_id, polarity, label, text, words`` of every review with text."""
    return review_words(read_table(spark, data_dir, "review_lines"))


def review_prep_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Word lists with labels, and the number of reviews left out for NULL text."""
    raw = read_table(spark, data_dir, "review_lines")
    rows = review_words(raw).select("review_id", "label", "words")
    left_out = raw.agg(F.count_if(F.col("text").isNull()).cast("bigint").alias("null_text"))
    return JobResult(rows, {"left_out": left_out})


def review_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists with a numeric class (neg 0, pos 1) for every review with text."""
    return review_prep_job(spark, data_dir).main


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: the total and the non-zero buckets of its 262144-bucket hashed term counts."""
    return hashed_term_counts(reviews(spark, data_dir), "review_id", "words", NUM_BUCKETS)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every word in every review: tf x ln((N + 1) / (df + 1))."""
    return tf_idf(reviews(spark, data_dir).select("review_id", "words"), "review_id", "words")


def review_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: reviews containing it, total occurrences, and reviews per polarity."""
    return document_frequencies(reviews(spark, data_dir), "review_id", "words", "polarity")


def review_word_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: chi-square test of independence between its presence and the polarity."""
    return word_chi_square(reviews(spark, data_dir), "review_id", "words", "polarity")


def review_discriminative_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words whose presence depends most on polarity (largest chi-square statistic,
    ties to the smaller word), with the polarity they lean to: a top-k report of the words that
    carry the sentiment signal the classifiers learn."""
    stats = word_presence_statistics(reviews(spark, data_dir), "review_id", "words", "polarity")
    top = stats.where(F.col("statistic").isNotNull()).orderBy(F.col("statistic").desc(), F.col("word")).limit(k)
    # The window and the tail probability run over the at most k rows the limit has gathered.
    order = Window.orderBy(F.col("statistic").desc(), F.col("word"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "word",
        "reviews",
        "statistic",
        chi2_p_value(F.col("statistic"), F.lit(1)).alias("p_value"),
        "leaning",
    )


def review_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per polarity: approximate quartiles and 99th percentile of review length in words."""
    lengths = reviews(spark, data_dir).select("polarity", F.size("words").alias("len"))
    q = F.percentile_approx("len", [0.25, 0.5, 0.75, 0.99], accuracy)
    return lengths.groupBy("polarity").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"), F.max("len").cast("bigint").alias("max_len")
    ).select(
        "polarity", "n",
        *[F.get("q", i).cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        "max_len",
    )


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with text, a hash of the text ``u`` and a 70/30 ``side``."""
    return split_by_text(reviews(spark, data_dir))


def split_by_text(docs: DataFrame) -> DataFrame:
    """Adds ``u`` (hash of the text) and a 70/30 ``side``; copies of a text share a side."""
    u = hash_unit(F.col("text"), seed=SEED)
    return docs.withColumn("u", u).withColumn("side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE)))


def tfidf_stages() -> list:
    """Hashed counts in 262144 buckets weighted by ln((N + 1) / (df + 1)), df from the fit data."""
    return [
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS),
        IDF(inputCol="tf", outputCol="features", minDocFreq=0),
    ]


def sentiment_pipeline() -> Pipeline:
    """TF-IDF features and multinomial naive Bayes (smoothing 1.0)."""
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[*tfidf_stages(), nb])


def _text_classifier(spark: SparkSession, data_dir: str, pipeline: Pipeline) -> JobResult:
    return classify_texts(split_reviews(spark, data_dir), pipeline)


def classify_texts(data: DataFrame, pipeline: Pipeline) -> JobResult:
    """Fit ``pipeline`` on the training side of split word lists; accuracy report and predictions."""
    train = data.where(F.col("side") == "train")
    model = pipeline.fit(train)
    scored = model.transform(data.where(F.col("side") == "test"))
    predictions = scored.select("review_id", "label", F.col("prediction").cast("int").alias("prediction"))
    return JobResult(holdout_report(predictions, train=train), {"predictions": predictions})


def review_sentiment_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report and held-out predictions of TF-IDF with naive Bayes."""
    return _text_classifier(spark, data_dir, sentiment_pipeline())


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF and naive Bayes trained on 70% of texts: held-out accuracy against the majority."""
    return review_sentiment_job(spark, data_dir).main


def review_sentiment_cross_validation(
    spark: SparkSession, data_dir: str, smoothings: tuple[float, ...] = (0.1, 1.0, 10.0), folds: int = 5
) -> DataFrame:
    """Mean accuracy of the naive Bayes text classifier over hash folds of the text, per smoothing.

    Inverse document frequencies are fitted on the training folds only. A fold that is empty or holds
    every review gives no accuracy.
    """
    fold = fold_of(hash_unit(F.col("text"), seed=SEED), folds)
    hashed = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_BUCKETS).transform(reviews(spark, data_dir))
    data = hashed.select(fold.alias("fold"), F.col("label").cast("double").alias("label"), "tf").persist()
    try:
        sizes = {r["fold"]: r["count"] for r in data.groupBy("fold").count().collect()}
        total = sum(sizes.values())

        def accuracies(fold: int) -> list[float]:
            train = data.where(F.col("fold") != fold)
            idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(train)
            train, test = idf.transform(train), idf.transform(data.where(F.col("fold") == fold))
            for i, smoothing in enumerate(smoothings):
                model = NaiveBayes(modelType="multinomial", smoothing=smoothing, predictionCol=f"p{i}",
                                   rawPredictionCol=f"r{i}", probabilityCol=f"q{i}").fit(train)
                test = model.transform(test).drop(f"r{i}", f"q{i}")
            return list(test.agg(*[F.avg((F.col(f"p{i}") == F.col("label")).cast("double")) for i in range(len(smoothings))]).first())

        usable = [f for f, n in sorted(sizes.items()) if n < total]
        with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
            by_fold = list(pool.map(accuracies, usable))
    finally:
        data.unpersist()
    means = [sum(a) / len(a) if (a := [f[i] for f in by_fold]) else None for i in range(len(smoothings))]
    best = min(range(len(smoothings)), key=lambda i: (-means[i], smoothings[i])) if by_fold else None
    rows = [(float(s), total, means[i], i == best) for i, s in enumerate(smoothings)]
    return spark.createDataFrame(rows, "smoothing double, reviews bigint, mean_accuracy double, best boolean")


def text_sentiment_from_files(spark: SparkSession, paths_by_polarity: dict[str, str]) -> JobResult:
    """The sentiment program from raw files (one review per line, one file per polarity):
    tokenise, split 70/30 by text, TF-IDF fitted on the training part, naive Bayes, accuracy."""
    return classify_texts(split_by_text(read_review_files(spark, paths_by_polarity)), sentiment_pipeline())


def review_sentiment_svc_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report and held-out predictions of TF-IDF with a linear SVM."""
    svc = LinearSVC(featuresCol="features", labelCol="label", maxIter=20, regParam=0.1)
    return _text_classifier(spark, data_dir, Pipeline(stages=[*tfidf_stages(), svc]))


def review_sentiment_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same text classification with a linear SVM, on the same held-out split."""
    return review_sentiment_svc_job(spark, data_dir).main


def review_topics_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Three-topic LDA on word counts of all reviews: mixtures, top words and fit bounds.

    Every distinct word counts. Words are numbered in a table; only the nine top words are looked up. The
    weights of all words in the three topics are the one thing that the driver holds."""
    docs = reviews(spark, data_dir).select("review_id", "words")
    vocabulary = numbered_words(docs).checkpoint()
    vectors = count_vectors(docs, vocabulary, "review_id")
    spread = spread_for_fitting(vectors).persist()
    try:
        model = lda(k=TOPICS, max_iter=LDA_ITERATIONS).fit(spread)
        log_likelihood = float(model.logLikelihood(spread))
        log_perplexity = float(model.logPerplexity(spread))
    finally:
        spread.unpersist()
    tokens = docs.agg(F.coalesce(F.sum(F.size("words")), F.lit(0)).cast("bigint").alias("t")).first()["t"]
    top = lda_top_terms(model, 3).join(vocabulary, F.col("term") == F.col("index"))
    mixture = model.transform(vectors).select("review_id", vector_to_array("topicDistribution").alias("topics"))
    quality = spark.createDataFrame(
        [(int(tokens), log_likelihood, log_perplexity)], "tokens bigint, log_likelihood double, log_perplexity double"
    )
    return JobResult(mixture, {"top_terms": top.select("topic", "rank", "word", "weight"), "fit_quality": quality})


def review_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review's distribution over three LDA topics fitted on all reviews."""
    return review_topics_job(spark, data_dir).main


def review_topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three heaviest words of each of three LDA topics fitted on the reviews."""
    return review_topics_job(spark, data_dir).sides["top_terms"]


def review_topic_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood and log-perplexity bounds of the three-topic LDA on its own reviews."""
    return review_topics_job(spark, data_dir).sides["fit_quality"]
