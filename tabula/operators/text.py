"""Term statistics of a tokenised corpus as long tables: term frequencies, document frequencies,
TF-IDF weights and per-word chi-square tests.

A document's words are counted inside its row. Everything per word is an ``explode`` followed by a
``groupBy`` with map-side partial aggregation, so very common words (present in nearly every
document) are counted before the shuffle. The only join,
term frequencies against document frequencies, is on ``word``; adaptive execution splits a
partition that a very common word makes large.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.arrays import tallies
from tabula.functions.stats import chi2_p_value

NUM_BUCKETS = 262144


def term_frequencies(docs: DataFrame, doc_id: str = "review_id", words: str = "words", keep=()) -> DataFrame:
    """``doc_id, keep..., word, tf``: occurrences of each word in each row of ``docs``."""
    return docs.select(doc_id, *keep, F.inline(tallies(F.col(words))))


def tf_idf(docs: DataFrame, doc_id: str = "review_id", words: str = "words") -> DataFrame:
    """``doc_id, word, tf, idf, weight`` with ``idf = ln((N + 1) / (df + 1))``, no normalisation."""
    n_docs = docs.count()
    tf = term_frequencies(docs, doc_id, words)
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return tf.join(df, "word").select(
        doc_id, "word", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("weight")
    )


def document_frequencies(docs: DataFrame, doc_id: str = "review_id", words: str = "words",
                         polarity: str = "polarity") -> DataFrame:
    """``word, docs, occurrences, pos_docs, neg_docs`` over the corpus."""
    tf = term_frequencies(docs, doc_id, words, keep=(polarity,))
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).cast("bigint").alias("docs"),
        F.sum("tf").cast("bigint").alias("occurrences"),
        F.count_if(F.col(polarity) == "pos").cast("bigint").alias("pos_docs"),
        F.count_if(F.col(polarity) == "neg").cast("bigint").alias("neg_docs"),
    )


def word_presence_statistics(docs: DataFrame, doc_id: str = "review_id", words: str = "words",
                             polarity: str = "polarity") -> DataFrame:
    """Per word: ``word, pos_docs, neg_docs, reviews, statistic, leaning``.

    With ``a`` positive and ``b`` negative documents containing the word, ``P`` and ``Q`` the class
    sizes and ``N = P + Q``: statistic = N (a (Q - b) - b (P - a))^2 / (P Q (a + b) (N - a - b)),
    the Pearson chi-square of the 2 x 2 presence table without continuity correction. NULL when a
    class is empty or the word is in every document. ``leaning`` names the class in which the
    word is relatively more frequent.
    """
    totals = docs.agg(
        F.count_if(F.col(polarity) == "pos").alias("p"), F.count_if(F.col(polarity) == "neg").alias("q")
    ).first()
    p, q = float(totals["p"]), float(totals["q"])
    n = p + q
    present = (
        docs.select(doc_id, polarity, F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col(polarity) == "pos").alias("pos_docs"),
            F.count_if(F.col(polarity) == "neg").alias("neg_docs"),
        )
    )
    a, b = F.col("pos_docs").cast("double"), F.col("neg_docs").cast("double")
    denominator = F.lit(p * q) * (a + b) * (F.lit(n) - a - b)
    numerator = F.lit(n) * F.pow(a * (F.lit(q) - b) - b * (F.lit(p) - a), 2)
    pos_share, neg_share = a / F.lit(max(p, 1.0)), b / F.lit(max(q, 1.0))
    return present.select(
        "word",
        "pos_docs",
        "neg_docs",
        (F.col("pos_docs") + F.col("neg_docs")).cast("bigint").alias("reviews"),
        F.when(denominator > 0, numerator / denominator).alias("statistic"),
        F.when(pos_share > neg_share, "pos").when(pos_share < neg_share, "neg").otherwise("none").alias("leaning"),
    )


def word_chi_square(docs: DataFrame, doc_id: str = "review_id", words: str = "words",
                    polarity: str = "polarity") -> DataFrame:
    """Per word: ``word, reviews, statistic, p_value`` of the presence-against-class test."""
    stats = word_presence_statistics(docs, doc_id, words, polarity)
    return stats.select("word", "reviews", "statistic").withColumn(
        "p_value", chi2_p_value(F.col("statistic"), F.lit(1))
    )


def hashed_term_counts(docs: DataFrame, doc_id: str = "review_id", words: str = "words",
                       num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """``doc_id, n_terms, n_buckets`` of the hashed term-count vectors the classifiers use.

    Buckets come from ``HashingTF`` (the same as in the text classifier), whose sparse vectors hold the
    count of every non-zero bucket.
    """
    if num_buckets <= 0 or num_buckets > 1 << 30:
        raise ValueError("num_buckets must be in 1 .. 2^30")
    tf = HashingTF(inputCol=words, outputCol="__tf", numFeatures=num_buckets)
    counts = F.unwrap_udt("__tf")["values"]
    return tf.transform(docs.select(doc_id, words)).select(
        doc_id,
        F.aggregate(counts, F.lit(0.0), lambda total, n: total + n).cast("bigint").alias("n_terms"),
        F.size(counts).alias("n_buckets"),
    )
