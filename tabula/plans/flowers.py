"""Jobs over the flower measurements: data preparation, summaries and species models.

Rows of ``flowers`` that share a ``flower_id`` are copies, so every job first keeps one row per id.
Filters run before the de-duplication so they reach the Parquet scan, and the de-duplication
aggregates map-side, so a heavily repeated id never lands whole in one task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.clustering import KMeans, LDA
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.keys import fold_of, hash_unit, side_by_weights
from tabula.models.estimators import decision_tree
from tabula.models.evaluation import class_metrics, holdout_report
from tabula.operators.correlation import correlation_matrix
from tabula.operators.summary import column_summary, grouped_column_summary
from tabula.plans.job import JobResult
from tabula.session import fresh_dir
from tabula.sources.flowers import SPECIES_CODES, parse_flower_lines, species_code
from tabula.sources.tables import MEASUREMENTS, read_table

SEED = 42
TRAIN_SHARE = 0.8
# Independent model fits submitted to the cluster at the same time.
PARALLEL_FITS = 4


def _all_measured() -> Column:
    cond = F.lit(True)
    for m in MEASUREMENTS:
        cond = cond & F.col(m).isNotNull()
    return cond


def distinct_flowers(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """One row per ``flower_id``, optionally filtered first."""
    flowers = read_table(spark, data_dir, "flowers")
    if where is not None:
        flowers = flowers.where(where)
    return flowers.dropDuplicates(["flower_id"])


def labelled_flowers(
    spark: SparkSession,
    data_dir: str,
    classes: tuple[int, ...] = (0, 1, 2),
    nonnegative: bool = False,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Distinct flowers with an exact class name among ``classes`` and four measurements.

    Adds ``label`` (fixed class code), ``u`` (hash of the id) and ``side`` ('train' or 'test').
    """
    names = [name for name, code in SPECIES_CODES.items() if code in classes]
    cond = F.col("species").isin(names) & _all_measured()
    if nonnegative:
        for m in MEASUREMENTS:
            cond = cond & (F.col(m) >= 0)
    u = hash_unit("flower_id", seed=SEED)
    return (
        distinct_flowers(spark, data_dir, cond)
        .select("flower_id", *MEASUREMENTS, species_code(F.col("species")).alias("label"))
        .withColumn("u", u)
        .withColumn("side", side_by_weights(F.col("u"), (train_share, 1 - train_share)))
    )


def _assembler(output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(MEASUREMENTS), outputCol=output)


def _tree(max_depth: int = 5) -> DecisionTreeClassifier:
    return decision_tree("features", "label", max_depth=max_depth)


def _fit_and_score(data: DataFrame, stages: list) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a pipeline on the training side and score the test side only; prediction becomes an
    int. Returns the model, the scored test rows and the (unscored) training rows."""
    train = data.where(F.col("side") == "train")
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.col("side") == "test"))
    return model, scored.withColumn("prediction", F.col("prediction").cast("int")), train


def _test_predictions(scored: DataFrame, key: str = "flower_id") -> DataFrame:
    return scored.where(F.col("side") == "test").select(key, "label", "prediction")


# --- preparation ---------------------------------------------------------------------------


def flower_prep_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Typed flower rows and the quarantine of lines that do not parse."""
    parsed = parse_flower_lines(read_table(spark, data_dir, "flower_lines"))
    return JobResult(parsed.rows, {"quarantine": parsed.quarantine})


def flower_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headerless flower CSV into four measurements and a fixed class code."""
    return flower_prep_job(spark, data_dir).main


def flower_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 assignment per distinct flower id, independent of partitioning."""
    u = hash_unit("flower_id", seed=SEED)
    return (
        read_table(spark, data_dir, "flowers")
        .select("flower_id")
        .distinct()
        .select("flower_id", u.alias("u"))
        .withColumn("side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE)))
    )


def flower_random_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct flowers in hash order: a repeatable shuffled preview (top-k)."""
    u = hash_unit("flower_id", seed=SEED)
    top = (
        distinct_flowers(spark, data_dir)
        .withColumn("u", u)
        .orderBy("u", "flower_id")
        .limit(n)
    )
    # The window runs over at most ``n`` rows, after the limit has reduced them to one partition.
    return top.select(
        F.row_number().over(Window.orderBy("u", "flower_id")).cast("int").alias("rank"),
        "flower_id",
        *MEASUREMENTS,
        "species",
    )


# --- summaries -----------------------------------------------------------------------------


def flower_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, max, mean, min, sample variance and non-zero count per measurement column."""
    return column_summary(distinct_flowers(spark, data_dir), list(MEASUREMENTS))


def flower_summary_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and extremes per species as stored and per measurement."""
    return grouped_column_summary(distinct_flowers(spark, data_dir), "species", list(MEASUREMENTS))


def flower_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found by each data check; a row may count under several checks."""
    flowers = read_table(spark, data_dir, "flowers")
    per_id = flowers.groupBy("flower_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(m).alias(m) for m in MEASUREMENTS],
        F.first("species").alias("species"),
    )
    any_null = ~_all_measured()
    not_positive = F.lit(False)
    over_30 = F.lit(False)
    for m in MEASUREMENTS:
        not_positive = not_positive | F.coalesce(F.col(m) <= 0, F.lit(False))
        over_30 = over_30 | F.coalesce(F.col(m) > 30, F.lit(False))
    known = F.col("species").isin(list(SPECIES_CODES))
    counts = per_id.agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(any_null).alias("null_measure"),
        F.count_if(not_positive).alias("not_positive"),
        F.count_if(over_30).alias("over_30"),
        F.count_if(F.col("species").isNull()).alias("species_null"),
        F.count_if(F.col("species").isNotNull() & ~known).alias("species_unknown"),
        F.count_if(_all_measured() & F.coalesce(known, F.lit(False))).alias("usable"),
    )
    checks = ["rows", "repeated", "null_measure", "not_positive", "over_30", "species_null",
              "species_unknown", "usable"]
    stack = ", ".join(f"'{c}', coalesce(cast({c} as bigint), 0L)" for c in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (check, rows_found)")


def _complete_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_flowers(spark, data_dir, _all_measured())


def flower_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson coefficient of every ordered pair of the four measurements."""
    m = correlation_matrix(_complete_measurements(spark, data_dir), list(MEASUREMENTS), "pearson")
    return m.select("i", "j", F.col("pearson").alias("r"))


def flower_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank coefficient (ties take their mean rank) of every pair of measurements."""
    m = correlation_matrix(_complete_measurements(spark, data_dir), list(MEASUREMENTS), "spearman", key="flower_id")
    return m.select("i", "j", F.col("spearman").alias("r"))


# --- classifiers ---------------------------------------------------------------------------


def flower_naive_bayes_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Held-out predictions of multinomial naive Bayes on the distinct, non-negative flowers."""
    data = labelled_flowers(spark, data_dir, nonnegative=True)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    _, scored, _ = _fit_and_score(data, [_assembler(), nb])
    return JobResult(_test_predictions(scored))


def flower_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the four measurements: held-out predictions per flower."""
    return flower_naive_bayes_job(spark, data_dir).main


def flower_decision_tree_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report and held-out predictions of the flower tree."""
    data = labelled_flowers(spark, data_dir)
    _, scored, train = _fit_and_score(data, [_assembler(), _tree()])
    return JobResult(holdout_report(scored, train=train), {"predictions": _test_predictions(scored)})


def flower_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree (depth 5, 32 bins) on the four measurements: held-out accuracy report."""
    return flower_decision_tree_job(spark, data_dir).main


def flower_tree_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: held-out support, precision, recall and F1 of the flower tree, which the
    single accuracy figure hides when one species is harder than the others."""
    predictions = flower_decision_tree_job(spark, data_dir).sides["predictions"]
    return class_metrics(predictions, "label", "prediction")


def flower_linear_svc_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report and held-out predictions of the two-class linear SVM."""
    data = labelled_flowers(spark, data_dir, classes=(0, 1))
    svc = LinearSVC(featuresCol="features", labelCol="label", maxIter=20, regParam=0.1)
    _, scored, train = _fit_and_score(data, [_assembler(), svc])
    return JobResult(holdout_report(scored, train=train), {"predictions": _test_predictions(scored)})


def flower_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.1, 20 iterations) separating the first two classes."""
    return flower_linear_svc_job(spark, data_dir).main


def flower_pca_tree_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report and held-out predictions of the tree on three principal components."""
    data = labelled_flowers(spark, data_dir)
    pca = PCA(k=3, inputCol="raw", outputCol="features")
    _, scored, train = _fit_and_score(data, [_assembler("raw"), pca, _tree()])
    return JobResult(holdout_report(scored, train=train), {"predictions": _test_predictions(scored)})


def flower_pca_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three principal components fitted on training rows, then a Gini tree: accuracy report."""
    return flower_pca_tree_job(spark, data_dir).main


def flower_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial elastic-net logistic regression (0.3, L1 share 0.8, 1 iteration)."""
    data = labelled_flowers(spark, data_dir)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=1, regParam=0.3,
        elasticNetParam=0.8,
    )
    model, scored, _ = _fit_and_score(data, [_assembler(), lr])
    iterations = int(model.stages[-1].summary.totalIterations)
    probs = vector_to_array("probability")
    return scored.where(F.col("side") == "test").select(
        "flower_id",
        "label",
        *[F.get(probs, k).alias(f"p{k}") for k in range(3)],
        "prediction",
        F.lit(iterations).cast("int").alias("iterations"),
    )


def flower_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the tree depth among 3, 5 and 8 by 5-fold cross-validation on hash folds."""
    depths = [3, 5, 8]
    data = labelled_flowers(spark, data_dir).withColumn("fold", fold_of(F.col("u"), 5))
    data = _assembler().transform(data).select("features", "label", "fold").persist()
    try:
        rows = data.count()
        tree = _tree()
        grid = ParamGridBuilder().addGrid(tree.maxDepth, depths).build()
        evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
        cv = CrossValidator(
            estimator=tree, estimatorParamMaps=grid, evaluator=evaluator, numFolds=5,
            foldCol="fold", seed=SEED, parallelism=PARALLEL_FITS,
        )
        metrics = cv.fit(data).avgMetrics
    finally:
        data.unpersist()
    depth_of = [pm[tree.maxDepth] for pm in grid]
    best = max(range(len(metrics)), key=lambda k: (metrics[k], -depth_of[k]))
    schema = "depth int, rows bigint, mean_accuracy double, best boolean"
    result = [(int(d), int(rows), float(m), k == best) for k, (d, m) in enumerate(zip(depth_of, metrics))]
    return spark.createDataFrame(result, schema)


def flower_model_batch_score_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> JobResult:
    """Fit a species tree, save it, load it back and score every distinct flower with the copy."""
    model_dir = model_dir or fresh_dir(spark, "flower-species-model")
    training = labelled_flowers(spark, data_dir)
    Pipeline(stages=[_assembler(), _tree()]).fit(training).save(model_dir)
    loaded = PipelineModel.load(model_dir)
    flowers = distinct_flowers(spark, data_dir)
    scorable = _all_measured()
    scored = loaded.transform(flowers.where(scorable)).select(
        "flower_id", F.lit(True).alias("scored"), F.col("prediction").cast("int").alias("prediction")
    )
    unscored = flowers.where(~scorable).select(
        "flower_id", F.lit(False).alias("scored"), F.lit(None).cast("int").alias("prediction")
    )
    return JobResult(scored.unionByName(unscored), {"model_dir": spark.createDataFrame([(model_dir,)], "path string")})


def flower_model_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored flower with a saved and reloaded species tree; unscorable rows marked."""
    return flower_model_batch_score_job(spark, data_dir).main


# --- clustering and topics -----------------------------------------------------------------


def _centre_distance(centres: list[list[float]], cluster: Column) -> Column:
    """Euclidean distance from the measurements to the centre numbered ``cluster``."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    centre = F.element_at(table, cluster + 1)
    sq = None
    for j, m in enumerate(MEASUREMENTS):
        term = F.pow(F.col(m) - F.get(centre, j), 2)
        sq = term if sq is None else sq + term
    return F.sqrt(sq)


def flower_kmeans_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Held-out cluster assignments with distances, and the centres as a side table."""
    data = labelled_flowers(spark, data_dir)
    km = KMeans(featuresCol="features", k=3, maxIter=10, seed=SEED)
    model, scored, _ = _fit_and_score(data, [_assembler(), km])
    centres = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    test = scored.where(F.col("side") == "test").select(
        "flower_id",
        F.col("prediction").alias("cluster"),
        _centre_distance(centres, F.col("prediction")).alias("dist"),
    )
    centre_rows = [(k, c) for k, c in enumerate(centres)]
    side = spark.createDataFrame(centre_rows, "cluster int, centre array<double>")
    return JobResult(test, {"centres": side})


def flower_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 3) fitted on training flowers; held-out flowers get their nearest centre."""
    return flower_kmeans_job(spark, data_dir).main


def flower_kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Within-cluster cost and cluster sizes of k-means for each k, on all measured flowers."""
    data = (
        _assembler().transform(_complete_measurements(spark, data_dir)).select("flower_id", *MEASUREMENTS, "features")
    ).persist()
    def fit(k: int) -> tuple:
        model = KMeans(featuresCol="features", k=k, maxIter=20, seed=SEED).fit(data)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        assigned = model.transform(data).withColumn(
            "d2", F.pow(_centre_distance(centres, F.col("prediction")), 2)
        )
        sizes = assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("c"))
        row = sizes.agg(
            F.sum("size").alias("n"), F.sum("c").alias("cost"),
            F.sort_array(F.collect_list("size"), asc=False).alias("sizes"),
        ).first()
        sizes = [int(s) for s in row["sizes"]]
        # With fewer distinct points than k, clusters stay empty.
        return (k, int(row["n"] or 0), float(row["cost"] or 0.0), sizes + [0] * (k - len(sizes)))

    try:
        # The fits are independent Spark jobs; submitting them together lets them share the cluster.
        with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
            results = list(pool.map(fit, ks))
    finally:
        data.unpersist()
    return spark.createDataFrame(results, "k int, n bigint, cost double, sizes array<bigint>")


def flower_lda_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Fit bounds of the flower LDA, with topic mixtures and top measurements as side tables."""
    data = labelled_flowers(spark, data_dir, nonnegative=True)
    train = _assembler().transform(data.where(F.col("side") == "train")).select("flower_id", "features")
    train = train.persist()
    try:
        model = LDA(k=3, maxIter=40, seed=SEED, featuresCol="features").fit(train)
        log_likelihood = float(model.logLikelihood(train))
        log_perplexity = float(model.logPerplexity(train))
        totals = train.select(
            F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x).alias("t")
        ).agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("total")).first()
        mixture = model.transform(train).select(
            "flower_id", vector_to_array("topicDistribution").alias("topics")
        )
        names = F.array(*[F.lit(m) for m in MEASUREMENTS])
        top = model.describeTopics(3).select(
            "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "t")
        ).select(
            F.col("topic").cast("int").alias("topic"),
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.element_at(names, F.col("t.termIndices") + 1).alias("measurement"),
            F.col("t.termWeights").alias("weight"),
        )
        main = spark.createDataFrame(
            [(int(totals["n"]), float(totals["total"] or 0.0), log_likelihood, log_perplexity)],
            "n_train bigint, total double, log_likelihood double, log_perplexity double",
        )
        return JobResult(main, {"topic_mixture": mixture, "top_terms": top})
    finally:
        train.unpersist()


def flower_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-topic LDA over the measurements as term counts: fit bounds on the training rows."""
    return flower_lda_job(spark, data_dir).main


# --- end-to-end programs on the raw CSV ----------------------------------------------------


def _parsed_flower_lines(spark: SparkSession, data_dir: str, nonnegative: bool = False) -> tuple[DataFrame, DataFrame]:
    parsed = parse_flower_lines(read_table(spark, data_dir, "flower_lines"), reject_negative=nonnegative)
    u = hash_unit("line_id", seed=SEED)
    data = parsed.rows.withColumn("u", u).withColumn("side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE)))
    return data, parsed.quarantine


def flower_csv_naive_bayes_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Held-out predictions from the raw CSV, and the quarantine (negative lines included)."""
    data, quarantine = _parsed_flower_lines(spark, data_dir, nonnegative=True)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    _, scored, _ = _fit_and_score(data, [_assembler(), nb])
    return JobResult(_test_predictions(scored, "line_id"), {"quarantine": quarantine})


def flower_csv_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flower CSV end to end: parse, split 80/20 by line, naive Bayes, held-out predictions."""
    return flower_csv_naive_bayes_job(spark, data_dir).main


def flower_csv_decision_tree_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Accuracy report from the raw CSV, with quarantine and held-out predictions."""
    data, quarantine = _parsed_flower_lines(spark, data_dir)
    _, scored, train = _fit_and_score(data, [_assembler(), _tree()])
    return JobResult(
        holdout_report(scored, train=train),
        {"quarantine": quarantine, "predictions": _test_predictions(scored, "line_id")},
    )


def flower_csv_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flower CSV end to end: parse, split 80/20 by line, Gini tree, held-out accuracy."""
    return flower_csv_decision_tree_job(spark, data_dir).main



# --- preparation and tree saved as one pipeline ----------------------------------------------

#: Fields of a line, then numbers and class of the lines that can be scored.
_LINE_FIELDS = r"""
SELECT *, split(regexp_replace(line, ',+$', ''), ',', -1) AS fields FROM __THIS__
"""
_LINE_NUMBERS = r"""
SELECT *, transform(slice(fields, 1, 4), f -> trim(f)) AS numbers FROM __THIS__
"""
_LINE_SCORED = r"""
SELECT *, coalesce(size(fields) IN (4, 5) AND forall(numbers, n -> n RLIKE '^[+-]?[0-9]+([.][0-9]+)?$' AND NOT n LIKE '%\n'), false) AS scored
FROM __THIS__
"""
_LINE_FEATURES = "SELECT line_id, line, scored, {}, {} AS label FROM __THIS__".format(
    ", ".join(f"IF(scored, try_cast(get(numbers, {i}) AS DOUBLE), 0D) AS {name}" for i, name in enumerate(MEASUREMENTS)),
    "CASE " + " ".join(f"WHEN scored AND get(fields, 4) = '{name}' THEN {code}" for name, code in SPECIES_CODES.items()) + " END",
)
_LINE_RESULT = "SELECT line_id, scored, label, IF(scored, CAST(prediction AS INT), NULL) AS prediction FROM __THIS__"


def flower_pipeline_persist_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> JobResult:
    """Score the raw CSV lines with one saved pipeline that parses them and holds the species tree.

    With the folder of a pipeline saved earlier as ``model_dir``, nothing is fitted.
    """
    lines = read_table(spark, data_dir, "flower_lines").select("line_id", "line")
    if model_dir is None:
        model_dir = fresh_dir(spark, "flower-pipeline")
        parse = [SQLTransformer(statement=s) for s in (_LINE_FIELDS, _LINE_NUMBERS, _LINE_SCORED, _LINE_FEATURES)]
        labelled = PipelineModel(parse).transform(lines).where("label is not null")
        train = labelled.where(hash_unit("line_id", seed=SEED) < TRAIN_SHARE).select("line_id", "line")
        result = SQLTransformer(statement=_LINE_RESULT)
        Pipeline(stages=[*parse, _assembler(), _tree(), result]).fit(train).save(model_dir)
    scored = PipelineModel.load(model_dir).transform(lines)
    return JobResult(scored, {"model_dir": spark.createDataFrame([(model_dir,)], "path string")})


def flower_pipeline_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation and species tree fitted, saved and reloaded as one unit that scores raw CSV lines."""
    return flower_pipeline_persist_job(spark, data_dir).main
