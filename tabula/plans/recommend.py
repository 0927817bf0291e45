"""Rating models: alternating least squares factorisation, held-out error, recommendations.

Training pairs are the current valid ratings (latest per user and title). The split hashes the
(user, title) key, so a pair always falls on the same side on any cluster. ``ALS`` needs 32-bit
ids; the input promises ids below 2^31. With a checkpoint folder set, ALS cuts its lineage every
ten iterations, so a lost executor does not replay the whole fit.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.functions.keys import hash_unit, side_by_weights
from tabula.functions.parsing import field_at, is_int32, split_keep_empty
from tabula.models.estimators import als as als_estimator
from tabula.models.evaluation import rmse
from tabula.operators.current import current_ratings, is_valid_rating
from tabula.operators.similarity import top_k_cosine
from tabula.operators.top_products import top_products
from tabula.plans.job import JobResult
from tabula.plans.ratings import rating_sources_merge_job
from tabula.session import checkpoint_root, fresh_dir
from tabula.sinks import CommittedBatches, stored
from tabula.sources.ratings import parse_rating_lines
from tabula.sources.tables import read_table

SEED = 42
TRAIN_SHARE = 0.8
PARALLEL_FITS = 3
RANK = 10
MAX_ITER = 20
REG = 0.01
RATINGS_PER_BLOCK = 20_000_000


def als(rank: int = RANK, reg: float = REG, max_iter: int = MAX_ITER) -> ALS:
    """Explicit-feedback ALS on columns ``user``, ``item``, ``rating``; unseen ids are dropped."""
    return als_estimator("user", "item", "rating", rank=rank, max_iter=max_iter, reg=reg)


def _with_int_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("user", F.col("user_id").cast("int")).withColumn("item", F.col("item_id").cast("int"))


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid ratings with a hash split: ``user_id, item_id, rating, rated_at, user,
    item, u, side``."""
    pairs = current_ratings(read_table(spark, data_dir, "movie_ratings"))
    u = hash_unit("user_id", "item_id", seed=SEED)
    return _with_int_ids(pairs).withColumn("u", u).withColumn(
        "side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE))
    )


def stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_id, rating, side, user, item`` of ``rating_pairs``, worked out once. The first four are
    stored; times and hashes, which compress badly, are not."""
    pairs = rating_pairs(spark, data_dir).select("user_id", "item_id", "rating", "side")
    return _with_int_ids(stored(pairs, "rating-pairs"))


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid ratings with the ids that ALS needs, worked out once for all steps of a fit."""
    return stored(_with_int_ids(current_ratings(read_table(spark, data_dir, "movie_ratings"))), "rating-pairs")


def als_blocks(ratings: int, slots: int) -> tuple[int, int]:
    """User and item blocks for ALS: one and half a one for every task slot, and more where a block would
    get over twenty million ratings (a task builds one in under 2 GB), so that what a task holds doesn't
    grow with the table.

    Every iteration sends a user's factors to each item block with a title of theirs. Users outnumber
    titles, so the number of item blocks decides how much is shuffled.
    """
    least = 1 + ratings // RATINGS_PER_BLOCK
    return max(slots, least), max(1 + slots // 2, least)


def fit_ratings(train: DataFrame, rank: int = RANK, reg: float = REG) -> ALSModel:
    # Without a checkpoint folder, 20 iterations build a lineage deep enough to overflow the stack.
    checkpoint_root(train.sparkSession)
    users, items = als_blocks(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    return als(rank, reg).setNumUserBlocks(users).setNumItemBlocks(items).fit(train)


def als_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 factors of every user and title that has a training rating."""
    pairs = rating_pairs(spark, data_dir)
    model = fit_ratings(pairs.where(F.col("side") == "train"))
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    return users.unionByName(items)


def als_predict_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs scored by the factors; pairs with an unseen user or title are dropped."""
    pairs = rating_pairs(spark, data_dir)
    model = fit_ratings(pairs.where(F.col("side") == "train"))
    return model.transform(pairs.where(F.col("side") == "test")).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("float").alias("prediction")
    )


def _exploded_recommendations(recs: DataFrame) -> DataFrame:
    return recs.select(
        F.col("user").cast("bigint").alias("user_id"),
        F.posexplode("recommendations").alias("pos", "rec"),
    ).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").cast("bigint").alias("item_id"),
        F.col("rec.rating").cast("float").alias("score"),
    )


def top_titles(model: ALSModel, k: int = 10, rated: DataFrame | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Top-k titles for every user of ``model``, or those in ``chosen`` (``user_id``), without the pairs in
    ``rated``."""
    users = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    users = users if chosen is None else users.join(chosen, "user_id", "left_semi")
    titles = model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")
    return top_products(users, titles, rated, k)


def als_recommend_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k titles for every training user by predicted rating (rated titles not excluded)."""
    pairs = rating_pairs(spark, data_dir)
    model = fit_ratings(pairs.where(F.col("side") == "train"))
    return top_titles(model, k)


def als_hyperparameter_search(
    spark: SparkSession, data_dir: str, ranks=(5, 10, 20), penalties=(0.01, 0.1)
) -> DataFrame:
    """Held-out RMSE of every (rank, penalty) in a small grid; the lowest is marked best."""
    pairs = rating_pairs(spark, data_dir).select("user", "item", "rating", "side").persist()
    try:
        train = pairs.where(F.col("side") == "train")
        test = pairs.where(F.col("side") == "test")

        def evaluate(params: tuple[int, float]) -> tuple:
            rank, reg = params
            scored = fit_ratings(train, rank, reg).transform(test)
            row = scored.agg(F.count(F.lit(1)).alias("n"), rmse("rating", "prediction").alias("e")).first()
            return (rank, reg, int(row["n"]), None if row["e"] is None else float(row["e"]))

        grid = [(rank, reg) for rank in ranks for reg in penalties]
        # Each fit is its own set of Spark jobs; running them together keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
            results = list(pool.map(evaluate, grid))
    finally:
        pairs.unpersist()
    finite = [r for r in results if r[3] is not None]
    best = min(finite, key=lambda r: (r[3], r[0], r[1])) if finite else None
    rows = [(r[0], float(r[1]), r[2], r[3], r is best) for r in results]
    return spark.createDataFrame(rows, "rank int, penalty double, n_test bigint, rmse double, best boolean")


def similar_items_job(spark: SparkSession, data_dir: str, k: int = 10) -> JobResult:
    """Top-10 neighbours of every title and the title factors they were computed from."""
    model = fit_ratings(all_pairs(spark, data_dir))
    factors = model.itemFactors.select(F.col("id").cast("bigint").alias("item_id"), "features")
    top = top_k_cosine(factors, "item_id", "features", k=k).select(
        F.col("id").alias("item_id"), "rank", "other_id", "cosine"
    )
    return JobResult(top, {"item_factors": factors})


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every title, the ten titles with the most similar learned factors (exact cosine)."""
    return similar_items_job(spark, data_dir).main


def recommender_model_persist_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> JobResult:
    """Fit on all current ratings, save, load the saved copy and score the training pairs with it."""
    model_dir = model_dir or fresh_dir(spark, "rating-model")
    pairs = all_pairs(spark, data_dir)
    fit_ratings(pairs).save(model_dir)
    loaded = ALSModel.load(model_dir)
    scored = loaded.transform(pairs).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("float").alias("prediction")
    )
    return JobResult(scored, {"model_dir": spark.createDataFrame([(model_dir,)], "path string")})


def recommender_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs scored by a rating model that was saved to a folder and loaded back."""
    return recommender_model_persist_job(spark, data_dir).main


def movie_recommend_job(spark: SparkSession, data_dir: str, users=(1, 2, 3, 4, 5), k: int = 10) -> JobResult:
    """The recommender program from the raw file: parse, split 80/20 by pair, fit, score, list."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    u = hash_unit("user_id", "item_id", seed=SEED)
    data = _with_int_ids(parsed.rows).withColumn("u", u).withColumn(
        "side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE))
    )
    train = data.where(F.col("side") == "train")
    model = fit_ratings(train)
    scored = model.transform(data.where(F.col("side") == "test"))
    predictions = scored.select("line_id", "user_id", "item_id", "rating", F.col("prediction").cast("float"))
    n_train = train.count()
    main = scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        rmse("rating", "prediction").alias("rmse"),
        F.stddev_pop(F.col("rating").cast("double")).alias("sd"),
    )
    chosen = spark.createDataFrame([(int(x),) for x in users], "user int")
    top = _exploded_recommendations(model.recommendForUserSubset(chosen, k))
    return JobResult(main, {"predictions": predictions, "top_titles": top, "quarantine": parsed.quarantine})


def movie_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the rating model fitted from the raw rating file."""
    return movie_recommend_job(spark, data_dir).main


def recommend_for_users(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top-k titles, rated ones included, for every user of ``users`` (``user_id``) whom ``model`` knows."""
    asked = users.select(F.col("user_id").cast("int").alias("user")).distinct()
    return _exploded_recommendations(model.recommendForUserSubset(asked, k))


def recommend_chosen_users_job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> JobResult:
    """Titles for the users named in the raw rating file, from the rating model saved in ``model_dir``;
    without one, a model is fitted on all current ratings and saved first."""
    if model_dir is None:
        model_dir = fresh_dir(spark, "rating-model")
        fit_ratings(all_pairs(spark, data_dir)).save(model_dir)
    first = field_at(split_keep_empty(F.col("line"), "\t"), 0)
    users = read_table(spark, data_dir, "rating_lines").where(is_int32(first)).select(first.alias("user_id"))
    top = recommend_for_users(ALSModel.load(model_dir), users)
    return JobResult(top, {"model_dir": spark.createDataFrame([(model_dir,)], "path string")})


def recommend_chosen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 titles from a saved rating model for the users that the raw rating file names."""
    return recommend_chosen_users_job(spark, data_dir).main


def time_reaching(events: DataFrame, tenths: int) -> int | None:
    """The smallest ``micros`` with at least that many tenths of the rows at or before it.

    Rows are counted per day, then per second of the day in question, then per microsecond, so no step
    gathers more than the intervals of one larger interval.
    """
    total, before, inside = events.count(), 0, events
    if not total:
        return None
    for width in (86_400_000_000, 1_000_000, 1):
        interval = F.floor(F.col("micros") / width)
        counts = inside.groupBy(interval.alias("interval")).agg(F.count("*").alias("n"))
        running = F.sum("n").over(Window.orderBy("interval")) + before
        reached = counts.withColumn("upto", running).where(F.col("upto") * 10 >= total * tenths)
        found = reached.orderBy("interval").first()
        before, inside = found["upto"] - found["n"], inside.where(interval == found["interval"])
    return found["interval"]


def recommender_time_backtest_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Errors of the rating model on ratings later than those it learned from, with the predictions."""
    valid = read_table(spark, data_dir, "movie_ratings").where(is_valid_rating()).distinct()
    events = valid.select("user_id", "item_id", "rating", "rated_at", F.unix_micros("rated_at").alias("micros")).persist()
    try:
        cutoff = time_reaching(events, 8)
        past = F.col("micros") <= F.lit(cutoff)
        pairs = events.groupBy("user_id", "item_id").agg(
            F.max(F.when(past, F.struct("rated_at", "rating"))).alias("known"), F.max(F.struct("rated_at", "rating")).alias("last")
        )
        pairs = stored(_with_int_ids(pairs), "backtest-pairs")
    finally:
        events.unpersist()
    train = pairs.where("known is not null").select("user", "item", F.col("known.rating").alias("rating"))
    later = pairs.where("known is null").select("user_id", "item_id", "user", "item", F.col("last.rating").alias("rating"))
    totals = train.agg(F.count("*").alias("n"), F.avg(F.col("rating").cast("double")).alias("mean")).first()
    titles = train.groupBy("item").agg(F.avg(F.col("rating").cast("double")).alias("title_mean"))
    columns = ["user_id", "item_id", "rating", F.lit(totals["mean"]).cast("double").alias("mean"), "title_mean"]
    if totals["n"]:
        scored = fit_ratings(train).transform(later.join(titles, "item")).select(*columns, "prediction")
    else:
        scored = later.join(titles, "item").select(*columns, F.lit(None).cast("float").alias("prediction"))
    when = F.lit(cutoff).cast("bigint")
    main = scored.agg(
        F.timestamp_micros(when).alias("cutoff"),
        F.lit(totals["n"]).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        rmse("rating", "mean").alias("rmse_mean"),
        rmse("rating", "title_mean").alias("rmse_title"),
        rmse("rating", "prediction").alias("rmse_model"),
    )
    return JobResult(main, {"predictions": scored})


def recommender_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating model trained on the first 80% of ratings in time and tested on later ones, beside the
    mean rating and each title's mean."""
    return recommender_time_backtest_job(spark, data_dir).main


def titles_liked_together(spark: SparkSession, data_dir: str, least_rating: float = 4.0, percent: int = 5) -> DataFrame:
    """Every set of two or more titles that at least ``percent`` of the users like all of.

    Titles too rare for any set go first, which bounds what is gathered per user. The sets are then
    found by parallel FP-growth.
    """
    likes = current_ratings(read_table(spark, data_dir, "movie_ratings")).where(F.col("rating") >= least_rating)
    likes = stored(likes.select("user_id", "item_id"), "likes")
    users = likes.select("user_id").distinct().count()
    often = likes.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") * 100 >= users * percent)
    baskets = likes.join(often, "item_id", "left_semi").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    baskets = baskets.where(F.size("items") > 1).select("items")
    # A share just below the exact one, as rounding must not lose a set; the exact test follows.
    share = users * percent / 100 / max(1, baskets.count()) * (1 - 1e-9)
    if not 0 < share <= 1:
        return spark.createDataFrame([], "titles array<bigint>, users bigint, share double")
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") * 100 >= users * percent)).select(
        F.array_sort("items").alias("titles"), F.col("freq").alias("users"), (F.col("freq") / F.lit(users)).alias("share")
    )


def recommender_full_run_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> JobResult:
    """From both rating sources to stored recommendations: ten titles per user that they haven't rated.

    The quarantined lines, the combined ratings, the fitted model and the recommendations are stages.
    Each is committed in ``work_dir`` once it is whole; started again with that folder, the job goes on
    behind the last one.
    """
    work_dir = work_dir or fresh_dir(spark, "recommender")

    def stage(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        done = CommittedBatches(spark, posixpath.join(work_dir, name))
        if 0 not in done.committed():
            done.write(make(), 0)
        return done.read(0)

    def saved_model() -> DataFrame:
        path = fresh_dir(spark, "rating-model")
        fit_ratings(_with_int_ids(ratings)).save(path)
        return spark.createDataFrame([(path,)], "path string")

    def recommendations() -> DataFrame:
        return top_titles(ALSModel.load(model.first()["path"]), rated=ratings.select("user_id", "item_id"))

    sources = rating_sources_merge_job(spark, data_dir)
    quarantine = stage("quarantine", lambda: sources.sides["quarantine"])
    ratings = stage("ratings", lambda: sources.main)
    model = stage("model", saved_model)
    top = stage("recommendations", recommendations).select("user_id", "rank", "item_id", "score")
    return JobResult(top, {"quarantine": quarantine, "ratings": ratings, "model_dir": model})


def recommender_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated titles for every user, from the raw rating file and the rating events."""
    return recommender_full_run_job(spark, data_dir).main
