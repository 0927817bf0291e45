"""Streaming jobs over the rating events and the raw rating file.

Every job keeps a checkpoint under the shared checkpoint folder and writes through a sink that
is exactly-once across restarts: the file sink's commit log, or committed per-batch folders
where a replayed batch is skipped. Repeated deliveries are dropped with streaming
de-duplication over all five columns, whose state lives in the (distributed) state store; no
watermark is used there because a repeat may arrive arbitrarily late. Aggregations run in
update mode and emit only the groups a batch changed.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators.current import CurrentRatingsTable, is_valid_rating
from tabula.plans.ratings import EVENT_COLUMNS, MICROS_PER_SECOND, utc_day
from tabula.plans.recommend import fit_ratings, top_titles
from tabula.session import fresh_dir
from tabula.sources.ratings import parse_rating_lines
from tabula.sources.tables import SCHEMAS
from tabula.streaming.runner import ChangelogSink, run_available, stream_table

DAY_MICROS = 24 * 3600 * MICROS_PER_SECOND
SEED = 42


def _not_late() -> F.Column:
    """Arrived at most 24 hours after the rating was made."""
    return (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) <= DAY_MICROS


def _events(spark: SparkSession, data_dir: str, deduplicate: bool = True, where: F.Column | None = None) -> DataFrame:
    """The event stream; rows that fail ``where`` go before they take room in the de-duplication state."""
    events = stream_table(spark, data_dir, "movie_ratings").select(*EVENT_COLUMNS)
    events = events if where is None else events.where(where)
    return events.dropDuplicates(list(EVENT_COLUMNS)) if deduplicate else events


def rating_lines_stream_parse(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse the raw rating file as a stream: valid rows and a quarantine, exactly once each."""
    work_dir = work_dir or fresh_dir(spark, "rating-lines-stream")
    valid = ChangelogSink(spark, posixpath.join(work_dir, "ratings"))
    quarantine = ChangelogSink(spark, posixpath.join(work_dir, "quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        valid.write_batch(parsed.rows, batch_id)
        quarantine.write_batch(parsed.quarantine.select("line_id", "line"), batch_id)

    lines = stream_table(spark, data_dir, "rating_lines")
    run_available(lines.writeStream.foreachBatch(write), posixpath.join(work_dir, "checkpoint"))
    schema = "line_id bigint, user_id bigint, item_id bigint, rating float"
    return valid.all_rows(schema).select("line_id", "user_id", "item_id", "rating")


def rating_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the event stream in a table, dropping exact repeated deliveries across batches."""
    work_dir = work_dir or fresh_dir(spark, "rating-stream-ingest")
    out = posixpath.join(work_dir, "events")
    writer = _events(spark, data_dir).writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, posixpath.join(work_dir, "checkpoint"))
    return spark.read.schema(SCHEMAS["movie_ratings"]).parquet(out).select(*EVENT_COLUMNS)


def rating_stream_current_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge every micro-batch into a stored current-ratings table (latest rating wins)."""
    work_dir = work_dir or fresh_dir(spark, "rating-stream-current")
    table = CurrentRatingsTable(spark, posixpath.join(work_dir, "current"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    events = _events(spark, data_dir, deduplicate=False)
    run_available(events.writeStream.foreachBatch(upsert), posixpath.join(work_dir, "checkpoint"))
    return table.read()


def _run_update(agg: DataFrame, work_dir: str) -> ChangelogSink:
    sink = ChangelogSink(agg.sparkSession, posixpath.join(work_dir, "updates"))
    writer = agg.writeStream.outputMode("update").foreachBatch(sink.write_batch)
    run_available(writer, posixpath.join(work_dir, "checkpoint"))
    return sink


def rating_stream_item_hourly(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly ratings per title by rating time; repeats once, rows over a day late left out."""
    work_dir = work_dir or fresh_dir(spark, "rating-stream-item-hourly")
    counted = _events(spark, data_dir, where=_not_late() & is_valid_rating())
    agg = counted.groupBy("item_id", F.window("rated_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    sink = _run_update(agg, work_dir)
    return sink.latest(
        ["item_id", "window_start"], ["ratings", "mean_rating"],
        "item_id bigint, window_start timestamp, ratings bigint, mean_rating double",
    )


def rating_stream_user_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-user totals, updated in place as batches arrive; repeats count once."""
    work_dir = work_dir or fresh_dir(spark, "rating-stream-user-stats")
    valid = is_valid_rating()
    agg = _events(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(valid).cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.when(valid, F.col("rating").cast("double"))), F.lit(0.0)).alias("rating_sum"),
        F.max("rated_at").alias("last_rated_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    sink = _run_update(agg, work_dir)
    return sink.latest(
        ["user_id"], ["events", "valid", "rating_sum", "last_rated_at", "last_loaded_at"],
        "user_id bigint, events bigint, valid bigint, rating_sum double, last_rated_at timestamp, "
        "last_loaded_at timestamp",
    )


def rating_stream_late_report(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per UTC day of arrival: rows, rows over 1 h and 24 h late, largest lag, repeated rows.

    One query counts all rows of a day, another the distinct ones; what the second lacks are repeats,
    however far apart they arrive.
    """
    work_dir = work_dir or fresh_dir(spark, "rating-stream-late")
    day = utc_day(F.col("loaded_at")).alias("day")
    lag = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    rows = _events(spark, data_dir, deduplicate=False).groupBy(day).agg(
        F.count("*").alias("rows"),
        F.count_if(lag > DAY_MICROS // 24).alias("late_1h"),
        F.count_if(lag > DAY_MICROS).alias("late_24h"),
        F.floor(F.max(lag) / MICROS_PER_SECOND).cast("bigint").alias("max_lag_seconds"),
    )
    values = ["rows", "late_1h", "late_24h", "max_lag_seconds"]
    schema = ", ".join(["day date", *(f"{v} bigint" for v in values)])
    all_rows = _run_update(rows, posixpath.join(work_dir, "rows")).latest(["day"], values, schema)
    distinct = _events(spark, data_dir).groupBy(day).agg(F.count("*").alias("events"))
    events = _run_update(distinct, posixpath.join(work_dir, "distinct")).latest(["day"], ["events"], "day date, events bigint")
    return all_rows.join(events, "day").select("day", *values, (F.col("rows") - F.col("events")).alias("repeats"))


def rating_stream_daily_top_items(
    spark: SparkSession, data_dir: str, k: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Each UTC day's ten most-rated titles (ties to the smaller id), late and invalid rows out."""
    work_dir = work_dir or fresh_dir(spark, "rating-stream-daily-top")
    counted = _events(spark, data_dir, where=_not_late() & is_valid_rating())
    agg = counted.groupBy(utc_day(F.col("rated_at")).alias("day"), "item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("ratings")
    )
    counts = _run_update(agg, work_dir).latest(
        ["day", "item_id"], ["ratings"], "day date, item_id bigint, ratings bigint"
    )
    order = Window.partitionBy("day").orderBy(F.col("ratings").desc(), F.col("item_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "item_id", "ratings")
    )


def rating_stream_hourly_users_approx(
    spark: SparkSession, data_dir: str, rsd: float = 0.02, work_dir: str | None = None
) -> DataFrame:
    """Per UTC hour of rating: exact rows and an estimate of distinct raters (HyperLogLog++).

    The sketch is the whole per-hour state: its size is fixed by ``rsd`` (2% keeps the 10%
    tolerance five standard errors away) and does not grow with the raters of the hour.
    """
    work_dir = work_dir or fresh_dir(spark, "rating-stream-hourly-users")
    counted = _events(spark, data_dir, deduplicate=False).where(_not_late())
    agg = counted.groupBy(F.window("rated_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
    )
    latest = _run_update(agg, work_dir).latest(
        ["window_start"], ["rows", "users"], "window_start timestamp, rows bigint, users bigint"
    )
    return latest.select("window_start", "rows", F.least("users", "rows").alias("users"))


def rating_stream_model_refresh(
    spark: SparkSession, data_dir: str, k: int = 10, work_dir: str | None = None, refit_every: int = 16
) -> DataFrame:
    """Keep current ratings from the stream, refit the rating model periodically and serve each
    user's top-k titles from the latest fit.

    Every batch is merged into the stored current-ratings table. Every ``refit_every``-th batch
    (and the first) the factorisation (rank 10, 20 iterations, penalty 0.01) is refitted on the
    whole table and saved under the batch number, and its recommendations replace the served
    ones.
    """
    if refit_every < 1:
        raise ValueError("refit_every must be at least 1")
    work_dir = work_dir or fresh_dir(spark, "rating-model-refresh")
    table = CurrentRatingsTable(spark, posixpath.join(work_dir, "current"))
    served = ChangelogSink(spark, posixpath.join(work_dir, "served"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
        if batch_id % refit_every != 0:
            return
        current = table.read().select(
            F.col("user_id").cast("int").alias("user"), F.col("item_id").cast("int").alias("item"), "rating"
        )
        model = fit_ratings(current)
        # A replayed batch refits the same model; each fit is kept in its own new folder.
        model.save(posixpath.join(work_dir, "models", f"batch_id={batch_id}", uuid.uuid4().hex))
        served.write_batch(top_titles(model, k).withColumn("model_version", F.lit(batch_id).cast("bigint")), batch_id)

    events = _events(spark, data_dir, deduplicate=False)
    run_available(events.writeStream.foreachBatch(refresh), posixpath.join(work_dir, "checkpoint"))
    newest = served.newest_batch("user_id bigint, rank int, item_id bigint, score float, model_version bigint")
    return newest.select("user_id", "rank", "item_id", "score", "model_version")
