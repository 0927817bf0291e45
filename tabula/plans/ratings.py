"""Batch jobs over the rating events and the raw rating file.

``movie_ratings`` holds exact repeated deliveries, re-ratings, invalid ratings and late rows.
"Exact repeats count once" means rows equal in all five columns collapse to one; grouping is done
with map-side partial aggregation, so the very popular titles and very active users are reduced
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.operators.current import CurrentRatingsTable, RatingHistoryTable, current_ratings, is_valid_rating
from tabula.plans.job import JobResult
from tabula.session import fresh_dir
from tabula.sources.ratings import parse_rating_lines, parse_timed_rating_lines, rating_line_reason
from tabula.sources.tables import read_table

EVENT_COLUMNS = ("user_id", "item_id", "rating", "rated_at", "loaded_at")
MICROS_PER_SECOND = 1_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (86400 * MICROS_PER_SECOND)).cast("int"))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events with exact repeated deliveries collapsed."""
    return read_table(spark, data_dir, "movie_ratings").select(*EVENT_COLUMNS).distinct()


# --- the raw rating file -------------------------------------------------------------------


def rating_ingest_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Typed ratings, the quarantine of bad lines and the counts of each outcome."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    counts = (
        read_table(spark, data_dir, "rating_lines")
        .select(F.when(rating_line_reason(F.col("line")) == "ok", "valid").otherwise("quarantined").alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    return JobResult(parsed.rows, {"quarantine": parsed.quarantine.select("line_id", "line"), "counts": counts})


def rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the raw tab-separated file; bad lines go to a quarantine."""
    return rating_ingest_job(spark, data_dir).main


def rating_lines_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating lines counted by the first validation rule they fail, with an example line."""
    lines = read_table(spark, data_dir, "rating_lines")
    return (
        lines.select("line_id", rating_line_reason(F.col("line")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.min("line_id").alias("example_line_id"))
    )


def rating_sources_merge_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Current ratings over the raw file and the events, and the quarantine of bad lines."""
    parsed = parse_timed_rating_lines(read_table(spark, data_dir, "rating_lines"))
    events = read_table(spark, data_dir, "movie_ratings").where(is_valid_rating())
    columns = ("user_id", "item_id", "rating", "rated_at")
    both = events.select(*columns, F.lit(True).alias("event")).unionByName(
        parsed.rows.select(*columns, F.lit(False).alias("event"))
    )
    merged = both.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating", "event")).alias("best"),
        (F.bool_or("event") & ~F.bool_and("event")).alias("in_both"),
    )
    rows = merged.select(
        "user_id", "item_id", "best.rating", "best.rated_at",
        F.when(F.col("best.event"), "events").otherwise("file").alias("source"), "in_both",
    )
    return JobResult(rows, {"quarantine": parsed.quarantine})


def rating_sources_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and title over the raw rating file and the rating events: the latest,
    then the greater one, then that of the events."""
    return rating_sources_merge_job(spark, data_dir).main


# --- event reports -------------------------------------------------------------------------


def rating_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of rating: distinct events, valid ones, distinct raters and titles, mean."""
    events = distinct_events(spark, data_dir).withColumn("day", utc_day(F.col("rated_at")))
    valid = is_valid_rating()
    return events.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(valid).cast("bigint").alias("valid"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count_distinct("item_id").cast("bigint").alias("titles"),
        F.avg(F.when(valid, F.col("rating").cast("double"))).alias("mean_rating"),
    )


def rating_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, rows over 1 h and 24 h late, largest lag, repeated rows."""
    lag = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    copies = read_table(spark, data_dir, "movie_ratings").groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("c")
    )
    per_row = copies.select("c", lag.alias("lag"), utc_day(F.col("loaded_at")).alias("day"))
    hour = 3600 * MICROS_PER_SECOND
    return per_row.groupBy("day").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("lag") > hour, F.col("c")).otherwise(0)).cast("bigint").alias("late_1h"),
        F.sum(F.when(F.col("lag") > 24 * hour, F.col("c")).otherwise(0)).cast("bigint").alias("late_24h"),
        F.floor(F.max("lag") / MICROS_PER_SECOND).cast("bigint").alias("max_lag_seconds"),
        F.sum(F.col("c") - 1).cast("bigint").alias("repeats"),
    )


def _per_pair(events: DataFrame) -> DataFrame:
    """Per (user, title) over distinct events: current rating and counts of valid/invalid rows."""
    valid = is_valid_rating()
    return events.groupBy("user_id", "item_id").agg(
        F.max(F.when(valid, F.struct("rated_at", "rating"))).alias("best"),
        F.count_if(valid).alias("valid_events"),
        F.count_if(~valid).alias("invalid_events"),
        F.min(F.when(valid, F.col("rated_at"))).alias("first_valid"),
    )


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: current raters, mean, sample deviation and extremes of current ratings, and
    valid events (repeats once, re-ratings included)."""
    pairs = _per_pair(distinct_events(spark, data_dir)).where(F.col("best").isNotNull())
    r = F.col("best.rating")
    return pairs.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("raters"),
        F.avg(r.cast("double")).alias("mean_rating"),
        F.stddev_samp(r.cast("double")).alias("stddev"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.sum("valid_events").cast("bigint").alias("events"),
    )


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a valid rating: titles, mean current rating, first and last rating times and
    distinct invalid rows."""
    pairs = _per_pair(distinct_events(spark, data_dir))
    has = F.col("best").isNotNull()
    return (
        pairs.groupBy("user_id")
        .agg(
            F.count_if(has).cast("bigint").alias("titles"),
            F.avg(F.col("best.rating").cast("double")).alias("mean_rating"),
            F.min("first_valid").alias("first_rated_at"),
            F.max("best.rated_at").alias("last_rated_at"),
            F.sum("invalid_events").cast("bigint").alias("invalid"),
        )
        .where(F.col("titles") > 0)
    )


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per stored rating value (NULL included), marked valid or not: shows how
    much of the feed is half stars, out-of-range values or missing ratings before any model
    drops them."""
    events = distinct_events(spark, data_dir)
    return events.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("events")).select(
        "rating", is_valid_rating().alias("valid"), "events"
    )


def item_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per title: exact rows and a HyperLogLog++ estimate of distinct raters (never above rows).

    The sketch is a partial aggregate of fixed size, so a title with a large share of all rows
    costs no more memory than any other. ``rsd`` 0.02 (about 3 KB per title) keeps a 10% error
    five standard errors away.
    """
    events = read_table(spark, data_dir, "movie_ratings")
    return events.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
    ).select("item_id", "rows", F.least(F.col("users"), F.col("rows")).cast("bigint").alias("users"))


# --- the stored current-ratings table ------------------------------------------------------


def rating_current_upsert_job(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: int = 0
) -> JobResult:
    """Merge the rating events as one batch into a stored current-ratings table."""
    table = CurrentRatingsTable(spark, table_dir or fresh_dir(spark, "current-ratings"))
    table.upsert(read_table(spark, data_dir, "movie_ratings"), batch_id)
    return JobResult(table.read())


def rating_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating per title, kept in a stored table merged batch by batch."""
    return rating_current_upsert_job(spark, data_dir).main


def current_ratings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid rating per (user, title) computed directly from the events."""
    return current_ratings(read_table(spark, data_dir, "movie_ratings"))


def rating_history_job(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, batch_id: int = 0, as_of: str | None = None
) -> JobResult:
    """Merge the rating events as one batch into a stored history. With ``as_of`` (a UTC time such as
    ``2025-01-31 00:00:00``), the ratings in force then are a second output."""
    table = RatingHistoryTable(spark, table_dir or fresh_dir(spark, "rating-history"))
    table.upsert(read_table(spark, data_dir, "movie_ratings"), batch_id)
    moment = F.to_timestamp(F.concat(F.lit(as_of), F.lit(" UTC")), "yyyy-MM-dd HH:mm:ss z")
    return JobResult(table.history(), {"in_force": table.in_force(moment)} if as_of else {})


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with the period in which it was in force, so that the ratings of any past
    moment can be rebuilt, for instance to train a model again."""
    return rating_history_job(spark, data_dir).main
