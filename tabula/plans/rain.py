"""Jobs over the rainfall files: pooled and per-station summaries, year and rainfall series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.stats import nonzeros, pearson, sample_variance
from tabula.operators.correlation import pearson_by
from tabula.operators.summary import summary_by_key
from tabula.plans.job import JobResult
from tabula.sinks import stored
from tabula.sources.rain import (
    rain_amounts,
    rain_bad_lines,
    rain_station_counts,
)
from tabula.sources.rain import rain_year_pairs as parse_year_pairs
from tabula.sources.tables import read_table


def rain_basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rainfall amounts pooled into one column: count, max, mean, min, variance, non-zeros."""
    amounts = rain_amounts(read_table(spark, data_dir, "rain_lines"))
    a = F.col("amount")
    return amounts.agg(
        F.count(a).cast("bigint").alias("n"),
        F.max(a).alias("max"),
        F.avg(a).alias("mean"),
        F.min(a).alias("min"),
        sample_variance(a).alias("variance"),
        nonzeros(a).cast("bigint").alias("nonzeros"),
    )


def rain_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: count, extremes, mean, sample variance and non-zero count of its amounts."""
    amounts = rain_amounts(read_table(spark, data_dir, "rain_lines"))
    return summary_by_key(amounts, ["station_id"], "amount").select(
        "station_id", "n", "max", "mean", "min", "variance", "nonzeros"
    )


def rain_year_pairs_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Paired series, the stations whose year and rainfall counts differ, and the lines with a
    field that is not a number."""
    lines = read_table(spark, data_dir, "rain_lines")
    pairs, mismatched = parse_year_pairs(lines)
    return JobResult(pairs, {"mismatched_stations": mismatched, "bad_lines": rain_bad_lines(lines)})


def rain_year_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's (year, rainfall) series rebuilt by position from the mixed number lists."""
    return rain_year_pairs_job(spark, data_dir).main


def rain_year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of year and rainfall over the series of all balanced stations."""
    pairs, _ = parse_year_pairs(read_table(spark, data_dir, "rain_lines"))
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("station_id").cast("bigint").alias("stations"),
        pearson(F.col("year"), F.col("rain")).alias("r"),
    )


def station_rain_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: counts of years and rainfall values and their correlation over time."""
    lines = read_table(spark, data_dir, "rain_lines")
    counts = rain_station_counts(lines)
    pairs, _ = parse_year_pairs(lines)
    r = pearson_by(pairs, "year", "rain", ["station_id"]).select("station_id", "r")
    return counts.join(r, "station_id", "left").select(
        "station_id", "years", "rains",
        F.when(F.col("years") == F.col("rains"), F.col("r")).alias("r"),
    )


def rain_year_index_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Wet and dry years over all stations, each measured against its own normal, and the stations left
    out: those with a field that is no number, unequal counts of years and rainfall, or no rain."""
    lines = read_table(spark, data_dir, "rain_lines").where("layout = 'pairs'")
    pairs, mismatched = parse_year_pairs(lines)
    unreadable = rain_bad_lines(lines).select("station_id").distinct()
    pairs = stored(pairs.join(unreadable, "station_id", "left_anti"), "rain-pairs")
    normals = pairs.groupBy("station_id").agg(F.avg("rain").alias("normal"))
    share = F.col("rain") / F.col("normal")
    index = pairs.join(normals.where("normal > 0"), "station_id").groupBy("year").agg(
        F.count_distinct("station_id").alias("stations"), F.avg(share).alias("of_normal")
    )
    reasons = [
        unreadable.withColumn("reason", F.lit("not a number")),
        mismatched.join(unreadable, "station_id", "left_anti").select("station_id", F.lit("unequal counts").alias("reason")),
        normals.where("normal <= 0").select("station_id", F.lit("no rain").alias("reason")),
    ]
    return JobResult(index, {"left_out": reasons[0].unionByName(reasons[1]).unionByName(reasons[2])})


def rain_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the stations that have it and their mean rainfall as a share of each one's normal, so
    that stations with missing years don't distort the picture."""
    return rain_year_index_job(spark, data_dir).main
