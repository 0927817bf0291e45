"""Parsers for the yearly rainfall files.

``amounts`` lines hold rainfall numbers only. ``pairs`` lines mix years and rainfall: values above
1000 are years and the rest rainfall, and a station's n-th year pairs with its n-th rainfall,
counting across its lines in ``line_id`` order. Positions are numbered with per-line arrays plus
a running total of each station's earlier lines, computed over range partitions so that a station
with very many lines is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabula.functions.parsing import is_decimal
from tabula.operators.running import running_totals_before

YEAR_THRESHOLD = 1000.0


def _values(line: str = "line"):
    """Comma fields of a line, trimmed, empty ones skipped, non-numbers skipped, as doubles."""
    fields = F.transform(F.split(F.coalesce(F.col(line), F.lit("")), ",", -1), lambda f: F.trim(f))
    kept = F.filter(fields, lambda f: (f != "") & is_decimal(f))
    return F.transform(kept, lambda f: f.try_cast("double"))


def rain_bad_lines(rain_lines: DataFrame) -> DataFrame:
    """``line_id, station_id, layout, line`` of the lines holding a non-empty field that is not a
    decimal number; such fields are left out of every series and summary."""
    fields = F.transform(F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1), lambda f: F.trim(f))
    bad = F.exists(fields, lambda f: (f != "") & ~is_decimal(f))
    return rain_lines.where(bad).select("line_id", "station_id", "layout", "line")


def rain_amounts(rain_lines: DataFrame) -> DataFrame:
    """One row ``station_id, line_id, amount`` per value of the 'amounts' lines."""
    return rain_lines.where(F.col("layout") == "amounts").select(
        "station_id", "line_id", F.explode(_values()).alias("amount")
    )


def rain_series_parts(rain_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Year and rainfall values of the 'pairs' lines, each numbered per station from 1.

    Returns ``(years, rains)``, each ``station_id, seq, value``.
    """
    per_line = rain_lines.where(F.col("layout") == "pairs").select(
        "station_id", "line_id", _values().alias("vals")
    ).select(
        "station_id",
        "line_id",
        F.filter("vals", lambda v: v > YEAR_THRESHOLD).alias("years"),
        F.filter("vals", lambda v: v <= YEAR_THRESHOLD).alias("rains"),
    )
    counted = per_line.withColumn("ny", F.size("years").cast("long")).withColumn("nr", F.size("rains").cast("long"))
    offsets = running_totals_before(counted, "station_id", ["line_id"], ["ny", "nr"]).select(
        "station_id", "years", "rains", F.col("before_ny").alias("y0"), F.col("before_nr").alias("r0")
    )

    def numbered(arr: str, start: str) -> DataFrame:
        return offsets.select(
            "station_id", start, F.posexplode(arr).alias("pos", "value")
        ).select(
            "station_id",
            (F.col(start) + F.col("pos") + 1).cast("int").alias("seq"),
            "value",
        )

    return numbered("years", "y0"), numbered("rains", "r0")


def rain_station_counts(rain_lines: DataFrame) -> DataFrame:
    """``station_id, years, rains`` for every station with a 'pairs' line."""
    vals = _values()
    return (
        rain_lines.where(F.col("layout") == "pairs")
        .select("station_id", vals.alias("vals"))
        .groupBy("station_id")
        .agg(
            F.sum(F.size(F.filter("vals", lambda v: v > YEAR_THRESHOLD))).cast("bigint").alias("years"),
            F.sum(F.size(F.filter("vals", lambda v: v <= YEAR_THRESHOLD))).cast("bigint").alias("rains"),
        )
    )


def rain_year_pairs(rain_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pairs, mismatched)``: pairs ``station_id, seq, year, rain`` of the stations whose year
    and rainfall counts agree, and ``station_id, years, rains`` of those whose counts differ."""
    counts = rain_station_counts(rain_lines)
    years, rains = rain_series_parts(rain_lines)
    balanced = counts.where(F.col("years") == F.col("rains")).select("station_id")
    pairs = (
        years.withColumnRenamed("value", "year")
        .join(rains.withColumnRenamed("value", "rain"), ["station_id", "seq"])
        .join(balanced, "station_id", "left_semi")
        .select("station_id", "seq", "year", "rain")
    )
    mismatched = counts.where(F.col("years") != F.col("rains"))
    return pairs, mismatched
