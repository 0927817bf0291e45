"""The rating history and the index of wet and dry years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabula.operators.current import RatingHistoryTable
from tabula.plans import rain, ratings
from tabula.plans.reference_sql import reference_sql
from tests.support import assert_same_rows, duckdb_result


@pytest.mark.parametrize("job", [rain.rain_year_index, ratings.rating_history])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, reference_sql(job.__name__)))


def test_history_is_the_same_in_any_order(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [(1, 7, 3.0, at(1)), (1, 7, 5.0, at(9)), (1, 7, 2.0, at(4)), (1, 7, 4.0, at(4)), (2, 7, 9.0, at(2)), (2, 7, 1.0, at(5)), (1, 7, 3.0, at(1))]
    results = []
    for name, order in (("a", [0, 1, 2, 3, 4, 5, 6]), ("b", [5, 3, 6, 1, 0, 4, 2])):
        table = RatingHistoryTable(spark, str(tmp_path / name), compact_every=2)
        for number in range(3):
            batch = [rows[i] for i in order[number * 3 : number * 3 + 3]]
            assert table.upsert(spark.createDataFrame(batch, RatingHistoryTable.SCHEMA), number)
            assert not table.upsert(spark.createDataFrame(batch, RatingHistoryTable.SCHEMA), number)
        results.append(sorted(map(tuple, table.history().collect()), key=lambda r: (r[0], r[3])))
        then = table.in_force(F.lit(at(4))).collect()
        assert [(r["user_id"], r["rating"]) for r in then] == [(1, 4.0)]
    assert results[0] == results[1] == [
        (1, 7, 3.0, at(1), at(4)), (1, 7, 4.0, at(4), at(9)), (1, 7, 5.0, at(9), None), (2, 7, 1.0, at(5), None),
    ]


def test_ratings_at_a_past_moment(spark, small_dir):
    result = ratings.rating_history_job(spark, small_dir, as_of="2025-01-31 00:00:00")
    moment = F.timestamp_seconds(F.lit(1738281600))
    open_then = result.main.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    columns = ["user_id", "item_id", "rating"]
    then = result.sides["in_force"]
    assert then.count() == open_then.count() > 0
    assert then.select(columns).exceptAll(open_then.select(columns)).isEmpty()


def test_stations_left_out_of_the_year_index(spark, tmp_path):
    lines = [(1, 1, "pairs", "2024,10,2023,30"), (2, 2, "pairs", "2024,x,2023,1"), (3, 3, "pairs", "2024,5,2023"), (4, 4, "pairs", "2024,0"), (5, 5, "pairs", "2024,200,2023,600")]
    frame = spark.createDataFrame(lines, "line_id long, station_id long, layout string, line string")
    frame.write.parquet(str(tmp_path / "rain_lines.parquet"))
    result = rain.rain_year_index_job(spark, str(tmp_path))
    assert sorted(map(tuple, result.main.collect())) == [(2023.0, 2, 1.5), (2024.0, 2, 0.5)]
    assert sorted(map(tuple, result.sides["left_out"].collect())) == [(2, "not a number"), (3, "unequal counts"), (4, "no rain")]
