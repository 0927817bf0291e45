"""Jobs over tables stored as folders of several part files, as Spark writes them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabula.operators.chisquare import chi_square_independence
from tabula.operators.correlation import correlation_matrix, pearson_and_slope_by
from tabula.operators.current import CurrentRatingsTable
from tabula.operators.similarity import top_k_cosine
from tabula.plans import bodies
from tabula.streaming import rating_streams


@pytest.fixture(scope="module")
def parts_dir(spark, small_dir, tmp_path_factory):
    """The streamed tables as folders of three files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("movie_ratings", "rating_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [rating_streams.rating_lines_stream_parse, rating_streams.rating_stream_ingest, rating_streams.rating_stream_user_stats],
)
def test_stream_reads_folders_like_files(spark, small_dir, parts_dir, job):
    one, parts = (sorted(map(str, job(spark, folder).collect())) for folder in (small_dir, parts_dir))
    assert one and one == parts


def test_constant_series_have_no_correlation(spark):
    rows = spark.range(0, 196, 1, 4).select(F.lit("a").alias("g"), F.lit(1.1).alias("x"), F.rand(1).alias("y"))
    one = pearson_and_slope_by(rows, "x", "y", ["g"]).first()
    assert one["n"] == 196 and one["r"] is None and one["slope"] is None
    for row in correlation_matrix(rows, ["x", "y"]).collect():
        assert (row["pearson"] is None and row["spearman"] is None) == (row["i"] != row["j"])


def test_chi_square_keeps_its_digits(spark):
    cells = [("a", "c", 10**12), ("a", "d", 10**12), ("b", "c", 10**12), ("b", "d", 10**12 + 10**6)]
    rows = spark.createDataFrame(cells, "x string, y string, n long")
    n, total, expected = {c[:2]: c[2] for c in cells}, sum(c[2] for c in cells), 0.0
    for x, y in n:
        e = (n[x, "c"] + n[x, "d"]) * (n["a", y] + n["b", y]) / total
        expected += (n[x, y] - e) ** 2 / e
    assert chi_square_independence(rows, "x", "y", F.col("n")).first()["statistic"] == pytest.approx(expected, rel=1e-3)


def test_ratings_merge_in_any_order_and_compact(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    batches = {5: [(1, 1, 3.0, at(5))], 2: [(1, 1, 1.0, at(2)), (1, 2, 4.0, at(2))], 9: [(2, 1, 5.0, at(9))]}
    table = CurrentRatingsTable(spark, str(tmp_path / "t"), compact_every=2)
    for number, rows in batches.items():
        assert table.upsert(spark.createDataFrame(rows, table.SCHEMA), number)
    assert not table.upsert(spark.createDataFrame(batches[5], table.SCHEMA), 5)
    assert table.snapshots.committed()
    assert sorted((r["user_id"], r["item_id"], r["rating"]) for r in table.read().collect()) == [(1, 1, 3.0), (1, 2, 4.0), (2, 1, 5.0)]


def test_equal_vectors_are_ties(spark):
    vector = np.random.default_rng(3).normal(size=10).tolist()
    other = np.random.default_rng(4).normal(size=10).tolist()
    rows = spark.createDataFrame([(i, vector) for i in range(40)] + [(99, other)], "id long, v array<double>")
    found = top_k_cosine(rows, "id", "v", k=5, block_size=16).where("id = 99").orderBy("rank").collect()
    assert [r["other_id"] for r in found] == [0, 1, 2, 3, 4]


def test_body_file_without_pairs_has_a_row(spark, tmp_path):
    lines = [(1, "male", "[170, 65]"), (2, "male", "[180, 80]"), (3, "female", "n/a")]
    spark.createDataFrame(lines, "line_id long, sex string, line string").write.parquet(str(tmp_path / "body_lines.parquet"))
    rows = {r["sex"]: r for r in bodies.body_summary_by_sex(spark, str(tmp_path)).collect()}
    assert rows["male"]["pairs"] == 2
    assert (rows["female"]["lines"], rows["female"]["pairs"], rows["female"]["mean_height"]) == (0, 0, None)
