"""Column expressions and statistics helpers on small literal inputs."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tabula.functions.keys import hash_unit, side_by_weights
from tabula.functions.parsing import drop_trailing_empty, is_decimal, is_int32
from tabula.functions.stats import chi2_upper_tail, pearson
from tabula.functions.text import words
from tabula.functions.vectors import dense_vector


def _u(text: str) -> float:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def test_hash_unit_matches_md5(spark):
    df = spark.createDataFrame([(1,), (42,), (123456789,)], "id long")
    got = {r["id"]: r["u"] for r in df.select("id", hash_unit("id").alias("u")).collect()}
    for i, u in got.items():
        assert u == pytest.approx(_u(f"42:{i}"), abs=0)
        assert 0 <= u < 1


def test_hash_unit_joins_several_parts(spark):
    df = spark.createDataFrame([(7, 3)], "a long, b int")
    u = df.select(hash_unit("a", "b").alias("u")).first()["u"]
    assert u == _u("42:7:3")


def test_side_by_weights_cuts_in_order(spark):
    df = spark.createDataFrame([(0.0,), (0.69,), (0.7,), (0.99,)], "u double")
    sides = [r["s"] for r in df.select(side_by_weights(F.col("u"), (0.7, 0.3)).alias("s")).collect()]
    assert sides == ["train", "train", "test", "test"]
    with pytest.raises(ValueError):
        side_by_weights(F.col("u"), (0.5,), ("a", "b"))


def test_number_checks(spark):
    values = ["1", "-2", "+3.5", "4.", ".5", "1e3", "4,0", " 5", "", None, "2147483647", "2147483648", "-2147483648"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", is_decimal(F.col("v")).alias("d"), is_int32(F.col("v")).alias("i")).collect()
    dec = {r["v"]: r["d"] for r in rows}
    ints = {r["v"]: r["i"] for r in rows}
    assert dec["1"] and dec["-2"] and dec["+3.5"]
    assert not any(dec[v] for v in ["4.", ".5", "1e3", "4,0", " 5", "", None])
    assert ints["2147483647"] and ints["-2147483648"] and ints["-2"]
    assert not ints["2147483648"] and not ints["+3.5"] and not ints[None]


def test_drop_trailing_empty_only(spark):
    df = spark.createDataFrame([(["a", "", "b", "", ""],), ([""],), (["", "x"],)], "f array<string>")
    got = [r["g"] for r in df.select(drop_trailing_empty(F.col("f")).alias("g")).collect()]
    assert got == [["a", "", "b"], [], ["", "x"]]


def test_words_split_on_single_spaces(spark):
    # Made-up review texts with doubled, leading and trailing spaces.
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("Great great.",), (None,)], "t string")
    got = [r["w"] for r in df.select(words(F.col("t")).alias("w")).collect()]
    assert got == [["a", "b"], [], [], ["Great", "great."], None]


def test_pearson_is_null_when_undefined(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 5.0), (2, 1.0, 2.0), (3, 1.0, 1.0), (3, 2.0, 3.0)], "g int, x double, y double")
    got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson(F.col("x"), F.col("y")).alias("r")).collect()}
    assert got[1] is None and got[2] is None and got[3] == pytest.approx(1.0)


def test_chi_square_tail():
    # The 2x2 table [[127, 147], [19, 10]] gives 3.8587031205 with one degree of freedom.
    assert chi2_upper_tail(3.8587031205, 1) == pytest.approx(0.0494885672, rel=1e-8)
    assert chi2_upper_tail(0.0, 3) == 1.0
    assert chi2_upper_tail(5.991464547, 2) == pytest.approx(0.05, rel=1e-8)
    assert chi2_upper_tail(7.814727903, 3) == pytest.approx(0.05, rel=1e-7)
    # For even degrees of freedom the tail has a closed form: exp(-x/2) sum_{k<dof/2} (x/2)^k / k!.
    for x, dof in [(30.0, 10), (3.0, 6), (50.0, 40)]:
        h = x / 2
        exact = math.exp(-h) * sum(h**k / math.factorial(k) for k in range(dof // 2))
        assert chi2_upper_tail(x, dof) == pytest.approx(exact, rel=1e-10)
    assert chi2_upper_tail(None, 1) is None and chi2_upper_tail(1.0, 0) is None


def test_dense_vector_forms_only_valid_rows(spark):
    rows = [
        (1, 4, None, [1.0, 2.0, 3.0, 4.0]),
        (2, 4, [3, 0], [5.0, 6.0]),
        (3, 4, None, [1.0]),
        (4, 4, [0, 0], [1.0, 2.0]),
        (5, 4, [4], [1.0]),
        (6, 4, [1, 2], [1.0]),
        (7, 0, [], []),
        (8, 3, None, None),
    ]
    df = spark.createDataFrame(rows, "id long, size int, indices array<int>, vals array<double>")
    got = {r["id"]: r["v"] for r in df.select("id", dense_vector(F.col("size"), F.col("indices"), F.col("vals")).alias("v")).collect()}
    assert got[1] == [1.0, 2.0, 3.0, 4.0]
    assert got[2] == [6.0, 0.0, 0.0, 5.0]
    assert got[7] == []
    assert all(got[i] is None for i in (3, 4, 5, 6, 8))
    assert math.isclose(sum(got[2]), 11.0)
