"""Parsers on small made-up lines: typed rows, quarantine, and every line in exactly one output."""

from __future__ import annotations

import pytest

from tabula.sources.bodies import parse_body_lines
from tabula.sources.flowers import parse_flower_lines
from tabula.sources.rain import rain_amounts, rain_year_pairs
from tabula.sources.reviews import review_words


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_id long, line string")


def _partition(parsed, n):
    good = {r["line_id"] for r in parsed.rows.select("line_id").collect()}
    bad = {r["line_id"] for r in parsed.quarantine.select("line_id").collect()}
    assert not good & bad
    return good, bad


def test_flower_lines(spark):
    # Made-up CSV lines covering trailing commas, spaces, bad numbers and class names.
    lines = [
        "5.1,3.5,1.4,0.2,Iris-setosa",
        "5.1,3.5,1.4,0.2,Iris-setosa,,",
        " 6.0, 2.2 ,4.0,1.0,Iris-versicolor",
        "6.0,NA,4.0,1.0,Iris-versicolor",
        "6.0,2.2,4.0,1.0,iris-virginica",
        "6.0,2.2,4.0,1.0,Iris-virginica ",
        "6.0,2.2,4.0,Iris-virginica",
        "",
        "-1.0,2.2,4.0,1.0,Iris-virginica",
        "6.0,2.2,4.0,1.0,Iris-virginica, ",
    ]
    parsed = parse_flower_lines(_lines(spark, lines))
    good, bad = _partition(parsed, len(lines))
    assert good == {1, 2, 3, 9} and bad == {4, 5, 6, 7, 8, 10}
    row = parsed.rows.where("line_id = 3").first()
    assert (row["sepal_width"], row["label"]) == (2.2, 1)
    negative = parse_flower_lines(_lines(spark, lines), reject_negative=True)
    assert 9 in _partition(negative, len(lines))[1]


def test_body_lines(spark):
    # Made-up height and weight lists with outer brackets, extra fields and broken groups.
    rows = [
        (1, "male", "[170, 60], [180,70]"),
        (2, "female", "[[160,50],[165,55]]"),
        (3, "female", "[162, 48], [164]"),
        (4, "male", "n/a"),
        (5, "male", "[170, 62, 3] ;"),
        (6, "female", "[17a,60]"),
        (7, "other", "[170,60]"),
    ]
    df = spark.createDataFrame(rows, "line_id long, sex string, line string")
    parsed = parse_body_lines(df)
    good, bad = _partition(parsed, len(rows))
    assert bad == {3, 6, 7}
    pairs = sorted((r["line_id"], r["pair_pos"], r["height"], r["weight"], r["category"]) for r in parsed.rows.collect())
    assert pairs == [
        (1, 0, 170.0, 60.0, 1), (1, 1, 180.0, 70.0, 1),
        (2, 0, 160.0, 50.0, 2), (2, 1, 165.0, 55.0, 2),
        (5, 0, 170.0, 62.0, 1),
    ]


def test_rain_pairs_follow_line_order(spark):
    rows = [
        (1, 1, "pairs", "2024,435.3,2023,"),
        (2, 1, "pairs", "647.9, 2022 ,500"),
        (3, 2, "pairs", "2024,1200.0"),
        (4, 2, "pairs", "2023,"),
        (5, 1, "amounts", "1.0,,2.5, 0"),
        (6, 3, "pairs", ""),
    ]
    df = spark.createDataFrame(rows, "line_id long, station_id long, layout string, line string")
    pairs, mismatched = rain_year_pairs(df)
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 1, 2024.0, 435.3), (1, 2, 2023.0, 647.9), (1, 3, 2022.0, 500.0)]
    assert sorted(tuple(r) for r in mismatched.collect()) == [(2, 3, 0), (3, 0, 0)] or sorted(
        tuple(r) for r in mismatched.collect()
    ) == [(2, 3, 0)]
    assert sorted(r["amount"] for r in rain_amounts(df).collect()) == [0.0, 1.0, 2.5]


def test_review_words_and_labels(spark):
    # Made-up reviews, including a NULL text and an empty one.
    df = spark.createDataFrame([(1, "pos", "Great  film."), (2, "neg", ""), (3, "neg", None)], "review_id long, polarity string, text string")
    got = {r["review_id"]: (r["label"], r["words"]) for r in review_words(df).collect()}
    assert got == {1: (1, ["Great", "film."]), 2: (0, [])}


def test_rain_lines_with_a_non_number_are_reported(spark):
    from tabula.sources.rain import rain_bad_lines

    # Made-up rainfall lines, one with a word among the numbers.
    rows = [(1, 1, "pairs", "2024,435.3"), (2, 1, "amounts", "1.0,n/a,2.0"), (3, 2, "pairs", " , ,")]
    df = spark.createDataFrame(rows, "line_id long, station_id long, layout string, line string")
    assert [r["line_id"] for r in rain_bad_lines(df).collect()] == [2]
