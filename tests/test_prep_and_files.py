"""Row preparation operators and raw-file readers on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabula.operators import prep
from tabula.sources import files


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_cast_numeric_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1.5", "7"), (" 2 ", "8")], "a string, b string")
    got = prep.cast_numeric(df, {"a": "double", "b": "int"}).collect()
    assert [(r["a"], r["b"]) for r in got] == [(1.5, 7), (2.0, 8)]
    bad = spark.createDataFrame([("x1",)], "a string")
    with pytest.raises(Exception, match="not a double"):
        prep.cast_numeric(bad, {"a": "double"}).collect()
    empty = spark.createDataFrame([(None,)], "a string")
    with pytest.raises(Exception):
        prep.cast_numeric(empty, {"a": "double"}).collect()


def test_encode_label_fails_on_unknown(spark):
    df = spark.createDataFrame([("Iris-setosa",), ("Iris-virginica",)], "s string")
    codes = {"Iris-setosa": 0, "Iris-versicolor": 1, "Iris-virginica": 2}
    assert [r["label"] for r in prep.encode_label(df, "s", codes).collect()] == [0, 2]
    with pytest.raises(Exception, match="unknown"):
        prep.encode_label(spark.createDataFrame([("iris",)], "s string"), "s", codes).collect()


def test_split_shuffle_preview_union(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    train, test = prep.train_test_split(df, ["k"], (0.7, 0.3))
    a = {r["k"] for r in train.collect()}
    b = {r["k"] for r in test.collect()}
    assert not a & b and len(a | b) == 200 and 100 < len(a) < 180
    again, _ = prep.train_test_split(df.repartition(7), ["k"], (0.7, 0.3))
    assert {r["k"] for r in again.collect()} == a
    order = [r["k"] for r in prep.shuffle_rows(df, ["k"]).collect()]
    assert sorted(order) == list(range(200)) and order != list(range(200))
    assert [r["k"] for r in prep.preview_rows(df, [F.col("k").desc()], 3).collect()] == [199, 198, 197]
    u = prep.union_labeled({1: df.limit(2), 2: df.limit(3)})
    assert sorted(r["label"] for r in u.collect()) == [1, 1, 2, 2, 2]
    above, below = prep.filter_threshold(spark.createDataFrame([(999.0,), (1000.0,), (1001.0,)], "v double"), "v")
    assert [r["v"] for r in above.collect()] == [1001.0] and len(below.collect()) == 2


def test_tokenize_keep_empty(spark):
    # Made-up lines with doubled, leading and trailing spaces.
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",)], "t string")
    kept = [r["w"] for r in prep.tokenize(df, "t", "w", keep_empty=True).collect()]
    assert kept == [["", "a", "", "b"], [""], []]
    assert [r["w"] for r in prep.tokenize(df, "t", "w").collect()] == [["a", "b"], [], []]


def test_position_numbers_and_pairing(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    seqs = {r["k"]: r["seq"] for r in prep.position_numbers(df, ["k"]).collect()}
    assert all(seqs[k] == k + 1 for k in range(1000))
    years = spark.createDataFrame([(1, 2003.0), (2, 2002.0), (3, 2001.0)], "pos long, value double")
    rain = spark.createDataFrame([(1, 512.3), (2, 640.0), (3, 488.1)], "pos long, value double")
    got = prep.pair_by_position(years, rain, ["pos"]).orderBy("seq").collect()
    assert [(r["x"], r["y"]) for r in got] == [(2003.0, 512.3), (2002.0, 640.0), (2001.0, 488.1)]
    with pytest.raises(Exception, match="different lengths"):
        prep.pair_by_position(years, rain.limit(2), ["pos"]).collect()


def test_raw_file_readers(spark, tmp_path):
    # Made-up raw files in the layouts of the source programs.
    flower = _write(tmp_path / "iris.data", "5.0,3.1,1.4,0.3,Iris-setosa\n6.0,2.2,4.0,1.0,Iris-versicolor,\n\nbad\n")
    parsed = files.read_flower_csv(spark, flower)
    assert parsed.rows.count() == 2 and parsed.quarantine.count() == 2
    house = _write(tmp_path / "house.csv", "square;price\n82.5;310\n90;n/a\nsquare;price\n")
    houses = files.read_house_csv(spark, house)
    assert [(r["square"], r["price"]) for r in houses.rows.collect()] == [(82.5, 310.0)]
    male = _write(tmp_path / "male.txt", "[178, 74], [169, 63]\n")
    female = _write(tmp_path / "female.txt", "[160,50]\n[1]\n")
    bodies = files.read_body_files(spark, {"male": male, "female": female})
    assert sorted(r["category"] for r in bodies.rows.collect()) == [1, 1, 2]
    assert bodies.quarantine.count() == 1
    ratings = files.read_rating_file(spark, _write(tmp_path / "u.data", "7\t12\t4\t0\n7\t12\n"))
    assert ratings.rows.count() == 1 and ratings.quarantine.count() == 1
    numbers = files.read_number_list(spark, _write(tmp_path / "rain.txt", "512.3,640.0,\n488.1\n"))
    assert [r["value"] for r in numbers.orderBy("line_id", "pos").collect()] == [512.3, 640.0, 488.1]
    reviews = files.read_review_files(
        spark, {"pos": _write(tmp_path / "pos.txt", "fresh and witty\n"), "neg": _write(tmp_path / "neg.txt", "slow and dull\n")}
    )
    assert sorted((r["label"], tuple(r["words"])) for r in reviews.collect()) == [
        (0, ("slow", "and", "dull")), (1, ("fresh", "and", "witty"))
    ]


def test_programs_from_raw_files(spark, tmp_path):
    from tabula.plans.bodies import two_source_tree
    from tabula.plans.reviews import text_sentiment_from_files

    # Made-up height and weight lists where the two classes differ clearly.
    male = "\n".join(f"[{180 + i % 7}, {80 + i % 5}], [{182 + i % 3}, {78 + i % 4}]" for i in range(60))
    female = "\n".join(f"[{160 + i % 7}, {50 + i % 5}]" for i in range(80)) + "\n[1]\n"
    result = two_source_tree(spark, {"male": _write(tmp_path / "m.txt", male), "female": _write(tmp_path / "f.txt", female)})
    row = result.main.first()
    assert row["accuracy"] > row["majority"] and result.sides["quarantine"].count() == 1
    # Made-up one-line reviews with distinct vocabularies per polarity.
    pos = "\n".join(f"great fresh witty film number{i}" for i in range(60))
    neg = "\n".join(f"dull slow boring film number{i}" for i in range(60))
    text = text_sentiment_from_files(spark, {"pos": _write(tmp_path / "pos.txt", pos), "neg": _write(tmp_path / "neg.txt", neg)})
    row = text.main.first()
    assert row["accuracy"] > row["majority"]


def test_pairing_per_group(spark):
    years = spark.createDataFrame([(1, 1, 2003.0), (1, 2, 2002.0), (2, 1, 1999.0)], "s long, pos long, value double")
    rain = spark.createDataFrame([(1, 5, 512.3), (1, 9, 640.0), (2, 3, 488.1)], "s long, pos long, value double")
    got = sorted(tuple(r) for r in prep.pair_by_position(years, rain, ["pos"], by=["s"]).collect())
    assert got == [(1, 1, 2003.0, 512.3), (1, 2, 2002.0, 640.0), (2, 1, 1999.0, 488.1)]
    with pytest.raises(Exception, match="different lengths"):
        prep.pair_by_position(years, rain.where("s = 1"), ["pos"], by=["s"]).collect()


def test_number_list_with_a_regex_character_as_separator(spark, tmp_path):
    numbers = files.read_number_list(spark, _write(tmp_path / "n.txt", "1.5|2||3\n"), sep="|")
    assert [r["value"] for r in numbers.orderBy("pos").collect()] == [1.5, 2.0, 3.0]
    with pytest.raises(Exception, match="not a number"):
        files.read_number_list(spark, _write(tmp_path / "bad.txt", "1,x\n")).collect()


def test_contingency_counts(spark):
    from tabula.plans.lineitem import contingency_chi_square

    cells = spark.createDataFrame([(0, 0, 127), (0, 1, 147), (1, 0, 19), (1, 1, 10)], "r int, c int, n long")
    row = contingency_chi_square(cells, "r", "c", "n").first()
    assert row["statistic"] == pytest.approx(3.8587031205) and row["dof"] == 1
