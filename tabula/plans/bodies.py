"""Jobs over the height and weight lists of the two body files."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.keys import hash_unit, side_by_weights
from tabula.functions.stats import pearson
from tabula.models.estimators import decision_tree
from tabula.models.evaluation import holdout_report
from tabula.plans.job import JobResult
from tabula.sources.bodies import parse_body_lines
from tabula.sources.files import read_body_files
from tabula.sources.tables import read_table

SEED = 42
TRAIN_SHARE = 0.8


def body_prep_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Pair table and quarantine of invalid lines."""
    parsed = parse_body_lines(read_table(spark, data_dir, "body_lines"))
    rows = parsed.rows.select("line_id", "pair_pos", "height", "weight", "category")
    return JobResult(rows, {"quarantine": parsed.quarantine})


def body_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every height and weight pair of both files, tagged with its file's class code."""
    return body_prep_job(spark, data_dir).main


def body_summary_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines with pairs, pairs, mean height and weight, and their correlation. A file without
    a valid pair has a row of zeros and NULLs."""
    lines = read_table(spark, data_dir, "body_lines")
    summary = parse_body_lines(lines).rows.groupBy("sex").agg(
        F.count_distinct("line_id").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.avg("height").alias("mean_height"),
        F.avg("weight").alias("mean_weight"),
        pearson(F.col("height"), F.col("weight")).alias("r"),
    )
    return lines.select("sex").distinct().join(summary, "sex", "left").na.fill(0, ["lines", "pairs"])


def pair_tree(rows: DataFrame) -> JobResult:
    """Gini tree telling the file classes apart from ``height, weight`` pairs, split 80/20 by a
    hash of ``(line_id, pair_pos)``: held-out accuracy report and per-pair predictions."""
    u = hash_unit("line_id", "pair_pos", seed=SEED)
    # The tree learns classes 0 .. k-1; file codes 1 and 2 are shifted down and back up.
    data = (
        rows.withColumn("u", u)
        .withColumn("side", side_by_weights(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE)))
        .withColumn("label0", F.col("category") - 1)
    )
    stages = [
        VectorAssembler(inputCols=["height", "weight"], outputCol="features"),
        decision_tree("features", "label0"),
    ]
    train = data.where(F.col("side") == "train")
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.col("side") == "test")).select(
        "line_id", "pair_pos", F.col("category").alias("label"),
        (F.col("prediction").cast("int") + 1).alias("prediction"),
    )
    counted = train.select(F.col("category").alias("label"))
    return JobResult(holdout_report(scored, train=counted), {"predictions": scored})


def body_decision_tree_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Tree report and held-out predictions from the body line table."""
    return pair_tree(parse_body_lines(read_table(spark, data_dir, "body_lines")).rows)


def two_source_tree(spark: SparkSession, paths_by_sex: dict[str, str]) -> JobResult:
    """The two-file tree program from raw files: one height/weight list per class."""
    parsed = read_body_files(spark, paths_by_sex)
    result = pair_tree(parsed.rows)
    result.sides["quarantine"] = parsed.quarantine
    return result


def body_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell the two files apart from height and weight with a Gini tree: held-out accuracy."""
    return body_decision_tree_job(spark, data_dir).main
