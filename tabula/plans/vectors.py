"""Jobs over the feature vectors: building, adding, summarising, correlating and projecting."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.vectors import add_arrays, dense_vector, vector_is_valid
from tabula.operators.correlation import correlation_of_arrays
from tabula.operators.linalg import common_length, gram_matrix, matrix_entries, transpose_entries
from tabula.operators.summary import column_summary
from tabula.plans.job import JobResult
from tabula.sources.tables import read_table


def _with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    fv = read_table(spark, data_dir, "feature_vectors")
    return fv.select("vec_id", "size", "delta", dense_vector(F.col("size"), F.col("indices"), F.col("vals")).alias("vec"))


def valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vec_id, vec`` of every row that forms a vector."""
    return _with_vectors(spark, data_dir).where(F.col("vec").isNotNull()).select("vec_id", "vec")


def vector_column_build_job(spark: SparkSession, data_dir: str) -> JobResult:
    """Dense vectors of the valid rows and the ids of rows that cannot form one."""
    rows = _with_vectors(spark, data_dir)
    return JobResult(
        rows.where(F.col("vec").isNotNull()).select("vec_id", "vec"),
        {"quarantine": rows.where(F.col("vec").isNull()).select("vec_id")},
    )


def vector_column_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense vector per row from dense values or sparse position-value pairs."""
    return vector_column_build_job(spark, data_dir).main


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of each row's vector and its second vector (NULL on a length mismatch)."""
    rows = _with_vectors(spark, data_dir)
    delta_ok = F.col("delta").isNotNull() & (F.size("delta") == F.col("size"))
    return rows.select("vec_id", F.when(delta_ok, add_arrays(F.col("vec"), F.col("delta"))).alias("total"))


def vector_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over rows of each vector's outer product with itself, as (i, j, value) entries."""
    return gram_matrix(valid_vectors(spark, data_dir), "vec")


def vector_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors as a distributed matrix: non-zero (vec_id, position, value) entries."""
    rows = read_table(spark, data_dir, "feature_vectors").where(vector_is_valid(F.col("size"), F.col("indices"), F.col("vals")))
    return matrix_entries(rows, "vec_id", "vals", "indices")


def vector_matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of the transpose of the vector matrix: (position, vec_id, value)."""
    return transpose_entries(vector_matrix_entries(spark, data_dir))


def vector_correlation_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman coefficients between every pair of vector positions."""
    vectors = valid_vectors(spark, data_dir)
    common_length(vectors, "vec")
    return correlation_of_arrays(vectors, "vec", key="vec_id")


def vector_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position: count, mean, sample variance, extremes and non-zero count."""
    vectors = valid_vectors(spark, data_dir)
    d = vectors.agg(F.max(F.size("vec")).alias("d")).first()["d"] or 0
    positions = vectors.select(*[F.get("vec", k).alias(f"p{k}") for k in range(d)])
    summary = column_summary(positions, [f"p{k}" for k in range(d)])
    return summary.select(
        F.substring("column_name", 2, 10).cast("int").alias("pos"), "n", "mean", "variance", "min", "max", "nonzeros"
    )


def principal_components(vectors: DataFrame, vec: str, k: int) -> list[list[float]]:
    """Top-k unit eigenvectors of the sample covariance, each signed so that its entry of largest
    magnitude is positive."""
    model = PCA(k=k, inputCol="__v", outputCol="__p").fit(vectors.select(array_to_vector(vec).alias("__v")))
    pc = model.pc.toArray()
    components = []
    for c in range(k):
        col = [float(x) for x in pc[:, c]]
        largest = max(range(len(col)), key=lambda t: abs(col[t]))
        sign = 1.0 if col[largest] >= 0 else -1.0
        components.append([sign * x for x in col])
    return components


def vector_pca_projection(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Every vector projected (without centring) on the top three principal components."""
    vectors = valid_vectors(spark, data_dir)
    components = principal_components(vectors, "vec", k)

    def dot(c: list[float]):
        return F.aggregate(
            F.zip_with(F.col("vec"), F.array(*[F.lit(x) for x in c]), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x
        )

    return vectors.select("vec_id", *[dot(c).alias(f"pc{n + 1}") for n, c in enumerate(components)])
