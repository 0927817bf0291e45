"""Numbered batches of Parquet rows, written exactly once without deleting anything.

A batch is written to a fresh attempt folder; only after that write job has committed is a
one-row marker for (batch, attempt) appended to a commit table. Readers see, for every batch, the
first committed attempt and nothing else. A write that dies half-way leaves an attempt without a
marker, which readers ignore; a batch that is replayed after a restart is skipped once it has a
marker. So a folder is never overwritten or removed, and every batch appears exactly once.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabula.session import fresh_dir

COMMITS = "_commits"
DATA = "data"


class CommittedBatches:
    """Batches ``0, 1, 2, ...`` of rows with one schema, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit_path(self) -> str:
        return posixpath.join(self.path, COMMITS)

    def committed(self) -> dict[int, str]:
        """``batch -> attempt folder`` of every committed batch (first attempt wins)."""
        try:
            marks = self.spark.read.parquet(self._commit_path())
        except AnalysisException:
            return {}
        firsts = marks.groupBy("batch").agg(F.min("attempt").alias("attempt")).collect()
        return {
            int(r["batch"]): posixpath.join(self.path, DATA, f"batch={int(r['batch'])}", f"attempt={r['attempt']}")
            for r in firsts
        }

    def write(self, rows: DataFrame, batch: int) -> bool:
        """Store ``rows`` as ``batch``; False (and nothing written) when it is already committed."""
        if batch in self.committed():
            return False
        attempt = "a" + uuid.uuid4().hex  # a letter first, so the folder name never reads as a number
        rows.write.parquet(posixpath.join(self.path, DATA, f"batch={batch}", f"attempt={attempt}"))
        marker = self.spark.createDataFrame([(batch, attempt)], "batch long, attempt string")
        marker.coalesce(1).write.mode("append").parquet(self._commit_path())
        return True

    def read(self, batch: int) -> DataFrame:
        """The rows of one committed batch."""
        return self.spark.read.parquet(self.committed()[batch])

    def read_all(self, schema: str | None = None) -> DataFrame:
        """All committed batches with a ``batch_id`` column; empty (with ``schema``) before any."""
        done = self.committed()
        if not done:
            if schema is None:
                raise ValueError(f"no committed batch under {self.path}")
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        base = posixpath.join(self.path, DATA)
        rows = self.spark.read.option("basePath", base).parquet(*[done[b] for b in sorted(done)])
        return rows.withColumnRenamed("batch", "batch_id").withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to a new folder of the shared checkpoint folder and read back: later steps
    neither recompute them nor lose them with an executor."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
