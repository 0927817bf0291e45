"""Building blocks shared by the streaming jobs.

- ``stream_table`` reads a table folder as a file stream with a fixed schema.
- ``run_available`` runs a query over everything available now and stops; re-running it with the
  same checkpoint resumes after the last committed batch, so a stop never loses or repeats rows.
- ``ChangelogSink`` stores the rows an update-mode aggregation emits, each batch exactly once
  (a replayed batch is skipped), and reads back the latest row per key.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabula.sinks import CommittedBatches
from tabula.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` in ``data_dir``: the file or folder ``<name>.parquet``
    and any later parts named ``<name>-<suffix>.parquet``. A micro-batch takes ``files_per_batch``
    files, by default four for every task slot of the cluster."""
    files = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files).parquet(table_path(data_dir, name))


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process all input available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class ChangelogSink:
    """Rows emitted per micro-batch, each batch stored exactly once (see ``CommittedBatches``);
    the row of the latest batch per key is the current value."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every
        self.batches = CommittedBatches(spark, self.path)
        self.snapshots = CommittedBatches(spark, posixpath.join(self.path, "snapshots"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.batches.write(batch, batch_id)

    def all_rows(self, schema: str | None = None) -> DataFrame:
        """Every stored row with its ``batch_id``."""
        return self.batches.read_all(schema)

    def newest_batch(self, schema: str) -> DataFrame:
        """The rows of the latest batch alone; empty (with ``schema``) before any."""
        done = self.batches.committed()
        return self.spark.read.schema(schema).parquet(done[max(done)]) if done else self.spark.createDataFrame([], schema)

    def latest(self, keys: list[str], values: list[str], schema: str | None = None) -> DataFrame:
        """The latest row per key. Where ``compact_every`` batches have come since the last snapshot, the
        result is stored as a new one, so later reads start from there."""
        taken = self.snapshots.committed()
        upto = max(taken, default=-1)
        later = [b for b in self.batches.committed() if b > upto]
        rows = self.batches.read_all(schema).where(F.col("batch_id") > upto) if later or not taken else None
        if taken:
            snapshot = self.spark.read.parquet(taken[upto]).withColumn("batch_id", F.lit(upto).cast("long"))
            rows = snapshot if rows is None else rows.select(snapshot.columns).unionByName(snapshot)
        newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
        current = rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
        if len(later) < self.compact_every:
            return current
        self.snapshots.write(current, max(later))
        return self.snapshots.read(max(later))
