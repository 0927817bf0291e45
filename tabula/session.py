"""Session settings and the shared working folder for model files, checkpoints and sinks.

Jobs write intermediate tables, saved models and streaming checkpoints under the folder that
``spark.checkpoint.dir`` names, which on a cluster must be shared storage every executor can
reach. The library never invents a machine-local folder: when the setting is missing it fails.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Names the folder for sessions without that setting.
CHECKPOINT_VARIABLE = "TABULA_CHECKPOINT_DIR"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "tabula",
) -> SparkSession:
    """A session for running jobs on one machine; ``checkpoint_dir`` is set only when given."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming de-duplication keeps every distinct event as state: keep it in RocksDB on
        # local disk and in checkpoints rather than on the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, ``setCheckpointDir`` or, for a ``local``
    master, the environment variable ``TABULA_CHECKPOINT_DIR``. Without any of them it is an error."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = os.environ.get(CHECKPOINT_VARIABLE)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a shared folder for checkpoints and models"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run of one job."""
    return posixpath.join(checkpoint_root(spark), "tabula", f"{name}-{uuid.uuid4().hex}")
