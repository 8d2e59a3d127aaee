"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. A local session without that setting gets
    a fresh folder of its own; a cluster without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidepool jobs")
    folder = tempfile.mkdtemp(prefix="tidepool-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. A damaged table is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams that start from now on keep their state in RocksDB, for state that grows with all input and may outgrow the executors' memory."""
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")  # a batch stores its changes, not all files
    spark.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")  # counting keys takes a look-up for every write
