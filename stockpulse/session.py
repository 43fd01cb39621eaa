"""Session settings and the shared folder for checkpoints and job tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Streaming state kept in RocksDB on local disk (checkpointed to the shared
# folder) instead of the JVM heap, so large aggregation state does not
# pressure executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, no UI). The number
    of shuffle partitions is the cluster's own unless one is given."""
    builder = (
        SparkSession.builder.master(master)
        .appName("stockpulse")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job-owned tables.

    Taken from ``spark.checkpoint.dir`` (or a directory already set on the
    context). Only a local-mode session without either gets a private
    temporary folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="stockpulse-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "stockpulse", job, uuid.uuid4().hex)
