"""Session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

LAKE_CONF = "spark.bedcast.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# Functions that share the cluster; model fits each keep a copy of their rows in memory or on disk.
AT_ONCE = 8


def build_session(master: str | None = None, app_name: str = "bedcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces shuffle partitions toward 256 MB and splits
    skewed join partitions at run time; scans read 256 MB splits; dates are
    reported in UTC.  On a cluster leave ``master`` as None and set
    ``shuffle_partitions`` to about (largest shuffle input / 200 MB), e.g.
    20000 or more for a raw layer of tens of terabytes; adaptive execution
    only merges partitions, it never splits a too-coarse initial layout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; a job never invents a machine-local folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder (HDFS, S3, ...)")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    ``spark.bedcast.lake.dir`` when set, otherwise a ``bedcast`` folder under
    the checkpoint folder, so that written tables always land on shared storage.
    """
    value = spark.conf.get(LAKE_CONF, None)
    if value:
        return value.rstrip("/")
    return os.path.join(checkpoint_dir(spark), "bedcast")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named table in the lake."""
    return os.path.join(lake_dir(spark), name)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (state, staging, checkpoints)."""
    return os.path.join(lake_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def side_by_side(spark: SparkSession, tasks: list[Callable], at_once: int = AT_ONCE) -> list:
    """Results of functions that start Spark jobs, in order; up to ``at_once`` run at a time."""
    with ThreadPool(at_once) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(t) for t in tasks], chunksize=1)
