"""Session settings and shared work folders.

Jobs that write tables (stream state, result tables, quarantine) put them in
a fresh folder under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage,
so written tables and stream checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).

    Only a session with a local master and no such setting gets a folder of
    its own, made here; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise NoCheckpointDir(
                "set spark.checkpoint.dir to a shared folder; jobs write their tables under it"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/shopflow/{job}-{uuid.uuid4().hex}"


def use_utc(spark: SparkSession) -> None:
    """Jobs report days and clock labels in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str = "local[*]", app: str = "shopflow", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time (including skewed join partitions); the UI is off.
    On a cluster, set ``shuffle_partitions`` to about the largest shuffle's
    size over 128 MB (thousands at 100 TB): adaptive execution merges the
    partitions that turn out small, toward the same 128 MB, and file scans
    split input into 128 MB partitions, so each task's share fits in memory.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
