"""Session set-up and the shared working folder.

Jobs that persist intermediate results (stream checkpoints, published
reports, lineage cuts) place them under the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; only a
local session without it gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "logweave", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job expects.

    Timestamps are interpreted and shown in UTC, adaptive execution
    re-plans joins and coalesces small shuffle partitions, and skewed join
    partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``.  A local session without the
    setting gets a fresh private folder, registered as the context's
    checkpoint folder so later calls agree.  A cluster session without it is an
    error: a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return os.path.join(checkpoint_root(spark), job, stamp)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it is missing, in whatever file system it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def job_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """Where a stream job keeps its checkpoint and output.

    Give the ``folder`` of an earlier run to go on where it stopped; without
    one the job starts anew in a folder of its own.
    """
    return folder.rstrip("/") if folder else run_folder(spark, job)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
