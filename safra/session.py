"""Session and scratch-space helpers.

Jobs that write tables need a shared folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from
the session and only filled in when it is unset on a local master.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "safra", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")  # once nothing refers to them
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a private folder is created and
    registered; on a cluster an unset folder is an error, since a machine-local
    path would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if sc.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="safra-checkpoints-")
        sc.setCheckpointDir(local_dir)
        return sc.getCheckpointDir() or local_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (for example "
        "on HDFS or object storage) before running jobs that write tables")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a writing job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/safra-runs/{job}-{uuid.uuid4().hex}"


@contextmanager
def rows_to_python(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs run inside this block hand a Python worker at most ``most`` rows at once; the session's own setting returns after it."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)
