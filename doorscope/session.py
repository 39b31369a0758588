"""Session settings and shared output folders.

Jobs that write files or checkpoint intermediate results put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so lost executors can be replaced and their
work recomputed from durable storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job expects from its session: UTC timestamps and AQE re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The folder comes from ``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder, and is also registered for ``DataFrame.checkpoint``.
    A session without either is an error: a folder chosen here could be local to
    one machine and would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    current = sc._jsc.sc().getCheckpointDir()
    if not path and current.isDefined():
        path = current.get()
    if not path:
        raise RuntimeError("No shared checkpoint folder: set spark.checkpoint.dir when the session is built")
    if not current.isDefined():
        sc.setCheckpointDir(path)
    return str(path).rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    With ``fresh`` each call gets a new sub-folder, so reruns never overwrite or
    delete earlier outputs; without it the path is stable (for streaming
    checkpoints that must survive restarts).
    """
    base = "/".join([checkpoint_dir(spark), "doorscope", job, *parts])
    if fresh:
        base = f"{base}/{uuid.uuid4().hex}"
    return base


def apply_recommended(spark: SparkSession) -> None:
    """Apply UTC time and AQE settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
