"""Loading the fleet's tables and reducing them to distinct rows.

Each table is one Parquet dataset under a data folder. Raw tables repeat some
rows exactly; the ``distinct_*`` helpers keep one row per key before any
sequential work, because a repeated reading must never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.operators.ordered import BUCKET, cluster, seq_bucket, time_bucket


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id; rows repeated with the same run_id are copies."""
    return runs.dropDuplicates(["run_id"])


def distinct_signals(signals: DataFrame) -> DataFrame:
    """One row per (run_id, seq), clustered by run and time bucket.

    Rows with the same key are identical, so they share ``ts`` and therefore
    the time bucket: clustering on (run_id, bucket) before the de-duplication
    lets every later per-run scan reuse this one shuffle, and a single long run
    is spread over many tasks instead of one.
    """
    with_bucket = signals.withColumn(BUCKET, time_bucket("ts"))
    return cluster(with_bucket, ["run_id"]).dropDuplicates(["run_id", BUCKET, "seq"])


def distinct_telemetry(telemetry: DataFrame) -> DataFrame:
    """One row per (run_id, seq) of the telemetry log, clustered like signals."""
    with_bucket = telemetry.withColumn(BUCKET, seq_bucket("seq"))
    return cluster(with_bucket, ["run_id"]).dropDuplicates(["run_id", BUCKET, "seq"])


def drop_bucket(df: DataFrame) -> DataFrame:
    """Remove the internal bucket column from a result."""
    return df.drop(BUCKET)


def run_programs(runs: DataFrame) -> DataFrame:
    """run_id, device_id, program, limit_s and surface of each distinct run."""
    return distinct_runs(runs).select(
        "run_id", "device_id", "program", "limit_s", "surface", F.col("speed")
    )
