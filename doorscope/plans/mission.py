"""Jobs replaying the wall follower's missions from raw signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.operators import mission, signals
from doorscope.operators.ordered import materialize
from doorscope.session import job_dir
from doorscope.sources.tables import distinct_signals, load


def _mission(spark: SparkSession, data_dir: str) -> DataFrame:
    own = mission.mission_signals(load(spark, data_dir, "signals"), load(spark, data_dir, "runs"))
    return signals.signal_state(distinct_signals(own))


def active_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mission tick marked paused, held after a collision, or active."""
    return mission.active_ticks(_mission(spark, data_dir)).drop("_bucket")


def mission_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side, phase and door count of every mission tick."""
    return mission.mission_phases(_mission(spark, data_dir)).select(
        "run_id", "seq", "ts", "side", "phase", "doors", "overshoot"
    )


def pid_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """PID steering and wheel speeds of every active wall-following tick."""
    m = _mission(spark, data_dir)
    return mission.pid_trace(mission.mission_phases(m), m)


def pid_saturation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and side: ticks, saturated corrections and absolute error."""
    trace = pid_trace(spark, data_dir)
    return trace.groupBy("run_id", "side").agg(
        F.count(F.lit(1)).cast("long").alias("ticks"),
        F.count_if(F.abs("raw_u") > 5).cast("long").alias("saturated"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )


def _status(m: DataFrame, phases: DataFrame) -> DataFrame:
    trace = mission.pid_trace(phases, m).select("run_id", "seq", "correction", "left_speed", "right_speed")
    return phases.join(trace, ["run_id", "seq"], "left").select(
        "run_id", "seq", "ts", "side", "phase", "doors", "correction", "left_speed", "right_speed"
    )


def mission_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick status as the robot prints it: phase, side, doors, steering, speeds."""
    m = _mission(spark, data_dir)
    return _status(m, materialize(mission.mission_phases(m)))


def mission_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mission: doors per side, switch, stop, overshoot, collisions, stop time.

    Writes the per-tick status log as Parquet.
    """
    out = job_dir(spark, "mission_replay")
    m = _mission(spark, data_dir)
    phases = materialize(mission.mission_phases(m))
    status = _status(m, phases)
    status.write.mode("error").parquet(f"{out}/status")
    per_run = phases.groupBy("run_id").agg(
        F.max(F.when(F.col("side") == "right", F.col("doors"))).alias("doors_right"),
        F.max(F.when(F.col("side") == "left", F.col("doors"))).alias("doors_left"),
        F.max((F.col("phase") == mission.SWITCHING).cast("int")).cast("boolean").alias("switched"),
        F.max((F.col("phase") == mission.STOPPED).cast("int")).cast("boolean").alias("stopped"),
        F.max(F.col("overshoot").cast("int")).cast("boolean").alias("overshoot"),
        F.min(F.when(F.col("phase") == mission.STOPPED, F.col("ts"))).alias("stop_ts"),
    )
    collisions = m.filter(F.col("kind") == "bump").groupBy("run_id").agg(F.count(F.lit(1)).alias("collisions"))
    return per_run.join(collisions, "run_id", "left").select(
        "run_id", F.col("doors_right").cast("long"),
        F.when(F.col("switched"), F.col("doors_left")).cast("long").alias("doors_left"),
        "switched", "stopped", "overshoot",
        F.coalesce("collisions", F.lit(0)).cast("long").alias("collisions"), "stop_ts",
    )


