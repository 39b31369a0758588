"""Jobs over the raw signal table: channels, evidence, detectors, snapshots, reports.

All of them start from ``distinct_signals`` (one row per (run_id, seq),
clustered by run and time bucket) so the per-run scans share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.functions.control import COLLECTOR_SPEEDS, proportional_correction, wheel_speeds
from doorscope.functions.ir import channel, is_ir_sample
from doorscope.functions.pose import default_pose, without_default
from doorscope.operators import cpt, detect, inference, signals
from doorscope.operators.features import features_of_log_rows
from doorscope.operators.features import telemetry_features as _telemetry_features
from doorscope.operators.motion import passed_door as _passed_door
from doorscope.operators.ordered import materialize as _materialize
from doorscope.operators.snapshots import (
    telemetry_log_lines,
    telemetry_snapshots as _snapshots,
    write_telemetry_logs,
)
from doorscope.session import job_dir
from doorscope.sources import sinks
from doorscope.sources.log_folder import import_logs as _import_logs
from doorscope.sources.tables import distinct_runs, distinct_signals, drop_bucket, load


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_signals(load(spark, data_dir, "signals"))


def _collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct signals of collection runs; other runs' rows are not shuffled."""
    collector = distinct_runs(load(spark, data_dir, "runs")).filter(F.col("program") == "collector")
    return distinct_signals(load(spark, data_dir, "signals").join(collector.select("run_id"), "run_id", "left_semi"))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_state(_distinct(spark, data_dir))


def dedup_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading, written as a table partitioned by UTC date of ``ts``."""
    distinct = drop_bucket(_distinct(spark, data_dir))
    path = sinks.write_by_date(distinct, job_dir(spark, "dedup_signals"))
    return spark.read.parquet(path).drop("ts_date").select(*distinct.columns)


def ir_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left, front and right IR channels of every IR row, flagged when usable."""
    return signals.ir_samples(_distinct(spark, data_dir))


def pose_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometry rows with the all-zero default for partial poses."""
    return signals.pose_samples(_distinct(spark, data_dir))


def calibrated_ir_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right IR distance in cm with each robot's calibration."""
    return signals.calibrated_ir_distance(
        _distinct(spark, data_dir), load(spark, data_dir, "runs"), load(spark, data_dir, "devices")
    )


def ir_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """IR samples whose right reading rose by more than 20 since the previous one."""
    return signals.ir_jumps(_state(spark, data_dir))


def bump_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-bump evidence (b1, b2) at each IR sample."""
    return signals.bump_evidence(_state(spark, data_dir))


def door_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door evidence score and candidate flag of every IR sample."""
    return signals.door_scores(_state(spark, data_dir))


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative right bumps, all bumps and button presses on every signal row."""
    return signals.running_counts(_state(spark, data_dir))


def elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the run's first signal and whether within the planned length."""
    return signals.elapsed_time(_distinct(spark, data_dir), load(spark, data_dir, "runs"))


def signals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IR sample with the newest pose and bump state known at that moment."""
    return signals.signals_as_of(_state(spark, data_dir))


def detect_doors_ir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doors from IR jumps, debounced by a 5 s cooldown from the last accepted door."""
    return drop_bucket(detect.detect_doors_ir(_state(spark, data_dir)))


def detect_doors_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doors from collisions with the 20 s rule."""
    return detect.detect_doors_collision(_distinct(spark, data_dir))


def sample_front_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Front IR samples of collector runs, at least 5 s apart from the run's start."""
    return detect.sample_front_distance(_distinct(spark, data_dir), load(spark, data_dir, "runs"))


def _snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    distinct = _collected(spark, data_dir)
    doors = detect.detect_doors_ir(signals.signal_state(distinct))
    return _snapshots(distinct, load(spark, data_dir, "runs"), doors)


def telemetry_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-second telemetry snapshots of every collector run."""
    return _snapshots_of(spark, data_dir)


def export_telemetry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshots rendered as the robot's CSV log, one file per run."""
    out = job_dir(spark, "export_telemetry_log")
    lines = telemetry_log_lines(_snapshots_of(spark, data_dir)).checkpoint()
    write_telemetry_logs(lines, out)
    return lines


def _snapshot_rows_as_telemetry(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "run_id", (F.col("k") + 1).alias("seq"), "time_s", "bumps", "doors", "distance", "ir",
        "x_mm", "y_mm", "heading_deg",
    )


def snapshots_to_cpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole model learned from raw signals resampled to snapshots."""
    rows = _snapshot_rows_as_telemetry(_snapshots_of(spark, data_dir))
    return cpt.learn_cpts(cpt.joint_counts(features_of_log_rows(rows, "run_id")))


def belief_on_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots scored with the model learned from the telemetry log."""
    joint = cpt.joint_counts(_telemetry_features(load(spark, data_dir, "telemetry")))
    bumps, wall, prior = cpt.cpt_bumps_given_door(joint), cpt.cpt_wall_given_ir_door(joint), cpt.door_prior(joint)
    rows = _snapshot_rows_as_telemetry(_snapshots_of(spark, data_dir))
    feats = features_of_log_rows(rows, "run_id")
    scored = inference.belief_map(feats, bumps, wall, prior)
    return scored.select("run_id", (F.col("seq") - 1).alias("k"), *[c for c in scored.columns if c not in ("run_id", "seq")])


def signals_to_belief_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw signals to the belief map, by way of the robots' own log files.

    Writes one CSV log per collection run, reads the files back, learns the
    tables from them and writes these as the files that the robot loads. Every
    usable log row then gets its beliefs and whether the robot has just passed a
    door; the map is written as CSV with a header line.
    """
    out = job_dir(spark, "signals_to_belief_map")
    write_telemetry_logs(telemetry_log_lines(_snapshots_of(spark, data_dir)), f"{out}/logs")
    logged, _rejected = _import_logs(spark, f"{out}/logs")
    feats = _materialize(features_of_log_rows(logged.withColumn("run_id", F.col("path").cast("long")), "run_id"))
    joint = _materialize(cpt.joint_counts(feats))
    sinks.write_cpt_files(sinks.cpt_file_lines(cpt.learn_cpts(joint)), f"{out}/cpts")
    bumps, wall, prior = cpt.cpt_bumps_given_door(joint), cpt.cpt_wall_given_ir_door(joint), cpt.door_prior(joint)
    passed = _passed_door(without_default(feats), across_gaps=True).select("run_id", "seq", "passed")
    beliefs = inference.belief_map(feats, bumps, wall, prior).join(passed, ["run_id", "seq"])
    beliefs = beliefs.select("run_id", "seq", "p_door", "passed", *inference.BELIEF_COLUMNS)
    sinks.write_csv(beliefs, f"{out}/belief_map")
    return spark.read.schema(beliefs.schema).csv(f"{out}/belief_map", header=True)


def door_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pose at each IR-detected door (latest earlier pose row, zeros if partial)."""
    state = _state(spark, data_dir)
    doors = detect.detect_doors_ir(state)
    poses = state.filter("is_sample").select("run_id", "seq", "last_pose")
    x, y, h = default_pose(F.col("last_pose")["x"], F.col("last_pose")["y"], F.col("last_pose")["h"])
    return doors.join(poses, ["run_id", "seq"]).select(
        "run_id", "door_no", "ts", x.alias("x_mm"), y.alias("y_mm"), h.alias("heading_deg")
    )


def ir_steering_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection robot's proportional steering from every raw right IR reading."""
    collector = distinct_runs(load(spark, data_dir, "runs")).filter(F.col("program") == "collector")
    readings = _distinct(spark, data_dir).filter(F.col("kind") == "ir").join(collector.select("run_id"), "run_id")
    readings = readings.withColumn("reading", F.when(is_ir_sample("kind", "sensors"), channel("sensors", "right")))
    correction = proportional_correction("reading")
    left, right = wheel_speeds(correction, COLLECTOR_SPEEDS)
    return readings.select(
        "run_id", "seq", F.col("reading").alias("distance"), correction.alias("correction"),
        left.alias("left_speed"), right.alias("right_speed"),
    )


def door_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: doors from IR, doors from collisions, and the logged door counter."""
    distinct = _distinct(spark, data_dir)
    state = signals.signal_state(distinct)
    ir = detect.detect_doors_ir(state).groupBy("run_id").agg(F.count(F.lit(1)).alias("ir_doors"))
    col = detect.detect_doors_collision(distinct).groupBy("run_id").agg(
        F.count_if("new_door").alias("collision_doors")
    )
    t = load(spark, data_dir, "telemetry").dropDuplicates(["run_id", "seq"])
    logged = t.groupBy("run_id").agg(
        F.max_by("doors", F.when(F.col("doors").isNotNull(), F.col("seq"))).alias("logged_doors")
    )
    run_ids = distinct.select("run_id").distinct()
    programs = distinct_runs(load(spark, data_dir, "runs")).select("run_id", "program")
    return (
        run_ids.join(programs, "run_id", "left")
        .join(ir, "run_id", "left")
        .join(col, "run_id", "left")
        .join(logged, "run_id", "left")
        .select(
            "run_id", "program",
            F.coalesce("ir_doors", F.lit(0)).cast("long").alias("ir_doors"),
            F.coalesce("collision_doors", F.lit(0)).cast("long").alias("collision_doors"),
            F.col("logged_doors").cast("long").alias("logged_doors"),
        )
    )


def device_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per robot: runs, distinct signal rows, collisions and IR doors."""
    distinct = _distinct(spark, data_dir)
    runs = distinct_runs(load(spark, data_dir, "runs")).select("run_id", "device_id")
    per_run = distinct.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("signal_rows"), F.count_if(F.col("kind") == "bump").alias("collisions")
    )
    doors = detect.detect_doors_ir(signals.signal_state(distinct)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ir_doors")
    )
    per_device = (
        runs.join(per_run, "run_id", "left")
        .join(doors, "run_id", "left")
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(F.coalesce("signal_rows", F.lit(0))).alias("signal_rows"),
            F.sum(F.coalesce("collisions", F.lit(0))).alias("collisions"),
            F.sum(F.coalesce("ir_doors", F.lit(0))).alias("ir_doors"),
        )
    )
    devices = load(spark, data_dir, "devices").select("device_id")
    return devices.join(per_device, "device_id", "left").select(
        "device_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["runs", "signal_rows", "collisions", "ir_doors"]],
    )


def collector_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection robot's job per run: doors, resampled log, front samples, totals.

    Writes the door detections, the telemetry log files and the front samples.
    """
    out = job_dir(spark, "collector_replay")
    distinct = _collected(spark, data_dir)
    runs = load(spark, data_dir, "runs")
    doors = detect.detect_doors_ir(signals.signal_state(distinct))
    doors_out = drop_bucket(doors).checkpoint()
    snaps = _snapshots(distinct, runs, doors).checkpoint()
    fronts = detect.sample_front_distance(distinct, runs).checkpoint()
    doors_out.write.mode("error").parquet(f"{out}/ir_doors")
    write_telemetry_logs(telemetry_log_lines(snaps), f"{out}/telemetry_log")
    fronts.write.mode("error").parquet(f"{out}/front_samples")
    last = snaps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("bumps", "k").alias("final_bumps"),
        F.max_by("doors", "k").alias("final_doors"),
    )
    n_doors = doors_out.groupBy("run_id").agg(F.count(F.lit(1)).alias("ir_doors"))
    n_front = fronts.groupBy("run_id").agg(F.count(F.lit(1)).alias("front_samples"))
    with_signals = distinct.select("run_id").distinct()
    return (
        with_signals.join(last, "run_id", "left")
        .join(n_doors, "run_id", "left")
        .join(n_front, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
            F.col("final_bumps").cast("long").alias("final_bumps"),
            F.col("final_doors").cast("long").alias("final_doors"),
            F.coalesce("ir_doors", F.lit(0)).cast("long").alias("ir_doors"),
            F.coalesce("front_samples", F.lit(0)).cast("long").alias("front_samples"),
        )
    )

