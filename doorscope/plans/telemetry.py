"""Jobs over the robots' own telemetry log: cleaning, features, CPTs, scoring.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; jobs with file outputs write them under
the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.functions.control import (
    COLLECTOR_SPEEDS,
    proportional_correction,
    wheel_speeds,
)
from doorscope.operators import calibration, cleaning, cpt, inference, validation
from doorscope.operators.features import telemetry_features as _features
from doorscope.operators.motion import SPEED_LABELS, TURN_LABELS, motion_features
from doorscope.operators.motion import passed_door as _passed_door
from doorscope.session import job_dir
from doorscope.sources import sinks
from doorscope.sources.tables import distinct_runs, load


def _telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "telemetry")


def _joint(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    return cpt.joint_counts(_features(_telemetry(spark, data_dir)), by)


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows with usable IR and complete readings, one per (run_id, seq)."""
    return cleaning.clean_telemetry(_telemetry(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed for invalid IR, then for missing readings, over the whole log."""
    return cleaning.cleaning_report(_telemetry(spark, data_dir))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: repeats, invalid IR, missing readings, kept rows, counter falls."""
    return cleaning.run_quality_report(_telemetry(spark, data_dir))


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door onsets, bump increments and categories of every kept row."""
    return _features(_telemetry(spark, data_dir))


def door_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of feature rows that are door onsets, pooled over all runs."""
    return cpt.door_prior(_joint(spark, data_dir))


def cpt_joint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (door, bump, IR, wall) cell, all 96 declared cells present."""
    return _joint(spark, data_dir)


def conditional_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed P(wall category | IR category, door onset)."""
    return cpt.conditional_frequencies(_joint(spark, data_dir))


def cpt_bumps_given_door(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace-smoothed P(bump category | door onset)."""
    return cpt.cpt_bumps_given_door(_joint(spark, data_dir))


def cpt_bumps_frequency_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant bump table smoothed on proportions."""
    return cpt.cpt_bumps_frequency_smoothed(_joint(spark, data_dir))


def cpt_wall_given_ir_door(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laplace-smoothed P(wall category | IR category, door onset)."""
    return cpt.cpt_wall_given_ir_door(_joint(spark, data_dir))


def cpt_door_given_bumps_wall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door-onset rate per bump and wall category, 0.10 for unseen cells."""
    return cpt.cpt_door_given_bumps_wall(_joint(spark, data_dir))


def learn_cpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bump, wall and door tables and the prior as one 49-row table."""
    return cpt.learn_cpts(_joint(spark, data_dir))


def learn_cpts_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the bump table smoothed on proportions; writes its CPT files."""
    model = cpt.learn_cpts(_joint(spark, data_dir), smoothing="proportions")
    sinks.write_cpt_files(sinks.cpt_file_lines(model), job_dir(spark, "learn_cpts_variant"))
    return model


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bump and door counters per logged run (last non-null value, not the max)."""
    t = _telemetry(spark, data_dir).dropDuplicates(["run_id", "seq"])
    return t.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max_by("bumps", F.when(F.col("bumps").isNotNull(), F.col("seq"))).cast("long").alias("final_bumps"),
        F.max_by("doors", F.when(F.col("doors").isNotNull(), F.col("seq"))).cast("long").alias("final_doors"),
    )


def _cpts_by_run_property(spark: SparkSession, data_dir: str, runs: DataFrame, name: str, how: str) -> DataFrame:
    """One model per value of a column of ``runs`` (run_id, ``name``), for every value with a telemetry row.

    Values whose rows are all unusable keep their group, with nothing counted.
    """
    feats = _features(_telemetry(spark, data_dir)).join(runs, "run_id", how)
    logged = load(spark, data_dir, "telemetry").select("run_id").distinct()
    groups = logged.join(runs, "run_id", how).select(name).distinct()
    return cpt.learn_cpts(cpt.joint_counts(feats, [name], groups), [name])


def cpts_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per floor surface (trimmed, lower case; null or blank is its own group)."""
    runs = distinct_runs(load(spark, data_dir, "runs"))
    surface = F.lower(F.regexp_replace("surface", r"^\s+|\s+$", ""))
    run_surface = runs.select("run_id", F.when(surface != "", surface).alias("surface"))
    return _cpts_by_run_property(spark, data_dir, run_surface, "surface", "left")


def cpts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per robot, from the rows of its runs."""
    runs = distinct_runs(load(spark, data_dir, "runs")).select("run_id", "device_id")
    return _cpts_by_run_property(spark, data_dir, runs, "device_id", "inner")


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_runs(load(spark, data_dir, "runs")).select("run_id", "device_id")


def fit_ir_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each robot's IR calibration constants, fitted to its logged readings and distances."""
    return calibration.fit_ir_calibration(clean_telemetry(spark, data_dir), _devices(spark, data_dir))


def belief_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model learned from all other robots answers for each robot."""
    return validation.belief_validation(_features(_telemetry(spark, data_dir)), _devices(spark, data_dir))


def door_cpt_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The door table of each run on its own; most cells are unseen."""
    return cpt.cpt_door_given_bumps_wall(_joint(spark, data_dir, ("run_id",)), ["run_id"])


def proportional_steering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection robot's steering correction and wheel speeds per logged reading."""
    t = _telemetry(spark, data_dir).dropDuplicates(["run_id", "seq"])
    correction = proportional_correction("distance")
    left, right = wheel_speeds(correction, COLLECTOR_SPEEDS)
    return t.select(
        "run_id", "seq", "distance", correction.alias("correction"),
        left.alias("left_speed"), right.alias("right_speed"),
    )


def _model_tables(joint: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        cpt.cpt_bumps_given_door(joint),
        cpt.cpt_wall_given_ir_door(joint),
        cpt.door_prior(joint),
        cpt.cpt_door_given_bumps_wall(joint),
    )


def door_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's door probability from the learned door table."""
    feats = _features(_telemetry(spark, data_dir))
    joint = cpt.joint_counts(feats)
    return inference.door_probability(feats, cpt.cpt_door_given_bumps_wall(joint))


def wall_distance_belief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution over wall bins for each feature row, given bumps and IR."""
    feats = _features(_telemetry(spark, data_dir))
    bumps, wall, prior, _ = _model_tables(cpt.joint_counts(feats))
    return inference.wall_distance_belief(feats, bumps, wall, prior)


def belief_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door posterior and wall belief per feature row; exported as CSV."""
    feats = _features(_telemetry(spark, data_dir))
    bumps, wall, prior, _ = _model_tables(cpt.joint_counts(feats))
    beliefs = inference.belief_map(feats, bumps, wall, prior)
    out = job_dir(spark, "belief_map")
    sinks.write_csv(beliefs, out)
    return spark.read.schema(beliefs.schema).csv(out, header=True)


def belief_with_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Door posterior and wall belief with the robot's speed and turn as further evidence.

    Speed and heading change come from each run's odometry between consecutive
    kept rows; their tables are learned from the same log as the others.
    """
    feats = motion_features(_features(_telemetry(spark, data_dir)))
    bumps, wall, prior, _ = _model_tables(cpt.joint_counts(feats))
    speed = inference.motion_cpt(feats, "speed_cat", SPEED_LABELS)
    turn = inference.motion_cpt(feats, "turn_cat", TURN_LABELS)
    return inference.belief_with_motion(feats, bumps, wall, prior, speed, turn)


def passed_door(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row at least 10 cm of travelled path beyond a door onset."""
    return _passed_door(_features(_telemetry(spark, data_dir)))


def export_cpt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three CPT files the robot loads, as lines; each written as one CSV file."""
    out = job_dir(spark, "export_cpt_files")
    lines = sinks.cpt_file_lines(learn_cpts(spark, data_dir)).checkpoint()
    sinks.write_cpt_files(lines, out)
    return lines
