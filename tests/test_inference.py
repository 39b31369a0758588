"""Belief with motion evidence reduces to the plain belief map when motion says nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from doorscope.operators import cpt, inference
from doorscope.operators.features import telemetry_features
from doorscope.operators.motion import SPEED_LABELS, TURN_LABELS, motion_features
from doorscope.sources.tables import load


def test_uninformative_motion_gives_the_belief_map(spark, data_root):
    feats = motion_features(telemetry_features(load(spark, os.path.join(data_root, "odd"), "telemetry")))
    joint = cpt.joint_counts(feats)
    bumps, wall, prior = cpt.cpt_bumps_given_door(joint), cpt.cpt_wall_given_ir_door(joint), cpt.door_prior(joint)
    # Equal probabilities for both door values: the evidence carries no information.
    flat_speed = inference.motion_cpt(feats, "speed_cat", SPEED_LABELS).withColumn("p", F.lit(0.25))
    flat_turn = inference.motion_cpt(feats, "turn_cat", TURN_LABELS).withColumn("p", F.lit(0.25))
    with_motion = inference.belief_with_motion(feats, bumps, wall, prior, flat_speed, flat_turn)
    plain = inference.belief_map(feats, bumps, wall, prior)
    cols = ["p_door", *inference.BELIEF_COLUMNS]
    a = {(r["run_id"], r["seq"]): [r[c] for c in cols] for r in with_motion.collect()}
    b = {(r["run_id"], r["seq"]): [r[c] for c in cols] for r in plain.collect()}
    assert a.keys() == b.keys() and a
    for key, values in a.items():
        for x, y in zip(values, b[key]):
            assert (x is None and y is None) or abs(x - y) < 1e-12


def test_motion_categories(spark):
    rows = [
        (1, 0, 0.0, 0.0, 0.0, 350.0),
        (1, 1, 1.0, 10.0, 0.0, 2.0),      # 10 mm/s, 12 degrees across north
        (1, 2, 2.0, 110.0, 0.0, 2.0),     # 100 mm/s, no turn
        (1, 3, 2.0, 500.0, 0.0, 90.0),    # no time step
        (1, 4, 3.0, None, 0.0, 90.0),     # no position
        (1, 5, 4.0, 900.0, 0.0, float("nan")),
    ]
    df = spark.createDataFrame(rows, "run_id long, seq long, time_s double, x_mm double, y_mm double, heading_deg double")
    got = {r["seq"]: (r["speed_cat"], r["turn_cat"]) for r in motion_features(df).collect()}
    assert got == {
        0: ("Unknown", "Unknown"),
        1: ("Stopped", "Turning"),
        2: ("Slow", "Straight"),
        3: ("Unknown", "Sharp"),
        4: ("Unknown", "Straight"),
        5: ("Unknown", "Unknown"),
    }
