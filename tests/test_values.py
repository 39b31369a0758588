"""Single operators on a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from doorscope.functions.control import proportional_correction
from doorscope.operators import cpt, inference, signals
from doorscope.operators.snapshots import TELEMETRY_LOG_HEADER, telemetry_log_lines
from doorscope.schemas import SIGNALS_SCHEMA
from doorscope.sources import sinks
from doorscope.sources.model_files import read_model_files
from doorscope.sources.tables import distinct_signals

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
WALL = "Very Close (0-500)"


@pytest.fixture(scope="module")
def state(spark):
    """A run with bumps on both sides, a button, poses of which one is incomplete, and three readings; one row is repeated."""
    rows = [
        ("bump", None, "right", None, 0.0),
        ("ir", 100.0, None, None, 0.5),
        ("pose", None, None, (1.0, 2.0, 3.0), 1.0),
        ("bump", None, "both", None, 1.5),
        ("button", None, None, None, 2.0),
        ("ir", 121.0, None, None, 2.5),
        ("pose", None, None, (5.0, None, 6.0), 3.0),
        ("bump", None, "left", None, 3.5),
        ("ir", 141.0, None, None, 61.0),
    ]
    table = []
    for seq, (kind, reading, side, pose, at) in enumerate(rows):
        ts = START + dt.timedelta(seconds=at)
        sensors = None if reading is None else [1.0, 2.0, 3.0, reading]
        table.append((1, seq, ts, kind, sensors, None, side, *(pose or (None,) * 3), ts))
    return distinct_signals(spark.createDataFrame([*table, table[0]], SIGNALS_SCHEMA))


def test_counts_and_newest_values(state):
    known = signals.signal_state(state)
    counts = signals.running_counts(known).orderBy("seq").collect()
    assert [r["right_bumps"] for r in counts] == [1, 1, 1, 2, 2, 2, 2, 2, 2]
    assert [(r["all_bumps"], r["presses"]) for r in counts[3:]] == [(2, 0), (2, 1), (2, 1), (2, 1), (3, 1), (3, 1)]
    newest = signals.signals_as_of(known).orderBy("seq").collect()
    assert [(r["reading"], r["x_mm"], r["y_mm"], r["right_bumps"]) for r in newest] == [
        (100.0, None, None, 1), (121.0, 1.0, 2.0, 2), (141.0, 5.0, None, 2),
    ]
    jumps = signals.ir_jumps(known).orderBy("seq").collect()
    assert [r["jump"] for r in jumps] == [False, True, False]
    evidence = signals.bump_evidence(known).orderBy("seq").collect()
    assert [(r["b1"], r["b2"]) for r in evidence] == [(True, False), (True, True), (True, True)]


def test_elapsed_time(spark, state):
    runs = spark.createDataFrame([(1, 1, "collector", 60.0, None, 1)] * 2, "run_id long, device_id long, program string, limit_s double, surface string, speed long")
    found = signals.elapsed_time(state, runs).orderBy("seq").collect()
    assert [r["elapsed_s"] for r in found] == [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 61.0]
    assert [r["within_limit"] for r in found] == [True] * 8 + [False]


def test_proportional_correction(spark):
    rows = spark.createDataFrame([(50.0,), (40.0,), (-100.0,), (500.0,), (None,), (float("nan"),)], "d double")
    found = [r[0] for r in rows.select(proportional_correction("d")).collect()]
    assert found == pytest.approx([0.0, 8.0, 50.0, -50.0, 0.0, 0.0])


def test_telemetry_log_lines(spark):
    shots = spark.createDataFrame(
        [(7, 0, 0.0, 0, 0, None, None, 0.0, 0.0, 0.0), (7, 1, 0.5, 2, 1, 12.0, 12.0, 1.25, -3.0, 90.0)],
        "run_id long, k long, time_s double, bumps long, doors long, distance double, ir double, x_mm double, y_mm double, heading_deg double",
    )
    found = [tuple(r) for r in telemetry_log_lines(shots).orderBy("line_no").collect()]
    assert found == [
        (7, 1, TELEMETRY_LOG_HEADER),
        (7, 2, "0.00,0,0,N/A,N/A,0.00,0.00,0.00"),
        (7, 3, "0.50,2,1,12.00,12.00,1.25,-3.00,90.00"),
    ]


def test_model_through_its_files(spark):
    """Four rows, one of them a door onset: the tables, their files, and the files read back."""
    rows = [(False, "0", "Low", WALL)] * 3 + [(True, "1", "Low", WALL)]
    features = spark.createDataFrame([(1, i, *r) for i, r in enumerate(rows)], "run_id long, seq long, door boolean, bump_cat string, ir_cat string, wall_cat string")
    joint = cpt.joint_counts(features)
    model = cpt.learn_cpts(joint).cache()
    p = {(r["model"], r["parent1"], r["parent2"], r["child"]): r["p"] for r in model.collect()}
    assert len(p) == 49 and p["door_prior", None, None, "True"] == 0.25
    assert p["bumps_given_door", "False", None, "0"] == pytest.approx(4 / 7)
    assert p["wall_given_ir_door", "Low", "True", WALL] == pytest.approx(2 / 5)
    assert (p["door_given_bumps_wall", "1", WALL, "True"], p["door_given_bumps_wall", "2", WALL, "True"]) == (1.0, 0.1)
    lines = sinks.cpt_file_lines(model)
    names = {"cpt_bumps_given_door_detected.csv": "bumps_given_door.csv", "cpt_wall_distance_given_ir_and_door.csv": "wall_given_ir_door.csv", "cpt_door_detection.csv": "door_given_bumps_wall.csv"}
    path = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("file")]
    back = read_model_files(lines.select(path.alias("path"), "line_no", "text")).collect()
    assert {(r["model"], r["parent1"], r["parent2"], r["child"]): r["p"] for r in back} == {
        k: pytest.approx(v, abs=0.005) for k, v in p.items() if k[0] != "door_prior"
    }
    scored = {r["seq"]: r["p_door"] for r in inference.door_probability(features, cpt.cpt_door_given_bumps_wall(joint)).collect()}
    assert scored == {0: 0.0, 1: 0.0, 2: 0.0, 3: 1.0}
