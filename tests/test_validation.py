"""Scores of models and calibrations on rows worked out by hand or in plain Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from doorscope.operators import calibration, motion, validation

WALLS = ["Very Close (0-500)", "Close (500-1500)", "Moderate (1500-3000)", "Far (>3000)"]
FEATURES = "run_id long, door boolean, bump_cat string, ir_cat string, wall_cat string"


def test_model_file_scores(spark):
    """Made-up files: a bump row that totals 2, a wall file without the row asked for, a door file with one cell."""
    features = spark.createDataFrame([(1, True, "1", "Low", WALLS[0])] * 3 + [(1, False, "0", "High", WALLS[3])], FEATURES)
    cells = [("b", "bumps_given_door", "True", None, c, p, 2.0) for c, p in zip(["0", "1", "2", "More than 2"], [1.0, 0.5, 0.5, 0.0], strict=True)]
    cells += [("w", "wall_given_ir_door", "Low", "True", WALLS[0], 0.0, 0.0), ("d", "door_given_bumps_wall", "1", WALLS[0], "True", 0.8, 0.8)]
    table = spark.createDataFrame(cells, "path string, model string, parent1 string, parent2 string, child string, p double, row_total double")
    found = {r["path"]: (r["rows"], r["missing"], r["brier"]) for r in validation.score_model_files(table, features).collect()}
    bump_row = 0.5**2 + 0.75**2 + 0.25**2
    quarter = 3 / 16 + 9 / 16
    assert found == {
        "b": (4, 1, pytest.approx((3 * bump_row + quarter) / 4)),
        "w": (4, 1, pytest.approx((3 * 1.0 + quarter) / 4)),
        "d": (4, 1, pytest.approx((3 * 0.2**2 + 0.1**2) / 4)),
    }
    empty = validation.score_model_files(table, features.limit(0)).collect()
    assert {(r["rows"], r["missing"], r["brier"]) for r in empty} == {(0, 0, None)}


def test_validation_needs_another_robot(spark):
    features = spark.createDataFrame([(1, True, "1", "Low", WALLS[0]), (2, False, "0", "Low", WALLS[0]), (9, True, "0", "Low", WALLS[0])], FEATURES)
    alone = spark.createDataFrame([(1, 7), (2, 7)], "run_id long, device_id long")
    found = validation.belief_validation(features, alone).collect()
    assert {(r["device_id"], r["rows"], r["onsets"], r["brier"]) for r in found} == {(7, 2, 1, None)} and len(found) == 4
    two = spark.createDataFrame([(1, 7), (2, 8)], "run_id long, device_id long")
    prior = validation.belief_validation(features, two).where("estimator = 'prior'")
    assert {r["device_id"]: r["brier"] for r in prior.collect()} == {7: 1.0, 8: 1.0}


def test_calibration(spark):
    """Made-up robots: on a line, around one, all readings equal, all distances equal, and of no known robot."""
    rows = [(1, 2000.0 - 150 * d, d) for d in (1.0, 5.0, 8.5)] + [(2, 0.0, 1.0), (2, 10.0, 3.0), (2, 20.0, 2.0)]
    rows += [(3, 5.0, 1.0), (3, 5.0, 2.0), (4, 5.0, 1.0), (4, 6.0, 1.0), (5, 1.0, 1.0), (5, 2.0, 2.0)]
    cleaned = spark.createDataFrame(rows, "run_id long, ir double, distance double")
    devices = spark.createDataFrame([(i, 10 * i) for i in range(1, 5)], "run_id long, device_id long")
    found = {r["device_id"]: tuple(r)[1:] for r in calibration.fit_ir_calibration(cleaned, devices).collect()}
    assert found[10] == (3, 2000.0, pytest.approx(-150), 0.0)
    # Slope 0.05 and height 1.5: errors -0.5, 1.0 and -0.5.
    assert found[20] == (3, -30.0, pytest.approx(20), round(math.sqrt(0.5), 2))
    assert found[30] == (2, None, None, None) and found[40] == (2, None, None, None) and len(found) == 4


def test_steps_across_missing_positions(spark):
    """A made-up run with a gap: the step over it counts or doesn't, and so the door is passed or isn't."""
    rows = [(1, 1, 0.0, False), (1, 2, 30.0, True), (1, 3, None, False), (1, 4, 135.0, False), (1, 5, 140.0, False)]
    features = spark.createDataFrame(rows, "run_id long, seq long, x_mm double, door boolean").withColumn("y_mm", F.lit(1.0))
    for across, path, at in ((True, [0, 30, 30, 135, 140], [4]), (False, [0, 30, 30, 30, 35], [])):
        found = motion.passed_door(features, across_gaps=across).orderBy("seq").collect()
        assert [r["path_mm"] for r in found] == path and [r["seq"] for r in found if r["passed"]] == at
