"""Mission phases and passed doors on made-up runs, against plain loops over each run."""

from __future__ import annotations

import datetime as dt
import random

from doorscope.operators import mission, motion, signals
from doorscope.schemas import SIGNALS_SCHEMA
from doorscope.sources.tables import distinct_signals

START = dt.datetime(2026, 3, 1, 9, 0, 0)


def _runs():
    """(run, seq, seconds, kind): runs with quiet stretches, one that bumps all the time, one without bumps."""
    rnd = random.Random(4)
    rows = []
    for run in range(1, 9):
        at, quiet_from = 0.0, 0.0
        for seq in range(500):
            at += rnd.choice([0.5, 1.0, 4.0])
            if run == 7:
                kind = "bump" if seq % 4 == 0 else "ir"
            elif run == 8:
                kind = "ir"
            else:
                # Now and then a bump, with pauses long enough for the quiet timer.
                kind = "bump" if at > quiet_from else "ir"
                if kind == "bump":
                    quiet_from = at + rnd.choice([0.0, 3.0, 7.0, 9.0, 21.0, 25.0, 30.0])
            if rnd.random() < 0.01:
                kind = "button"
            rows.append((run, seq, at, kind))
    return rows


def _plain_phases(rows):
    side, doors, last_door, timer, stopped, paused, last_bump = "right", 0, None, None, False, False, None
    for run, seq, at, kind in rows:
        if kind == "button":
            paused = not paused
        elif kind == "bump":
            last_bump = at
            if not stopped:
                if last_door is None or at - last_door > 20:
                    doors, last_door = doors + 1, at
                if doors == 3:
                    timer = at
        else:
            active = not paused and (last_bump is None or at - last_bump >= 1)
            phase = "Stopped" if stopped else "Wall Following"
            if not stopped and active and doors == 3 and at - timer >= 8:
                phase = "Switching Sides" if side == "right" else "Stopped"
            yield (run, seq), (side, phase, doors, doors > 3)
            if phase == "Switching Sides":
                side, doors, last_door, timer = "left", 0, None, None
            stopped = phase == "Stopped"


def test_phases_equal_a_loop_over_each_run(spark):
    rows = _runs()
    table = [
        (run, seq, START + dt.timedelta(seconds=at), kind, [1.0, 2.0, 3.0], None, "right", None, None, None, START)
        for run, seq, at, kind in rows
    ]
    state = signals.signal_state(distinct_signals(spark.createDataFrame(table, SIGNALS_SCHEMA)))
    found = {
        (r["run_id"], r["seq"]): (r["side"], r["phase"], r["doors"], r["overshoot"])
        for r in mission.mission_phases(state).collect()
    }
    expected = {}
    for run in range(1, 9):
        expected |= _plain_phases([r for r in rows if r[0] == run])
    assert found == expected
    assert {phase for _, phase, _, _ in expected.values()} == {"Wall Following", "Switching Sides", "Stopped"}
    assert any(over for *_, over in expected.values())


def test_passed_doors_of_a_robot_that_often_stands(spark):
    rnd = random.Random(2)
    rows, x = [], 0.0
    for seq in range(800):
        x += rnd.choice([0.0, 0.0, 0.0, 10.0, 50.0, 130.0])
        known = rnd.random() > 0.05 or seq == 0
        rows.append((1, seq, rnd.random() < 0.1, x if known else None, 0.0))
    features = spark.createDataFrame(rows, "run_id long, seq long, door boolean, x_mm double, y_mm double")
    expected, onsets, before = {}, [], 0
    path, last = 0.0, None
    for _, seq, door, at, _ in rows:
        if at is not None:
            path, last = path + (at - last if last is not None else 0.0), at
        if door:
            onsets.append(path)
        count = sum(o <= path - 100 for o in onsets)
        expected[seq], before = (path, count > before), count
    found = motion.passed_door(features, across_gaps=True).collect()
    assert {r["seq"]: (r["path_mm"], r["passed"]) for r in found} == expected
    assert len(found) == len(rows) and any(passed for _, passed in expected.values())
