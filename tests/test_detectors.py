"""Door detectors on small built signal runs, against plain Python folds."""

from __future__ import annotations

import datetime as dt
import random

from doorscope.operators import detect
from doorscope.plans import signals
from doorscope.schemas import SIGNALS_SCHEMA
from doorscope.sources.tables import distinct_signals

T0 = dt.datetime(2026, 3, 1, 9, 0, 0)


def _signal(run, seq, seconds, kind, side=None, sensors=None):
    ts = T0 + dt.timedelta(seconds=seconds)
    return (run, seq, ts, kind, sensors, None, side, None, None, None, ts)


def _collision_runs(seed=1):
    rnd = random.Random(seed)
    rows = []
    # Run 1 is long and crosses many time buckets; run 2 has a collision exactly 20 s
    # after the door start (not a new door), one just after, and one 24.5 s after that.
    t = 0.0
    for seq in range(600):
        t += rnd.choice([0.5, 3.0, 7.0, 15.0, 21.0, 40.0])
        kind = "bump" if rnd.random() < 0.6 else "ir"
        rows.append(_signal(1, seq, t, kind, side=rnd.choice(["left", "right", None]), sensors=[1.0, 2.0, 3.0]))
    for seq, sec in enumerate([0.0, 20.0, 20.5, 45.0]):
        rows.append(_signal(2, seq, sec, "bump", side="right"))
    # Repeated rows are copies and must not count twice.
    rows.append(rows[3])
    rows.append(rows[-2])
    return rows


def _brute_collisions(rows):
    out = {}
    for run in {r[0] for r in rows}:
        bumps = sorted({(r[1], r[2]) for r in rows if r[0] == run and r[3] == "bump"})
        start, door = None, 0
        for seq, ts in bumps:
            new = start is None or (ts - start).total_seconds() > 20
            if new:
                start, door = ts, door + 1
            out[(run, seq)] = (door, new)
    return out


def test_collision_doors_follow_the_20s_rule(spark):
    rows = _collision_runs()
    df = spark.createDataFrame(rows, SIGNALS_SCHEMA)
    got = detect.detect_doors_collision(distinct_signals(df)).collect()
    expected = _brute_collisions(rows)
    assert len(got) == len(expected)
    for r in got:
        assert (r["door_no"], r["new_door"]) == expected[(r["run_id"], r["seq"])]
    run2 = sorted((r["seq"], r["door_no"]) for r in got if r["run_id"] == 2)
    assert run2 == [(0, 1), (1, 1), (2, 2), (3, 3)]


def test_collector_jobs_take_only_the_rows_of_collection_runs(spark, tmp_path):
    rows = [_signal(run, seq, seq, "ir") for run in (1, 2, 3) for seq in (0, 1, 1)]
    spark.createDataFrame(rows, SIGNALS_SCHEMA).write.parquet(f"{tmp_path}/signals.parquet")
    runs = [(1, "collector"), (1, "collector"), (2, "wall_follower"), (4, "collector")]
    spark.createDataFrame(runs, "run_id long, program string").write.parquet(f"{tmp_path}/runs.parquet")
    found = signals._collected(spark, str(tmp_path)).select("run_id", "seq").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (1, 1)]
