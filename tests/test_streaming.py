"""Stream jobs that stop and go on: late rows, rows after their run's end, and later runs give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doorscope.functions.pose import without_default
from doorscope.operators.features import features_of_log_rows, telemetry_features
from doorscope.operators.motion import passed_door
from doorscope.operators.signals import calibrated_ir_distance
from doorscope.plans import mission, signals
from doorscope.schemas import SIGNALS_SCHEMA, TELEMETRY_SCHEMA
from doorscope.sources.tables import distinct_signals
from doorscope.streaming import jobs, stateful

START = dt.datetime(2026, 3, 1, 10, tzinfo=dt.UTC)
DEVICES = "device_id long, ir_a double, ir_b double"
RUNS = "run_id long, device_id long, program string, started_at timestamp, limit_s double, surface string, speed long"


def made_up_run(run_id: int, minutes_later: int, rows: int = 700) -> list[tuple]:
    """Readings that now and then jump, bumps, a pause button and poses, some of them incomplete."""
    rng = np.random.default_rng(run_id)
    out, x, reading = [], 0.0, 300.0
    for i in range(rows):
        ts = START + dt.timedelta(minutes=minutes_later, milliseconds=150 * i)
        kind = rng.choice(["ir", "pose", "bump", "button"], p=[0.7, 0.25, 0.045, 0.005])
        x += float(rng.integers(40))
        reading = float(max(0, reading + rng.integers(-15, 30 if i % 50 else 900)) % 3800)
        sensors = [reading, 5.0, 7.0, reading + 1] if kind == "ir" and i % 37 else None
        pose = (x, float(i % 7), None if i % 41 == 0 else 1.0) if kind == "pose" else (None, None, None)
        side = str(rng.choice(["left", "right", "both"])) if kind == "bump" else None
        out.append((run_id, 2 * i, ts, str(kind), sensors, sensors, side, *pose, ts))
    return out


def end_row(run_id: int, ts: dt.datetime) -> tuple:
    return (run_id, 2**62, ts, "end", None, None, None, None, None, None, ts)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The batch tables, and what arrives before and after the stop."""
    folder = str(tmp_path_factory.mktemp("tables"))
    own = {run: made_up_run(run, 3 * run) for run in (1, 2, 3, 4)} | {5: made_up_run(5, 24 * 60), 6: made_up_run(6, 24 * 60)}
    everything = [row for rows in own.values() for row in rows]
    programs = ["collector", "wall_follower"]
    runs = [(run, 1, programs[run % 2], rows[0][2], None, None, 100) for run, rows in own.items()]
    rng = np.random.default_rng(0)
    log = [(1, i, i / 2, i // 9, i // 20, float(v), float(v), 1.0 * i, 0.0, 1.0) for i, v in enumerate(rng.integers(4000, size=300))]
    for name, data, schema in (
        ("signals", everything + everything[::50], SIGNALS_SCHEMA),
        ("runs", runs, RUNS),
        ("telemetry", log, TELEMETRY_SCHEMA),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    # A stretch of runs 1 and 2 comes after their end rows, runs 5 and 6 only after the stop.
    late = [row for run in (1, 2) for row in own[run][300:420]]
    first = [row for run in (1, 2, 3) for row in own[run] if row not in late] + own[4][:350]
    first += [end_row(run, own[run][-1][2]) for run in (1, 2, 3)]
    second = late + own[4][340:] + own[5] + own[6] + first[::70]
    second += [end_row(run, own[run][-1][2]) for run in (4, 5, 6)] + [end_row(-1, own[6][-1][2] + dt.timedelta(hours=25))]
    return folder, first, second


def batch_beliefs(spark, folder):
    """The batch belief map of the snapshots with the passed flag over the same rows."""
    shots = signals.telemetry_snapshots(spark, folder).withColumn("seq", F.col("k") + 1)
    passed = passed_door(without_default(features_of_log_rows(shots, "run_id")), across_gaps=True)
    found = signals.belief_on_snapshots(spark, folder).join(passed.select("run_id", (F.col("seq") - 1).alias("k"), "passed"), ["run_id", "k"])
    return found


CASES = {
    "doors_ir": (signals.detect_doors_ir, ()),
    "collision_doors": (signals.detect_doors_collision, ()),
    "mission_phases": (mission.mission_phases, ("runs",)),
    "pid_trace": (mission.pid_trace, ("runs",)),
    "snapshots": (signals.telemetry_snapshots, ("runs",)),
    "ingest_signals": (signals.dedup_signals, ()),
    "belief_map": (batch_beliefs, ("runs", "telemetry")),
    "telemetry_log": (signals.export_telemetry_log, ("runs",)),
}


def rounded(df, columns):
    return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in df.select(*columns).collect())


def test_rows_travel_as_one_array_for_each_run_and_slice():
    """Made-up rows of three runs over two slices, in mixed order and from several batches."""
    rng = np.random.default_rng(1)
    runs, times = rng.integers(3, size=3000), rng.integers(2 * stateful.SLICE_MS * 1000, size=3000)
    table = pa.table({"run_id": runs, "seq": np.arange(3000), "t_us": times, "ended": np.zeros(3000, bool)})
    out = pa.Table.from_batches(stateful.packed(iter(table.to_batches(max_chunksize=100)))).to_pylist()
    assert sorted((r["run_id"], r["slice"]) for r in out) == [(run, number) for run in range(3) for number in range(2)]
    for row in out:
        own = (runs == row["run_id"]) & (times // (stateful.SLICE_MS * 1000) == row["slice"])
        rows = pickle.loads(row["rows"])
        assert sorted(rows["seq"].tolist()) == np.flatnonzero(own).tolist()
        assert row["t_us"] == rows["t_us"].max() == times[own].max()


class Store:
    """A run's state in memory, as a state function sees it, with the number of calls."""

    def __init__(self):
        self.data, self.timers, self.calls = {}, set(), 0

    def getValueState(self, *names):
        return self

    getMapState = getValueState

    def _call(self, function, *args):
        self.calls += 1
        return function(*args)

    def get(self):
        return self._call(self.data.get, "")

    def update(self, value):
        self._call(self.data.__setitem__, "", value)

    def clear(self):
        self._call(self.data.pop, "")

    def getValue(self, key):
        return self._call(self.data.get, key)

    def updateValue(self, key, value):
        self._call(self.data.__setitem__, key, value)

    def removeKey(self, key):
        self._call(self.data.pop, key)

    def registerTimer(self, ms):
        self._call(self.timers.add, ms)

    def deleteTimer(self, ms):
        self._call(self.timers.remove, ms)


class Watermark:
    def __init__(self, ms):
        self.getCurrentWatermarkInMs = lambda: ms


def snapshots_of_long_run(rows: list[tuple], parts: list[list[int]]) -> tuple[pd.DataFrame, int]:
    """The snapshots of (time in us, right bump, reading), arriving in parts, and the calls to the store."""
    store, newest, found = Store(), 0, []
    columns = ["k", "last_k", "bumps", "ir"]
    processor = stateful.RunProcessor(stateful.Snapshots, columns)
    processor.init(store)
    for part in [*parts, []]:
        mark = Watermark(max(0, newest // 1000 - 86_400_000) if part else newest // 1000 + stateful.SLICE_MS)
        if part:
            t, bump, reading = map(np.array, zip(*[rows[i] for i in part], strict=True))
            zero = np.zeros(len(part))
            table = {"run_id": zero.astype(int), "seq": np.array(part), "t_us": t, "ended": zero > 0, "right_bump": bump, "reading": reading,
                     "posed": zero > 0, "limit_s": zero + np.nan, "x_mm": zero, "y_mm": zero, "heading_deg": zero}
            packed = pa.Table.from_batches(stateful.packed(iter(pa.table(table).to_batches())))
            list(processor.handleInputRows((0,), iter([packed.to_pandas()]), mark))
            newest = max(newest, int(t.max()))
        due = {ms for ms in store.timers if ms <= mark.getCurrentWatermarkInMs()}
        for ms in due:
            found += processor.handleExpiredTimer((0,), mark, ms)
        store.timers -= due
    assert not store.timers and len(store.data) == 1
    return pd.concat(found), store.calls


def test_a_long_silent_run_asks_little_of_the_state_store():
    """A made-up run of 60 days with about a signal in 20 minutes; some signals come hours late, in the next part."""
    rng = np.random.default_rng(3)
    times = np.cumsum(rng.integers(1, 2_400_000_000, size=4000))
    times[::7] = times[0] + (times[::7] - times[0]) // 500_000 * 500_000
    rows = [(int(t), bool(rng.integers(2)), float(rng.integers(100))) for t in np.sort(times)]
    late = set(range(1960, 1990, 3))
    parts = [[i for i in range(2000) if i not in late], [*sorted(late), *range(2000, 4000)]]
    found, calls = snapshots_of_long_run(rows, parts)
    ends = [t for t, _, _ in rows]
    grid = np.arange((ends[-1] - ends[0]) // 500_000 + 1)
    known = np.searchsorted(ends, ends[0] + grid * 500_000, side="right")
    bumps = np.cumsum([0, *[b for _, b, _ in rows]])[known]
    assert found["k"].tolist() == [0, *(found["last_k"] + 1).tolist()[:-1]] and found["last_k"].max() == grid[-1]
    alike = found["last_k"] - found["k"] + 1
    assert np.array_equal(np.repeat(found["bumps"], alike), bumps)
    assert np.array_equal(np.repeat(found["ir"], alike), np.array([ir for _, _, ir in rows])[known - 1])
    assert calls < 1500


@pytest.mark.parametrize("name", sorted(CASES))
def test_stopped_stream_equals_batch(spark, tables, tmp_path, name):
    folder, *parts = tables
    batch, used = CASES[name]
    static = [spark.read.parquet(f"{folder}/{table}.parquet") for table in used]
    if name == "belief_map":
        static[1] = telemetry_features(static[1])
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, SIGNALS_SCHEMA).repartition(3).write.mode("append").parquet(f"{tmp_path}/in")
        if number and name == "telemetry_log":
            # As if the job had stopped after writing its last batch, before noting that it was done.
            commits = f"{tmp_path}/state/commits"
            last = max(int(c) for c in os.listdir(commits) if c.isdigit())
            for file in (str(last), f".{last}.crc"):
                if os.path.exists(f"{commits}/{file}"):
                    os.remove(f"{commits}/{file}")
        found = getattr(jobs, name)(spark, f"{tmp_path}/in", *static, f"{tmp_path}/out", f"{tmp_path}/state", 2)
    wanted = batch(spark, folder)
    expected = rounded(wanted, wanted.columns)
    assert rounded(found, wanted.columns) == expected and len(expected) > 3


def test_calibrated_readings_across_micro_batches(spark, tables, tmp_path):
    """Repeats come in later micro-batches too, and the state saves only what each of them changes."""
    folder, first, second = tables
    runs, devices = spark.read.parquet(f"{folder}/runs.parquet"), spark.createDataFrame([(1, 3000.0, -40.0)], DEVICES)
    spark.createDataFrame(first + second, SIGNALS_SCHEMA).repartition(4).write.parquet(f"{tmp_path}/in")
    found = jobs.ir_features(spark, f"{tmp_path}/in", runs, devices, f"{tmp_path}/out", f"{tmp_path}/state", 2)
    wanted = calibrated_ir_distance(distinct_signals(spark.read.parquet(f"{folder}/signals.parquet")), runs, devices)
    expected = rounded(wanted, wanted.columns)
    assert rounded(found, wanted.columns) == expected and len(expected) > 1000
    assert len(list(tmp_path.glob("state/state/0/0/**/*.changelog"))) > 1
