"""Per-run state machines for Structured Streaming (``transformWithStateInPandas``).

Stream rows reach a state function unordered and possibly late or repeated.
Each run's rows wait in its state, by slices of event time. Once the watermark
has passed a slice, no row of it can come any more, so its rows are applied in
``seq`` order to the run's machine. Only the slices that get rows are written
again, however long the others wait. A row of kind ``end`` waits like any other
and removes the run's state in its turn, so rows that arrive after it still
count. With a 24 h lateness allowance and rows at most hours late, nothing is
dropped, and the output equals the batch operators on the same rows.

Every call to the state store takes a time, so their number follows the
micro-batches and not the event time that these span (``RunProcessor``).

Rows travel and wait as packed arrays, one for each run and slice (``packed``),
and the machines below take whole arrays. They are the sequential definitions of
the batch operators (cooldown detectors, mission phases, PID, snapshots,
beliefs); only what depends on earlier decisions is followed row by row.
"""

from __future__ import annotations

import io
import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from doorscope.functions import control

END_KIND = "end"
LATENESS_HOURS = 24
#: Event time that is applied at once.
SLICE_MS = 600_000
LATENESS_SLICES = LATENESS_HOURS * 3_600_000 // SLICE_MS
#: Slices (six hours) whose rows wait together if the next watermark passes them all.
OLD_SLICES = 36
#: Rows that are packed together, and rows that a machine takes at once (or six hours of them, if these have more).
PACKED_ROWS, APPLIED_ROWS = 200_000, 100_000
#: Bytes of waiting rows that a run keeps beside its machine, about as much as a slice.
HELD_BYTES = 256 * 1024
#: Snapshots (ten minutes) that are one row at most while nothing changes.
ALIKE = 1_200
PACKED_SCHEMA = "run_id bigint, slice bigint, t_us bigint, rows binary"
BUTTON, BUMP, TICK = 1, 2, 3


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run and slice among neighbouring rows: the newest time, and the rows as a pickled array.

    The columns are run_id, seq, t_us, ended and whatever the run's machine needs.
    """
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= PACKED_ROWS:
            yield _pack(waiting)
            waiting, count = [], 0
    if count:
        yield _pack(waiting)


def _pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    columns = {name: table[name].to_numpy() for name in table.column_names}
    runs, slices = columns.pop("run_id"), columns["t_us"] // (SLICE_MS * 1000)
    order = np.lexsort((slices, runs))
    runs, slices = runs[order], slices[order]
    rows = np.empty(len(order), [(name, values.dtype) for name, values in columns.items()])
    for name, values in columns.items():
        rows[name] = values[order]
    starts = np.flatnonzero(np.concatenate(([len(order) > 0], (runs[1:] != runs[:-1]) | (slices[1:] != slices[:-1]))))
    ends = np.append(starts[1:], len(order))
    data = [pickle.dumps(rows[i:j]) for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]
    newest = np.maximum.reduceat(rows["t_us"], starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(runs[starts]), pa.array(slices[starts]), pa.array(newest), pa.array(data, pa.binary())],
        ["run_id", "slice", "t_us", "rows"],
    )


def _unpacked(data: bytes) -> np.ndarray:
    """The rows of pickled arrays that follow each other."""
    file, parts = io.BytesIO(data), []
    while file.tell() < len(data):
        parts.append(pickle.load(file))
    return np.concatenate(parts)


def _before(first: object, values: np.ndarray) -> np.ndarray:
    """Each value's predecessor, where ``first`` precedes them all."""
    return np.concatenate(([first], values[:-1])) if len(values) else values


def _known(values: np.ndarray, known: np.ndarray, first: float) -> np.ndarray:
    """The newest known value before each row and after the last one; ``first`` where there is none."""
    at = np.maximum.accumulate(np.concatenate(([0], np.where(known, np.arange(1, len(values) + 1), 0))))
    return np.concatenate(([first], values))[at]


class Machine:
    """A per-run sequential machine: applies rows in their order and gives output columns by name.

    ``pause`` says that all rows known so far have been applied with these.
    """

    def apply(self, rows: np.ndarray, pause: bool) -> dict:
        raise NotImplementedError


class IrDoors(Machine):
    """IR door detection: jump over 20, right-bump evidence, 5 s cooldown."""

    def __init__(self, run_id):
        self.run_id = run_id
        self.prev = math.nan
        self.rb = []
        self.last_door = None
        self.doors = 0

    def found(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows with a new door, and their scores."""
        bumps = np.array(self.rb + rows["t_us"][rows["right_bump"]].tolist(), np.int64)
        read = np.flatnonzero(~np.isnan(rows["reading"]))
        reading = rows["reading"][read]
        jumps = np.flatnonzero(reading - _before(self.prev, reading) > 20.0)
        known = (len(self.rb) + np.cumsum(rows["right_bump"]))[read[jumps]]
        quick = np.concatenate(([False, False], np.diff(bumps) < 2_000_000))[known]
        scores = np.select([(known >= 1) & quick, (known >= 1) | quick], [control.SCORE_BOTH, control.SCORE_ONE], control.SCORE_JUMP)
        likely = scores >= control.MIN_DOOR_SCORE
        places, scores, accepted = read[jumps][likely], scores[likely], []
        for i, t in enumerate(rows["t_us"][places].tolist()):
            if self.last_door is None or t - self.last_door > 5_000_000:
                self.last_door = t
                accepted.append(i)
        self.rb = bumps[-2:].tolist()
        if len(reading):
            self.prev = float(reading[-1])
        self.doors += len(accepted)
        accepted = np.array(accepted, np.int64)
        return places[accepted], scores[accepted]

    def apply(self, rows, pause):
        before = self.doors
        at, scores = self.found(rows)
        return {"door_no": np.arange(before + 1, self.doors + 1), "seq": rows["seq"][at], "_t": rows["t_us"][at],
                "reading": rows["reading"][at], "score": scores}


class CollisionDoors(Machine):
    """Collision doors: a collision more than 20 s after the current door's first starts a new one."""

    def __init__(self, run_id):
        self.run_id = run_id
        self.last = None
        self.door_no = 0

    def apply(self, rows, pause):
        new = []
        for t in rows["t_us"].tolist():
            new.append(self.last is None or t - self.last > 20_000_000)
            if new[-1]:
                self.last = t
        new = np.array(new, bool)
        numbers = self.door_no + np.cumsum(new)
        self.door_no += int(new.sum())
        return {"seq": rows["seq"], "_t": rows["t_us"], "bump_side": rows["bump_side"], "door_no": numbers, "new_door": new}


class Mission(Machine):
    """Mission phases and, with ``pid``, the PID trace of active wall-following ticks."""

    def __init__(self, run_id, pid: bool = False):
        self.run_id = run_id
        self.pid = pid
        self.presses = 0
        self.last_bump = None
        self.side = "right"
        self.doors = 0
        self.last_door = None
        self.timer = None
        self.stopped = False
        self.over = False
        self.prev_error = {"right": 0.0, "left": 0.0}
        self.sums = {"right": [0.0, 0], "left": [0.0, 0]}

    def _collision(self, t):
        self.last_bump = t
        if self.stopped:
            return
        if self.last_door is None or t - self.last_door > 20_000_000:
            self.doors += 1
            self.last_door = t
        if self.doors == 3:
            self.timer = t
        if self.doors > 3:
            self.over = True

    def _tick(self, t):
        """Side, phase, doors, whether there were too many doors, and whether the robot is active."""
        hold = self.last_bump is not None and t - self.last_bump < 1_000_000
        active = self.presses % 2 == 0 and not hold
        side, doors, over = self.side, self.doors, self.over
        if self.stopped:
            return side, "Stopped", doors, False, active
        if active and doors == 3 and self.timer is not None and t - self.timer >= 8_000_000:
            if side == "right":
                self.side, self.doors, self.last_door, self.timer, self.over = "left", 0, None, None, False
                return side, "Switching Sides", doors, False, active
            self.stopped = True
            return side, "Stopped", doors, False, active
        return side, "Wall Following", doors, over, active

    def apply(self, rows, pause):
        ticks = []
        for kind, t in zip(rows["event"].tolist(), rows["t_us"].tolist(), strict=True):
            if kind == TICK:
                ticks.append(self._tick(t))
            elif kind == BUMP:
                self._collision(t)
            else:
                self.presses += 1
        rows = rows[rows["event"] == TICK]
        side, phase, doors, over, active = zip(*ticks, strict=True) if ticks else ((),) * 5
        if not self.pid:
            return {"seq": rows["seq"], "_t": rows["t_us"], "side": side, "phase": phase, "doors": doors, "overshoot": over}
        steered = np.array([a and p == "Wall Following" for a, p in zip(active, phase, strict=True)], bool)
        side = np.array(side, object)
        # The robot changes sides once, from right to left.
        parts = [self._steer(rows[steered & (side == own)], own) for own in ("right", "left")]
        return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

    def _steer(self, rows, side):
        r1, r2 = rows[f"r_{side}1"], rows[f"r_{side}2"]
        usable = (r1 >= 0) & (r2 >= 0)
        rows, r1, r2 = rows[usable], r1[usable], r2[usable]
        total, count = self.sums[side]
        totals = np.cumsum(np.concatenate(([total], r1 + r2)))[1:]
        counts = np.arange(count + 1, count + len(rows) + 1)
        distance = ((r1 + r2) / 2.0 - control.MISSION_IR_A) / control.MISSION_IR_B
        error = distance - control.PID_TARGET_CM
        integral = ((totals / 2.0 - control.MISSION_IR_A * counts) / control.MISSION_IR_B - control.PID_TARGET_CM * counts) * control.PID_DT
        derivative = (error - _before(self.prev_error[side], error)) / control.PID_DT
        if len(rows):
            self.sums[side], self.prev_error[side] = [float(totals[-1]), int(counts[-1])], float(error[-1])
        raw = control.PID_KP * error + control.PID_KI * integral + control.PID_KD * derivative
        corr = np.clip(raw, -control.PID_LIMIT, control.PID_LIMIT) * (-1.0 if side == "left" else 1.0)
        base, lo, hi = control.MISSION_SPEEDS
        return {"seq": rows["seq"], "side": np.full(len(rows), side, object), "distance_cm": distance, "error": error,
                "integral": integral, "raw_u": raw, "correction": corr,
                "left_speed": np.clip(base + corr, lo, hi), "right_speed": np.clip(base - corr, lo, hi)}


class Snapshots(Machine):
    """Half-second snapshots of a collector run, empty intervals included.

    A snapshot holds the state before the first row that is later than it. Snapshots
    ``k`` to ``last_k`` that show the same state are one row, so a run that stays silent
    costs no more than its signals; at most ``ALIKE`` of them are one row.
    """

    def __init__(self, run_id):
        self.run_id = run_id
        self.doors_ir = IrDoors(run_id)
        self.t0 = None
        self.last_t = None
        self.limit_us = math.inf
        self.k = 0
        self.bumps = 0
        self.ir = math.nan
        self.pose = (0.0, 0.0, 0.0)

    def apply(self, rows, pause):
        t = rows["t_us"]
        if self.t0 is None and len(t):
            limit = float(rows["limit_s"][0])
            self.t0, self.limit_us = int(t[0]), math.inf if math.isnan(limit) else limit * 1_000_000
        newest = np.maximum.accumulate(t)
        end = self.k
        if len(t):
            self.last_t = int(t[-1])
            end = max(end, -((self.t0 - int(newest[-1])) // 500_000))
        if pause and self.t0 is not None:
            end = max(end, (self.last_t - self.t0) // 500_000 + 1)
        if self.limit_us < math.inf:
            end = min(end, math.ceil(self.limit_us / 500_000))
        changes = -(((self.t0 or 0) - newest) // 500_000)
        k = np.union1d(changes[(changes >= self.k) & (changes < end)], np.arange(self.k, end, ALIKE)).astype(np.int64)
        at = np.searchsorted(newest, (self.t0 or 0) + k * 500_000, side="right")
        doors = np.zeros(len(t) + 1, np.int64)
        doors[0] = self.doors_ir.doors
        doors[self.doors_ir.found(rows)[0] + 1] = 1
        bumps = np.cumsum(np.concatenate(([self.bumps], rows["right_bump"])))
        ir = _known(rows["reading"], ~np.isnan(rows["reading"]), self.ir)
        pose = [_known(rows[name], rows["posed"], old) for name, old in zip(("x_mm", "y_mm", "heading_deg"), self.pose, strict=True)]
        self.k, self.bumps, self.ir = max(self.k, end), int(bumps[-1]), float(ir[-1])
        self.pose = tuple(float(p[-1]) for p in pose)
        return {"k": k, "last_k": np.append(k[1:], end)[:len(k)] - 1, "bumps": bumps[at], "doors": np.cumsum(doors)[at], "distance": ir[at], "ir": ir[at],
                "x_mm": pose[0][at], "y_mm": pose[1][at], "heading_deg": pose[2][at]}


class Beliefs(Machine):
    """What the robot knows at each usable snapshot: onset, bumps, readings, and whether it has passed a door.

    An onset waits in a queue until the robot's path is far enough beyond it.
    Snapshots show a missing pose as zeros; the path goes on from the last known position.
    Of snapshots ``k`` to ``last_k``, which are alike, only the first can be an onset, have
    new bumps or be the one at which a door is passed.
    """

    def __init__(self, run_id, behind_units: int, units_per_mm: int):
        self.run_id = run_id
        self.behind, self.units = behind_units, units_per_mm
        self.snapshots = Snapshots(run_id)
        self.counters = None
        self.position = None
        self.path = 0
        self.waiting = []

    def apply(self, rows, pause):
        shots = self.snapshots.apply(rows, pause)
        usable = ~np.isnan(shots["ir"])
        shots = {name: values[usable] for name, values in shots.items()}
        bumps, doors, x, y = (shots[name] for name in ("bumps", "doors", "x_mm", "y_mm"))
        if len(bumps) and self.counters is None:
            self.counters = int(bumps[0]), int(doors[0])
        old_bumps, old_doors = self.counters or (0, 0)
        door, more = doors > _before(old_doors, doors), np.maximum(bumps - _before(old_bumps, bumps), 0)
        posed = np.flatnonzero((x != 0) | (y != 0) | (shots["heading_deg"] != 0))
        steps = np.zeros(len(x), np.int64)
        if len(posed):
            x, y = x[posed], y[posed]
            first = self.position or (x[0], y[0])
            moves = map(math.hypot, (x - _before(first[0], x)).tolist(), (y - _before(first[1], y)).tolist())
            steps[posed] = [math.floor(move * self.units + 0.5) for move in moves]
            self.position = float(x[-1]), float(y[-1])
        path = self.path + np.cumsum(steps)
        waiting = np.array(self.waiting + path[door].tolist(), np.int64)
        at = np.searchsorted(path, waiting + self.behind)
        passed = np.zeros(len(path), bool)
        passed[at[at < len(path)]] = True
        self.waiting = waiting[at == len(path)].tolist()
        if len(path):
            self.path, self.counters = int(path[-1]), (int(bumps[-1]), int(doors[-1]))
        return {"k": shots["k"], "last_k": shots["last_k"], "door": door, "bump_inc": more, "distance": shots["distance"], "ir": shots["ir"], "passed": passed}


def _dump(machine: Machine) -> dict:
    """A machine's attributes as plain data (nested machines as nested dicts)."""
    return {k: {"__machine__": _dump(v)} if isinstance(v, Machine) else v for k, v in vars(machine).items()}


def _load(machine: Machine, data: dict) -> Machine:
    for k, v in data.items():
        if isinstance(v, dict) and "__machine__" in v:
            _load(getattr(machine, k), v["__machine__"])
        else:
            setattr(machine, k, v)
    return machine


def _place(number: int, newest: int, complete: int) -> int:
    """The slice with which a slice's rows wait: the last of its six hours if the next watermark passes these, else its own.

    ``newest`` is the run's newest slice in this micro-batch; slices before ``complete`` are over already.
    """
    end = (number // OLD_SLICES + 1) * OLD_SLICES
    partly = end - OLD_SLICES < complete < end
    return end - 1 if end <= newest - LATENESS_SLICES and not partly else number


class RunProcessor(StatefulProcessor):
    """Keeps a run's machine and its waiting rows, and applies these when the watermark has passed their slices.

    A run has one timer, at the end of its first waiting slice. A few rows wait beside the
    machine; more of them have an entry for each slice, or for six hours if they came late
    enough. So a run that lasts for months needs no more calls than its micro-batches ask for.
    The machine is stored as plain data, so restoring it needs no importable classes.
    """

    def __init__(self, make: Callable[[object], Machine], columns: list[str]) -> None:
        self.make, self.columns = make, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "data binary")
        self.slices = handle.getMapState("slices", "number bigint", "rows binary")

    def _known(self) -> tuple[dict | None, int, int | None, dict[int, bytes | None]]:
        """The machine's data, the last applied row, the timer, and the waiting rows (None: they have an entry)."""
        data = self.run.get()
        return pickle.loads(data[0]) if data else (None, -1, None, {})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived: dict[int, list[bytes]] = {}
        for batch in rows:
            for number, data in zip(batch["slice"].tolist(), batch["rows"], strict=True):
                arrived.setdefault(number, []).append(bytes(data))
        machine, applied, timer, waiting = self._known()
        newest, complete = max(arrived), timerValues.getCurrentWatermarkInMs() // SLICE_MS
        placed: dict[int, list[bytes]] = {}
        for number, own in arrived.items():
            placed.setdefault(_place(number, newest, complete), []).extend(own)
        for number, own in placed.items():
            if waiting.get(number, b"") is None:
                self.slices.updateValue((number,), (b"".join([bytes(self.slices.getValue((number,))[0]), *own]),))
            else:
                waiting[number] = b"".join([waiting.get(number, b""), *own])
        held = {number: data for number, data in waiting.items() if data is not None}
        if sum(map(len, held.values())) > HELD_BYTES:
            for number, data in held.items():
                self.slices.updateValue((number,), (data,))
                waiting[number] = None
        first = (min(waiting) + 1) * SLICE_MS
        if timer != first:
            if timer is not None:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(first)
        self.run.update((pickle.dumps((machine, applied, first, waiting)),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        complete = timerValues.getCurrentWatermarkInMs() // SLICE_MS
        data, applied, _, waiting = self._known()
        ready = sorted(number for number in waiting if number < complete)
        machine = self.make(key[0])
        if data is not None:
            _load(machine, data)
        parts, count = [], 0
        for number, following in zip(ready, [*ready[1:], None], strict=True):
            held = waiting.pop(number)
            if held is None:
                held = self.slices.getValue((number,))[0]
                self.slices.removeKey((number,))
            parts.append(_unpacked(held))
            count += len(parts[-1])
            # Rows of the same six hours may wait in several places.
            if following is not None and (count < APPLIED_ROWS or following // OLD_SLICES == number // OLD_SLICES):
                continue
            rows, parts, count = np.concatenate(parts), [], 0
            rows = rows[np.lexsort((rows["seq"], rows["t_us"] // (SLICE_MS * 1000)))]
            ends = np.flatnonzero(rows["ended"]).tolist()
            for start, end in zip([0, *[e + 1 for e in ends]], [*ends, len(rows)], strict=True):
                own = rows[start:end]
                # Repeats, and rows that are older than applied ones, are left out.
                own = own[own["seq"] > np.maximum.accumulate(_before(applied, own["seq"]))]
                applied = int(own["seq"][-1]) if len(own) else applied
                ended = end < len(rows)
                out = machine.apply(own, ended or following is None)
                if len(out[self.columns[-1]]):
                    yield pd.DataFrame({"run_id": key[0]} | out, columns=self.columns)
                if ended:
                    machine, applied = self.make(key[0]), -1
        if not waiting and applied < 0:
            self.run.clear()
            return
        first = (min(waiting) + 1) * SLICE_MS if waiting else None
        if waiting:
            self.handle.registerTimer(first)
        self.run.update((pickle.dumps((_dump(machine) if applied >= 0 else None, applied, first, waiting)),))
