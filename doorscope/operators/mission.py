"""The wall follower's mission: pauses, collision doors, side switch, stop, PID.

Rules, per run in ``seq`` order:

- Each button press toggles pause; a tick (an ``ir`` row) is held while less
  than 1 s after the latest earlier collision; active = not paused, not held.
- A run starts on the right with 0 doors. A collision adds a door when it is
  the side's first or comes more than 20 s after the side's last door-adding
  collision. When doors becomes 3, and on any later collision while doors is
  3, the quiet timer restarts at that collision.
- The first active tick with doors exactly 3 and at least 8 s after the timer
  triggers: on the right it is ``Switching Sides`` and the run continues on
  the left with doors, cooldown and timer cleared; on the left it and every
  later tick are ``Stopped``. A fourth door means the test never holds again
  (``overshoot``).

Any collision restarts the timer while it matters, so the timer is simply the
latest collision. A side therefore needs no state machine: its doors are the
collisions that a cooldown accepts, and its end is the first active tick that
sees three doors and the latest collision at least 8 s ago. The left side is the
same computation over what follows the switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorscope.functions.control import (
    MISSION_IR_A,
    MISSION_IR_B,
    MISSION_SPEEDS,
    PID_DT,
    PID_KD,
    PID_KI,
    PID_KP,
    PID_LIMIT,
    PID_TARGET_CM,
    clamp,
    wheel_speeds,
)
from doorscope.functions.ir import channel, usable
from doorscope.operators.ordered import BUCKET, debounce, materialize, previous, scan
from doorscope.operators.signals import t_us
from doorscope.sources.tables import distinct_runs

HOLD_US = 1_000_000
DOOR_COOLDOWN_US = 20_000_000
QUIET_US = 8_000_000
DOORS_PER_SIDE = 3

WALL_FOLLOWING = "Wall Following"
SWITCHING = "Switching Sides"
STOPPED = "Stopped"


def mission_signals(signals: DataFrame, runs: DataFrame) -> DataFrame:
    """Signals of wall-follower runs only."""
    wf = distinct_runs(runs).filter(F.col("program") == "wall_follower").select("run_id")
    return signals.join(wf, "run_id")


def active_ticks(mission: DataFrame) -> DataFrame:
    """Ticks with ``paused``, ``hold`` and ``active`` (bucket kept)."""
    ticks = mission.filter(F.col("kind") == "ir")
    # A tick is not a button row, so the inclusive press count is the earlier count.
    paused = (F.col("presses") % 2) == 1
    hold = F.coalesce((t_us() - F.col("last_bump_us")) < HOLD_US, F.lit(False))
    return ticks.select(
        "run_id", "seq", "ts", BUCKET, paused.alias("paused"), hold.alias("hold"),
        (~paused & ~hold).alias("active"),
    )


def _side(ticks: DataFrame, collisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One side's ticks with the doors counted before them, and each run's tick that ends the side (``_end``)."""
    counted = debounce(collisions, ["run_id"], "_t", "seq", DOOR_COOLDOWN_US)
    rows = ticks.unionByName(
        counted.select("run_id", "seq", BUCKET, F.struct("n_accepted", "_t").alias("_hit")), allowMissingColumns=True
    )
    seen = scan(rows, ["run_id"], ["seq"], lasts={"_latest": F.col("_hit")}).filter(F.col("_hit").isNull())
    doors = F.coalesce("_latest.n_accepted", F.lit(0)).cast("long")
    quiet = t_us() - F.col("_latest._t") >= QUIET_US
    done = F.col("active") & (F.col("doors") == DOORS_PER_SIDE) & quiet
    known = materialize(
        seen.withColumn("doors", doors).withColumn("_done", done).drop("_hit", "_latest")
    )
    return known.drop("_done"), known.filter("_done").groupBy("run_id").agg(F.min("seq").alias("_end"))


def _labelled(ticks: DataFrame, side: str, end_phase: str) -> DataFrame:
    """Ticks of one side with its phases; from ``_end`` on they have ``end_phase`` and the doors stay."""
    ended = F.coalesce(F.col("seq") >= F.col("_end"), F.lit(False))
    return ticks.select(
        "run_id", "seq", "ts", F.lit(side).alias("side"),
        F.when(ended, end_phase).otherwise(WALL_FOLLOWING).alias("phase"),
        F.when(ended, F.lit(DOORS_PER_SIDE)).otherwise(F.col("doors")).cast("long").alias("doors"),
        (~ended & (F.col("doors") > DOORS_PER_SIDE)).alias("overshoot"), "active", BUCKET,
    )


def mission_phases(mission: DataFrame) -> DataFrame:
    """Side, phase, door count and overshoot of every tick (bucket kept)."""
    ticks = active_ticks(mission).select("run_id", "seq", "ts", "active", BUCKET)
    collisions = mission.filter(F.col("kind") == "bump").select("run_id", "seq", t_us().alias("_t"), BUCKET)
    right, switches = _side(ticks, collisions)

    def after_switch(rows: DataFrame) -> DataFrame:
        return rows.join(switches, "run_id").filter(F.col("seq") > F.col("_end")).drop("_end")

    left, stops = _side(after_switch(right.drop("doors")), after_switch(collisions))
    before = right.join(switches, "run_id", "left").filter(F.col("_end").isNull() | (F.col("seq") <= F.col("_end")))
    return _labelled(before, "right", SWITCHING).unionByName(
        _labelled(left.join(stops, "run_id", "left"), "left", STOPPED)
    )


def pid_trace(phases: DataFrame, mission: DataFrame) -> DataFrame:
    """PID steering per active ``Wall Following`` tick with usable readings, per side.

    The integral is computed from exact running sums of the (integer) readings
    and a tick count, so it does not depend on summation order.
    """
    ticks = phases.filter(F.col("active") & (F.col("phase") == WALL_FOLLOWING))
    sensors = mission.select("run_id", "seq", "sensors", "sensors2")
    t = ticks.join(sensors, ["run_id", "seq"])
    right = F.col("side") == "right"
    r1 = F.when(right, channel("sensors", "right")).otherwise(channel("sensors", "left"))
    r2 = F.when(right, channel("sensors2", "right")).otherwise(channel("sensors2", "left"))
    ok = F.coalesce(usable(r1) & usable(r2), F.lit(False))
    valid = t.withColumn("_r1", r1).withColumn("_r2", r2).filter(ok)
    distance = ((F.col("_r1") + F.col("_r2")) / 2.0 - F.lit(MISSION_IR_A)) / F.lit(MISSION_IR_B)
    error = ((F.col("_r1") + F.col("_r2")) / 2.0 - F.lit(MISSION_IR_A)) / F.lit(MISSION_IR_B) - F.lit(PID_TARGET_CM)
    staged = valid.withColumn("error", error)
    summed = scan(
        staged, ["run_id", "side"], ["seq"],
        sums={"_sum_r": F.col("_r1") + F.col("_r2"), "_n": F.lit(1).cast("long")},
    )
    with_prev = previous(summed, ["run_id", "side"], ["seq"], {"_prev_e": F.col("error")})
    sum_e = (F.col("_sum_r") / 2.0 - F.lit(MISSION_IR_A) * F.col("_n")) / F.lit(MISSION_IR_B) - F.lit(PID_TARGET_CM) * F.col("_n")
    integral = sum_e * F.lit(PID_DT)
    derivative = (F.col("error") - F.coalesce(F.col("_prev_e"), F.lit(0.0))) / F.lit(PID_DT)
    raw = F.lit(PID_KP) * F.col("error") + F.lit(PID_KI) * F.col("integral") + F.lit(PID_KD) * derivative
    out = with_prev.withColumn("integral", integral).withColumn("raw_u", raw)
    correction = F.when(right, clamp(F.col("raw_u"), -PID_LIMIT, PID_LIMIT)).otherwise(-clamp(F.col("raw_u"), -PID_LIMIT, PID_LIMIT))
    out = out.withColumn("correction", correction)
    left_speed, right_speed = wheel_speeds("correction", MISSION_SPEEDS)
    return out.select(
        "run_id", "seq", "side", distance.alias("distance_cm"),
        "error", "integral", "raw_u", "correction",
        left_speed.alias("left_speed"), right_speed.alias("right_speed"),
    )
