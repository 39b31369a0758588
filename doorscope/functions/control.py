"""Door evidence scores and the two robots' steering controllers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Door evidence scores: jump with both bump flags, with one, jump alone, no jump.
SCORE_BOTH = 0.95
SCORE_ONE = 0.85
SCORE_JUMP = 0.6
SCORE_NONE = 0.1
# A sample with at least this score is a door candidate.
MIN_DOOR_SCORE = 0.6

# Collection robot: proportional steering towards 50 units, speeds in mm/s.
COLLECTOR_TARGET = 50.0
COLLECTOR_KP = 0.8
COLLECTOR_LIMIT = 50.0
COLLECTOR_SPEEDS = (100.0, 0.0, 200.0)

# Wall follower: PID towards 8.5 cm, speeds in cm/s.
PID_KP = 0.4
PID_KI = 0.02
PID_KD = 0.1
PID_DT = 0.1
PID_TARGET_CM = 8.5
PID_LIMIT = 5.0
MISSION_SPEEDS = (5.0, 1.0, 15.0)
MISSION_IR_A = 2000.0
MISSION_IR_B = -150.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Limit a value to [lo, hi], keeping nulls null.

    ``least`` and ``greatest`` skip nulls, so without the guard a missing value
    would become a limit.
    """
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def door_score(jump: str | Column, b1: str | Column, b2: str | Column) -> Column:
    """Door evidence of one IR sample from its jump flag and two bump flags."""
    j, x, y = _col(jump), _col(b1), _col(b2)
    return (
        F.when(j & x & y, F.lit(SCORE_BOTH))
        .when(j & (x | y), F.lit(SCORE_ONE))
        .when(j, F.lit(SCORE_JUMP))
        .otherwise(F.lit(SCORE_NONE))
    )


def proportional_correction(
    distance: str | Column,
    target: float = COLLECTOR_TARGET,
    kp: float = COLLECTOR_KP,
    limit: float = COLLECTOR_LIMIT,
) -> Column:
    """``kp * (target - distance)`` limited to ±limit; 0 for a missing reading."""
    d = _col(distance)
    raw = F.lit(kp) * (F.lit(target) - d)
    present = d.isNotNull() & ~F.isnan(d)
    return F.when(present, clamp(raw, -limit, limit)).otherwise(F.lit(0.0))


def wheel_speeds(correction: str | Column, speeds: tuple[float, float, float]) -> tuple[Column, Column]:
    """Left ``base + c`` and right ``base - c``, each limited to [lo, hi]."""
    base, lo, hi = speeds
    c = _col(correction)
    return clamp(F.lit(base) + c, lo, hi), clamp(F.lit(base) - c, lo, hi)
