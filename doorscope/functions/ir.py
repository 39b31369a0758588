"""IR channel extraction, usability checks and calibration to distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_channels(sensors: str | Column) -> Column:
    """The IR list exists and has at least three channels (left, front, right)."""
    s = _col(sensors)
    return s.isNotNull() & (F.size(s) >= 3)


def channel(sensors: str | Column, side: str) -> Column:
    """The reading of one IR channel, null when the list has fewer than three.

    Channels run left to right: ``left`` is element 0, ``front`` element 2 and
    ``right`` the last element.
    """
    s = _col(sensors)
    index = {"left": 1, "front": 3, "right": -1}[side]
    return F.when(has_channels(s), F.try_element_at(s, F.lit(index)))


def usable(reading: str | Column) -> Column:
    """A reading that is non-null, not NaN and at least 0 (fault values are -1)."""
    r = _col(reading)
    return r.isNotNull() & ~F.isnan(r) & (r >= 0)


def right_sample(sensors: str | Column) -> Column:
    """The right reading of an IR sample, or null when the row is not one."""
    right = channel(sensors, "right")
    return F.when(usable(right), right)


def is_ir_sample(kind: str | Column, sensors: str | Column) -> Column:
    """An ``ir`` row with at least three channels and a usable right reading."""
    right = channel(sensors, "right")
    return (_col(kind) == "ir") & has_channels(sensors) & F.coalesce(usable(right), F.lit(False))


def mean_reading(first: Column, second: Column) -> Column:
    """Mean of two readings, or the first alone when the second is null."""
    return F.when(second.isNotNull(), (first + second) / 2.0).otherwise(first)


def ir_to_distance(reading: str | Column, a: float | Column = 2000.0, b: float | Column = -150.0) -> Column:
    """Calibrate a reading to distance: ``(reading - a) / b``, not clamped.

    ``a = 0, b = 1`` keeps the raw reading, as the collection robot does.
    """
    a_col = a if isinstance(a, Column) else F.lit(float(a))
    b_col = b if isinstance(b, Column) else F.lit(float(b))
    return (_col(reading) - a_col) / b_col
