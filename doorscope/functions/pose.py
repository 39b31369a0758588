"""Odometry defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorscope.functions.categories import is_number


def pose_complete(x: str | Column, y: str | Column, heading: str | Column) -> Column:
    """All three pose values are present (non-null and not NaN)."""
    return is_number(x) & is_number(y) & is_number(heading)


def default_pose(x: str | Column, y: str | Column, heading: str | Column) -> tuple[Column, Column, Column]:
    """The pose as given when complete, otherwise all three 0.0.

    A per-column ``coalesce`` would keep a partial pose, which the robot never
    reports.
    """
    ok = pose_complete(x, y, heading)
    cols = [F.col(c) if isinstance(c, str) else c for c in (x, y, heading)]
    return tuple(F.when(ok, c).otherwise(F.lit(0.0)) for c in cols)


def without_default(df: DataFrame) -> DataFrame:
    """Undo the all-zero default: a row whose x, y and heading are all 0 has no position."""
    missing = (F.col("x_mm") == 0) & (F.col("y_mm") == 0) & (F.col("heading_deg") == 0)
    return df.withColumns({c: F.when(~missing, F.col(c)) for c in ("x_mm", "y_mm", "heading_deg")})
