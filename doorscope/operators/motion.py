"""Path length along odometry and the "passed a door 10 cm ago" flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorscope.operators.ordered import BUCKET, materialize, previous, scan, seq_bucket

# Distance travelled past a door onset before it counts as passed, in mm.
PASSED_BEHIND_MM = 100.0
# Steps are summed in whole units of this part of a millimetre, so sums and comparisons are exact.
PATH_UNITS_PER_MM = 1_000_000
# Width of a path-length bucket for the release scan, in mm (one kilometre).
PATH_BUCKET_MM = 1_000_000


def path_length(features: DataFrame, across_gaps: bool = False) -> DataFrame:
    """Add ``path_units`` and ``path_mm``: running straight-line distance along positioned rows.

    ``step_units`` is what the row itself adds.

    A row without x or y repeats the previous total (0 before any). The next row
    with a position counts no step, as if the robot had been carried there, or
    with ``across_gaps`` the step from the last known position.
    """
    staged = features.withColumn(BUCKET, seq_bucket("seq"))
    here = F.when(F.col("x_mm").isNotNull() & F.col("y_mm").isNotNull(), F.struct("x_mm", "y_mm"))
    if across_gaps:
        prev = scan(staged, ["run_id"], ["seq"], lasts={"_from": here}, exclusive=["_from"])
    else:
        prev = previous(staged, ["run_id"], ["seq"], {"_from": here})
    away = F.hypot(F.col("x_mm") - F.col("_from.x_mm"), F.col("y_mm") - F.col("_from.y_mm"))
    step = F.coalesce(F.round(away * PATH_UNITS_PER_MM), F.lit(0.0)).cast("long")
    summed = scan(prev.withColumn("step_units", step), ["run_id"], ["seq"], sums={"path_units": F.col("step_units")})
    return summed.withColumn("path_mm", F.col("path_units") / PATH_UNITS_PER_MM).drop("_from")


def passed_door(features: DataFrame, behind_mm: float = PASSED_BEHIND_MM, across_gaps: bool = False) -> DataFrame:
    """Flag the first row whose path is at least ``behind_mm`` (over 0) beyond a door onset.

    A row is ``passed`` when an onset lies in the stretch that its own step has
    brought ``behind_mm`` behind the robot. Onsets and moving rows are merged in
    path order (onsets first on ties), which gives each row the newest onset
    behind it. Rows without a step pass nothing and stay out of the merge, so a
    robot that stands still for long doesn't fill one bucket.
    """
    paths = materialize(
        path_length(features, across_gaps).select("run_id", "seq", "door", "path_units", "step_units", "path_mm")
    )
    behind = F.col("path_units") - F.lit(round(behind_mm * PATH_UNITS_PER_MM))
    moving = paths.filter("step_units > 0").select("run_id", "seq", "path_mm", "step_units", behind.alias("_v"))
    onsets = paths.filter("door").select("run_id", F.col("path_units").alias("_v")).distinct()
    merged = moving.unionByName(onsets, allowMissingColumns=True).withColumn(
        "_pb", F.floor(F.col("_v") / F.lit(PATH_BUCKET_MM * PATH_UNITS_PER_MM)).cast("long")
    )
    onset = F.when(F.col("seq").isNull(), F.col("_v"))
    known = scan(merged, ["run_id"], ["_v", "seq"], lasts={"_onset": onset}, bucket="_pb").filter("seq IS NOT NULL")
    passed = F.coalesce(F.col("_onset") > F.col("_v") - F.col("step_units"), F.lit(False))
    still = paths.filter("step_units = 0").select("run_id", "seq", "path_mm", F.lit(False).alias("passed"))
    return known.select("run_id", "seq", "path_mm", passed.alias("passed")).unionByName(still)


# Speed categories of motion evidence, in declared order, with their upper bounds in mm/s.
SPEED_LABELS = ["Stopped", "Slow", "Fast", "Unknown"]
SPEED_BOUNDS_MM_S = [20.0, 150.0]
# Turn categories of motion evidence, in declared order, with their upper bounds in degrees.
TURN_LABELS = ["Straight", "Turning", "Sharp", "Unknown"]
TURN_BOUNDS_DEG = [5.0, 30.0]


def motion_features(features: DataFrame) -> DataFrame:
    """Add speed and turn since the previous feature row of the run, and their categories.

    Speed is the straight-line step over the time step (mm/s); turn is the
    absolute heading change wrapped to [0, 180] degrees. A row without a usable
    previous row, position, heading or positive time step gets ``Unknown``.
    """
    staged = features.withColumn(BUCKET, seq_bucket("seq"))
    prev = previous(
        staged, ["run_id"], ["seq"],
        {"_pt": F.col("time_s"), "_px": F.col("x_mm"), "_py": F.col("y_mm"), "_ph": F.col("heading_deg")},
    )
    dt = F.col("time_s") - F.col("_pt")
    speed = F.when(dt > 0, F.hypot(F.col("x_mm") - F.col("_px"), F.col("y_mm") - F.col("_py")) / dt)
    turn = F.abs(F.pmod(F.col("heading_deg") - F.col("_ph") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))

    def binned(v, bounds, labels):
        v = F.when(~F.isnan(v), v)
        return (
            F.when(v < bounds[0], F.lit(labels[0]))
            .when(v < bounds[1], F.lit(labels[1]))
            .when(v.isNotNull(), F.lit(labels[2]))
            .otherwise(F.lit(labels[3]))
        )

    return (
        prev.withColumn("speed_mm_s", speed)
        .withColumn("turn_deg", turn)
        .withColumn("speed_cat", binned(F.col("speed_mm_s"), SPEED_BOUNDS_MM_S, SPEED_LABELS))
        .withColumn("turn_cat", binned(F.col("turn_deg"), TURN_BOUNDS_DEG, TURN_LABELS))
        .drop("_pt", "_px", "_py", "_ph", BUCKET)
    )
