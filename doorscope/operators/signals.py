"""Per-run state of the raw signal stream: counters, previous readings, as-of values.

``signal_state`` computes, for every distinct signal row and in ``seq`` order
within its run, what the robot knew at that moment: running bump and button
counts, the previous IR sample's reading, the newest pose and the last bump
times. It is two bucketed scans over the de-duplicated signals (see
``operators.ordered``), sharing the one shuffle of the de-duplication. The
named operators below select from it.

Rows repeated with the same (run_id, seq) count once everywhere; on equal
``ts`` a bump precedes a reading because it has the smaller ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorscope.functions.control import door_score, MIN_DOOR_SCORE
from doorscope.functions.ir import channel, has_channels, ir_to_distance, is_ir_sample, mean_reading, usable
from doorscope.functions.pose import default_pose, pose_complete
from doorscope.operators.ordered import scan
from doorscope.sources.tables import distinct_runs

# An IR sample counts as a jump when the right reading rose by more than this.
JUMP_THRESHOLD = 20.0
# Two right bumps strictly closer than this count as a quick succession.
QUICK_BUMPS_US = 2_000_000

RIGHT_SIDES = ["right", "both"]


def t_us(col: str = "ts") -> Column:
    """Microseconds since the epoch of a timestamp column (exact threshold tests)."""
    return F.unix_micros(F.col(col))


def is_right_bump() -> Column:
    return (F.col("kind") == "bump") & F.col("bump_side").isin(*RIGHT_SIDES)


def signal_state(distinct: DataFrame) -> DataFrame:
    """Every distinct signal row with the run's state at that row.

    Added columns: ``is_sample`` and ``reading`` (IR sample and its right
    reading), ``right_bumps``, ``all_bumps`` and ``presses`` (counts up to and
    including the row), ``prev_reading`` (previous IR sample), ``last_bump_us``
    (latest earlier bump of any side), ``last_pose`` (latest earlier pose row,
    as stored), and ``last_rb`` (latest earlier right bump as ``(ts, quick)``,
    where ``quick`` says it came less than 2 s after the right bump before it).
    """
    staged = distinct.withColumn("is_sample", is_ir_sample("kind", "sensors")).withColumn(
        "reading", F.when(F.col("is_sample"), channel("sensors", "right"))
    ).withColumn("_rb", is_right_bump())
    first = scan(
        staged,
        ["run_id"],
        ["seq"],
        sums={
            "right_bumps": F.col("_rb").cast("long"),
            "all_bumps": (F.col("kind") == "bump").cast("long"),
            "presses": (F.col("kind") == "button").cast("long"),
        },
        lasts={
            "prev_reading": F.col("reading"),
            "_prev_rb_us": F.when(F.col("_rb"), t_us()),
            "last_bump_us": F.when(F.col("kind") == "bump", t_us()),
            "last_pose": F.when(
                F.col("kind") == "pose",
                F.struct(F.col("x_mm").alias("x"), F.col("y_mm").alias("y"), F.col("heading_deg").alias("h")),
            ),
        },
        exclusive=["prev_reading", "_prev_rb_us", "last_bump_us", "last_pose"],
    )
    quick = (t_us() - F.col("_prev_rb_us")) < QUICK_BUMPS_US
    second = scan(
        first,
        ["run_id"],
        ["seq"],
        lasts={
            "last_rb": F.when(
                F.col("_rb"),
                F.struct(t_us().alias("t"), F.coalesce(quick, F.lit(False)).alias("quick")),
            )
        },
        exclusive=["last_rb"],
    )
    return second.drop("_prev_rb_us", "_rb")


def ir_samples(distinct: DataFrame) -> DataFrame:
    """Left, front and right channels of every ``ir`` row, and whether it is usable."""
    ir = distinct.filter(F.col("kind") == "ir")
    right = channel("sensors", "right")
    return ir.select(
        "run_id", "seq", "ts",
        channel("sensors", "left").alias("left"),
        channel("sensors", "front").alias("front"),
        right.alias("right"),
        (has_channels("sensors") & F.coalesce(usable(right), F.lit(False))).alias("valid"),
    )


def pose_samples(distinct: DataFrame) -> DataFrame:
    """Pose rows with the device default: a partial pose becomes all zeros."""
    x, y, h = default_pose("x_mm", "y_mm", "heading_deg")
    return distinct.filter(F.col("kind") == "pose").select(
        "run_id", "seq", "ts", x.alias("x_mm"), y.alias("y_mm"), h.alias("heading_deg"),
        (~pose_complete("x_mm", "y_mm", "heading_deg")).alias("defaulted"),
    )


def running_counts(state: DataFrame) -> DataFrame:
    """Cumulative right bumps, all bumps and button presses on every row."""
    return state.select("run_id", "seq", "kind", "right_bumps", "all_bumps", "presses")


def with_jumps(state: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """IR samples with ``delta`` to the previous sample and the ``jump`` flag."""
    samples = state.filter("is_sample")
    delta = F.col("reading") - F.col("prev_reading")
    return samples.withColumn("delta", delta).withColumn(
        "jump", F.coalesce(delta > F.lit(threshold), F.lit(False))
    )


def with_bump_evidence(samples: DataFrame) -> DataFrame:
    """Add ``b1`` (a right bump happened before) and ``b2`` (the last two were quick)."""
    return samples.withColumn("b1", F.col("last_rb").isNotNull()).withColumn(
        "b2", F.coalesce(F.col("last_rb")["quick"], F.lit(False))
    ).withColumn("last_bump_ts", F.timestamp_micros(F.col("last_rb")["t"]))


def scored_samples(state: DataFrame) -> DataFrame:
    """IR samples with jump, bump evidence, ``score`` and ``candidate``."""
    s = with_bump_evidence(with_jumps(state))
    score = door_score("jump", "b1", "b2")
    return s.withColumn("score", score).withColumn("candidate", score >= F.lit(MIN_DOOR_SCORE))


def ir_jumps(state: DataFrame) -> DataFrame:
    """IR samples whose right reading rose by more than the threshold."""
    return with_jumps(state).select("run_id", "seq", "ts", "reading", "delta", "jump")


def bump_evidence(state: DataFrame) -> DataFrame:
    """Right-bump evidence known at each IR sample."""
    return with_bump_evidence(state.filter("is_sample")).select("run_id", "seq", "b1", "b2", "last_bump_ts")


def door_scores(state: DataFrame) -> DataFrame:
    """Door evidence score of every IR sample."""
    return scored_samples(state).select("run_id", "seq", "ts", "jump", "b1", "b2", "score", "candidate")


def signals_as_of(state: DataFrame) -> DataFrame:
    """Each IR sample with the newest earlier pose, right-bump count and bump time."""
    s = state.filter("is_sample")
    return s.select(
        "run_id", "seq", "ts", "reading",
        F.col("last_pose")["x"].alias("x_mm"),
        F.col("last_pose")["y"].alias("y_mm"),
        F.col("last_pose")["h"].alias("heading_deg"),
        # The row is a sample, not a bump, so the inclusive count is the earlier count.
        F.col("right_bumps").alias("right_bumps"),
        F.timestamp_micros(F.col("last_bump_us")).alias("last_bump_ts"),
    )


def elapsed_time(distinct: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds since the run's first signal and whether the row is within its limit."""
    starts = distinct.groupBy("run_id").agg(F.min(t_us()).alias("_t0"))
    limits = distinct_runs(runs).select("run_id", "limit_s")
    elapsed = (t_us() - F.col("_t0")) / F.lit(1_000_000.0)
    return (
        distinct.join(starts, "run_id")
        .join(limits, "run_id", "left")
        .select(
            "run_id", "seq", elapsed.alias("elapsed_s"),
            (F.col("limit_s").isNull() | (elapsed < F.col("limit_s"))).alias("within_limit"),
        )
    )


def second_reading(sensors2: str = "sensors2") -> Column:
    """The tick's second right reading when it is usable, else null."""
    right2 = channel(sensors2, "right")
    return F.when(F.coalesce(usable(right2), F.lit(False)), right2)


def calibrated_ir_distance(distinct: DataFrame, runs: DataFrame, devices: DataFrame) -> DataFrame:
    """Right IR distance with each robot's calibration, averaging the tick's two readings."""
    samples = distinct.filter(is_ir_sample("kind", "sensors"))
    reading = mean_reading(channel("sensors", "right"), second_reading())
    run_dev = distinct_runs(runs).select("run_id", "device_id")
    cal = devices.select("device_id", "ir_a", "ir_b")
    return (
        samples.select("run_id", "seq", reading.alias("reading"))
        .join(run_dev, "run_id")
        .join(cal, "device_id")
        .select(
            "run_id", "seq", "device_id", "reading",
            ir_to_distance("reading", F.col("ir_a"), F.col("ir_b")).alias("distance_cm"),
        )
    )
