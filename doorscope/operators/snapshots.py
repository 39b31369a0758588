"""Resampling collection runs to the robot's half-second telemetry log.

Grid points are ``t0 + k * 0.5 s`` for each collector run, not after its last
signal and, with a planned length, less than that after ``t0``. Each point
holds what was known at that moment: right bumps and IR doors so far, the
latest IR sample's right reading (as both distance and IR), and the latest
pose with the device's all-zero default.

The grid is generated per time bucket and merged with the events in time
order, so an empty interval still gets a row and a days-long run is spread
over many tasks. Events at exactly a grid time count for that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorscope.functions.pose import default_pose
from doorscope.operators.ordered import BUCKET, TIME_BUCKET_S, scan
from doorscope.operators.signals import is_right_bump, t_us
from doorscope.sources.tables import distinct_runs

GRID_STEP_US = 500_000
SNAPSHOT_COLUMNS = ["run_id", "k", "time_s", "bumps", "doors", "distance", "ir", "x_mm", "y_mm", "heading_deg"]
TELEMETRY_LOG_HEADER = (
    "Time,Number of Bumps,Number of Doors Detected,Distance to Wall,Right IR Reading,"
    "Odometer X (mm),Odometer Y (mm),Odometer Heading (degrees)"
)


def _pose_struct() -> Column:
    x, y, h = default_pose("x_mm", "y_mm", "heading_deg")
    return F.struct(x.alias("x"), y.alias("y"), h.alias("h"))


def grid(distinct: DataFrame, collector: DataFrame, step_us: int = GRID_STEP_US) -> DataFrame:
    """Grid points (run_id, k, _t, bucket) of each run with signals in ``collector``."""
    spans = distinct.join(collector, "run_id").groupBy("run_id").agg(
        F.min(t_us()).alias("_t0"), F.max(t_us()).alias("_t1"), F.first("limit_s").alias("limit_s")
    )
    by_span = F.floor((F.col("_t1") - F.col("_t0")) / F.lit(step_us))
    by_limit = F.ceil(F.col("limit_s") * F.lit(1_000_000.0 / step_us)) - 1
    k_max = F.when(F.col("limit_s").isNull(), by_span).otherwise(F.least(by_span, by_limit)).cast("long")
    per_bucket = TIME_BUCKET_S * 1_000_000 // step_us
    # First level: one row per block of grid points, so no single array holds a whole long run.
    blocks = spans.withColumn("_kmax", k_max).filter(F.col("_kmax") >= 0).select(
        "run_id", "_t0", "_kmax",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("_kmax") / per_bucket).cast("long"))).alias("_blk"),
    )
    points = blocks.select(
        "run_id", "_t0",
        F.explode(
            F.sequence(
                F.col("_blk") * per_bucket,
                F.least(F.col("_blk") * per_bucket + per_bucket - 1, F.col("_kmax")),
            )
        ).alias("k"),
    )
    t = F.col("_t0") + F.col("k") * F.lit(step_us)
    return points.select("run_id", "k", t.alias("_t"))


def telemetry_snapshots(distinct: DataFrame, runs: DataFrame, ir_doors: DataFrame) -> DataFrame:
    """The half-second snapshots of every collector run with signals.

    ``ir_doors`` are the run's accepted IR doors (run_id, ts).
    """
    collector = distinct_runs(runs).filter(F.col("program") == "collector").select("run_id", "limit_s")
    points = grid(distinct, collector)
    signals = distinct.join(collector.select("run_id"), "run_id")
    sample_right = F.when(
        (F.col("kind") == "ir")
        & F.col("sensors").isNotNull()
        & (F.size("sensors") >= 3),
        F.try_element_at("sensors", F.lit(-1)),
    )
    usable_right = F.when(~F.isnan(sample_right) & (sample_right >= 0), sample_right)
    events = signals.select(
        "run_id",
        t_us().alias("_t"),
        F.lit(0).alias("_rank"),
        F.col("seq").alias("_o"),
        is_right_bump().cast("long").alias("_rb"),
        F.lit(0).cast("long").alias("_door"),
        usable_right.alias("_reading"),
        F.when(F.col("kind") == "pose", _pose_struct()).alias("_pose"),
    )
    doors = ir_doors.select(
        "run_id", t_us().alias("_t"), F.lit(0).alias("_rank"), F.col("seq").alias("_o"),
        F.lit(0).cast("long").alias("_rb"), F.lit(1).cast("long").alias("_door"),
        F.lit(None).cast("double").alias("_reading"),
        F.lit(None).cast(events.schema["_pose"].dataType).alias("_pose"),
    )
    ticks = points.select(
        "run_id", "_t", F.lit(1).alias("_rank"), F.col("k").alias("_o"),
        F.lit(0).cast("long").alias("_rb"), F.lit(0).cast("long").alias("_door"),
        F.lit(None).cast("double").alias("_reading"),
        F.lit(None).cast(events.schema["_pose"].dataType).alias("_pose"),
    )
    merged = events.unionByName(doors).unionByName(ticks)
    merged = merged.withColumn(BUCKET, F.floor(F.col("_t") / F.lit(TIME_BUCKET_S * 1_000_000)).cast("long"))
    state = scan(
        merged, ["run_id"], ["_t", "_rank", "_o"],
        sums={"bumps": F.col("_rb"), "doors": F.col("_door")},
        lasts={"ir": F.col("_reading"), "pose": F.col("_pose")},
    )
    pose = F.col("pose")
    zero = F.lit(0.0)
    return state.filter(F.col("_rank") == 1).select(
        "run_id",
        F.col("_o").alias("k"),
        (F.col("_o") * F.lit(GRID_STEP_US / 1_000_000)).alias("time_s"),
        F.col("bumps").cast("long").alias("bumps"),
        F.col("doors").cast("long").alias("doors"),
        F.col("ir").alias("distance"),
        F.col("ir").alias("ir"),
        F.coalesce(pose["x"], zero).alias("x_mm"),
        F.coalesce(pose["y"], zero).alias("y_mm"),
        F.coalesce(pose["h"], zero).alias("heading_deg"),
    )


def _fixed2(c: Column) -> Column:
    return F.format_string("%.2f", c)


def telemetry_log_lines(snapshots: DataFrame) -> DataFrame:
    """The robot's CSV telemetry log of each run: (run_id, line_no, text).

    Line 1 is the display header; snapshot ``k`` is line ``k + 2``. Counters are
    integers, other numbers have 2 decimals, and a missing reading is ``N/A``.
    """
    na = F.lit("N/A")
    body = snapshots.select(
        "run_id",
        (F.col("k") + 2).cast("long").alias("line_no"),
        F.concat_ws(
            ",",
            _fixed2(F.col("time_s")),
            F.col("bumps").cast("string"),
            F.col("doors").cast("string"),
            F.when(F.col("distance").isNotNull(), _fixed2(F.col("distance"))).otherwise(na),
            F.when(F.col("ir").isNotNull(), _fixed2(F.col("ir"))).otherwise(na),
            _fixed2(F.col("x_mm")),
            _fixed2(F.col("y_mm")),
            _fixed2(F.col("heading_deg")),
        ).alias("text"),
    )
    headers = snapshots.select("run_id").distinct().select(
        "run_id", F.lit(1).cast("long").alias("line_no"), F.lit(TELEMETRY_LOG_HEADER).alias("text")
    )
    return headers.unionByName(body)


def write_telemetry_logs(lines: DataFrame, path: str, replace: bool = False) -> str:
    """Write one CSV file per run into ``path/run_id=<id>/``, lines in order.

    ``path`` must be new, or with ``replace`` the files of the given runs take
    the place of their earlier ones and other runs' files stay.
    """
    # All lines of a run land in one task, sorted, so each run becomes one file. Writing takes a time
    # for each file, not for each line, so small tasks must not be joined into few large ones.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = lines.repartition(tasks, "run_id").sortWithinPartitions("run_id", "line_no").select("run_id", "text")
    writer = sorted_lines.write.partitionBy("run_id")
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.text(path)
    return path
