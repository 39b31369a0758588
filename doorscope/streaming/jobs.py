"""Structured Streaming jobs over a folder of arriving signal files.

Signals are read with an explicit schema, ``ts`` is the event time, and the
lateness allowance is 24 hours (rows arrive up to hours late, so none is
dropped). Each job writes to a Parquet sink with a checkpoint folder, so a
stopped job restarts where it left off without loss or duplicates, and runs
with ``availableNow`` until the input present at start is consumed.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doorscope.functions import control
from doorscope.functions.ir import channel, ir_to_distance, is_ir_sample, mean_reading
from doorscope.functions.pose import default_pose
from doorscope.operators import cpt, inference
from doorscope.operators.features import bin_features
from doorscope.operators.motion import PASSED_BEHIND_MM, PATH_UNITS_PER_MM
from doorscope.operators.ordered import materialize
from doorscope.operators.signals import second_reading
from doorscope.operators.snapshots import SNAPSHOT_COLUMNS, telemetry_log_lines, write_telemetry_logs
from doorscope.schemas import SIGNALS_SCHEMA
from doorscope.sources.log_folder import read_lines
from doorscope.sources.sinks import utc_date
from doorscope.sources.tables import distinct_runs
from doorscope.streaming import stateful

LATENESS = f"{stateful.LATENESS_HOURS} hours"
#: What per-run state needs: a store on disk that saves only what a micro-batch changes and doesn't count its keys,
#: and a bound on the packed rows that a Python worker gets at once.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "32m",
}

# The state machines run in Python workers; ship their code with the query so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(stateful)
cloudpickle.register_pickle_by_value(control)
KEY = ["run_id", "seq"]


def _arriving(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SIGNALS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def read_signals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The signal files of ``source_dir`` as a stream, with the event-time watermark."""
    return _arriving(spark, source_dir, files_per_batch).withWatermark("ts", LATENESS)


def finish(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, with the settings that per-run state needs, and wait until its input is used up."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


def _run_to_end(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    writer = df.writeStream.format("parquet").option("path", sink)
    finish(df.sparkSession, writer.partitionBy(*partition_by) if partition_by else writer, checkpoint)


def ingest_signals(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append distinct signal rows to a table partitioned by UTC date of ``ts``.

    Repeats of a (run_id, seq) are dropped within the watermark, whether they
    come in one micro-batch or several.
    """
    stream = read_signals(spark, source_dir, files_per_batch).filter(F.col("kind") != stateful.END_KIND)
    distinct = stream.dropDuplicatesWithinWatermark(KEY).withColumn("ts_date", utc_date("ts"))
    _run_to_end(distinct, sink, checkpoint, ["ts_date"])
    return spark.read.schema(SIGNALS_SCHEMA).parquet(sink).select(*SIGNALS_SCHEMA.fieldNames())


def ir_features(
    spark: SparkSession, source_dir: str, runs: DataFrame, devices: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Calibrated right IR distance per distinct IR sample, without per-run state."""
    stream = read_signals(spark, source_dir, files_per_batch).filter(is_ir_sample("kind", "sensors"))
    reading = mean_reading(channel("sensors", "right"), second_reading())
    # Repeats are dropped among the readings alone, so that whole rows aren't shuffled.
    distinct = stream.select("run_id", "seq", "ts", reading.alias("reading")).dropDuplicatesWithinWatermark(KEY)
    # Every micro-batch joins the robots' calibration, so it is worked out once.
    calibrated = materialize(
        distinct_runs(runs).select("run_id", "device_id").join(devices.select("device_id", "ir_a", "ir_b"), "device_id")
    )
    out = (
        distinct.join(calibrated, "run_id")
        .select(
            "run_id", "seq", "device_id", "reading",
            ir_to_distance("reading", F.col("ir_a"), F.col("ir_b")).alias("distance_cm"),
        )
    )
    _run_to_end(out, sink, checkpoint)
    return spark.read.parquet(sink)


def _rows(signals: DataFrame, *columns: Column) -> DataFrame:
    """What every machine needs of a row, and its own columns; flags are never null."""
    return signals.select("run_id", "seq", F.unix_micros("ts").alias("t_us"), (F.col("kind") == stateful.END_KIND).alias("ended"), *columns)


def _right_bump() -> Column:
    return F.coalesce((F.col("kind") == "bump") & F.col("bump_side").isin("right", "both"), F.lit(False)).alias("right_bump")


def _reading() -> Column:
    return F.when(is_ir_sample("kind", "sensors"), channel("sensors", "right")).cast("double").alias("reading")


def _mission_rows(signals: DataFrame, *columns: Column) -> DataFrame:
    kind = F.col("kind")
    event = F.when(kind == "button", stateful.BUTTON).when(kind == "bump", stateful.BUMP).otherwise(stateful.TICK)
    return _rows(signals.filter(kind.isin("button", "bump", "ir", stateful.END_KIND)), event.alias("event"), *columns)


def _snapshot_rows(signals: DataFrame) -> DataFrame:
    pose = zip(default_pose("x_mm", "y_mm", "heading_deg"), ("x_mm", "y_mm", "heading_deg"), strict=True)
    posed = (F.col("kind") == "pose").alias("posed")
    limit = F.col("limit_s").cast("double").alias("limit_s")
    return _rows(signals, _right_bump(), _reading(), posed, limit, *[c.cast("double").alias(name) for c, name in pose])


def _applied(rows: DataFrame, make, out_schema: str) -> DataFrame:
    """The rows that a machine of each run gives, in the run's order.

    Rows are packed before they are shuffled, so that the state functions get a few
    arrays for each run and not millions of single rows.
    """
    columns = [f.split(" ")[0] for f in out_schema.split(", ")]
    packed = rows.mapInArrow(stateful.packed, stateful.PACKED_SCHEMA)
    timed = packed.select("run_id", "slice", "rows", F.timestamp_micros("t_us").alias("ts")).withWatermark("ts", LATENESS)
    return timed.groupBy("run_id").transformWithStateInPandas(
        stateful.RunProcessor(make, columns), out_schema, "Append", "EventTime"
    )


def _run_machine(rows: DataFrame, make, out_schema: str, sink: str, checkpoint: str) -> None:
    out = _applied(rows, make, out_schema)
    if "_t" in out.columns:
        out = out.withColumn("ts", F.timestamp_micros("_t")).drop("_t")
    _run_to_end(out, sink, checkpoint)


def _with_runs(stream: DataFrame, runs: DataFrame, program: str) -> DataFrame:
    """The signals of one program's runs. End rows of other runs stay, because they move the watermark too."""
    r = distinct_runs(runs).filter(F.col("program") == program).select("run_id", "program", "limit_s")
    return stream.join(r, "run_id", "left").filter(F.col("program").isNotNull() | (F.col("kind") == stateful.END_KIND))


DOORS_IR_SCHEMA = "run_id bigint, door_no bigint, seq bigint, _t bigint, reading double, score double"
COLLISION_SCHEMA = "run_id bigint, seq bigint, _t bigint, bump_side string, door_no bigint, new_door boolean"
PHASES_SCHEMA = "run_id bigint, seq bigint, _t bigint, side string, phase string, doors bigint, overshoot boolean"
PID_SCHEMA = (
    "run_id bigint, seq bigint, side string, distance_cm double, error double, integral double, raw_u double, "
    "correction double, left_speed double, right_speed double"
)
SNAPSHOT_SCHEMA = (
    "run_id bigint, k bigint, last_k bigint, bumps bigint, doors bigint, distance double, ir double, "
    "x_mm double, y_mm double, heading_deg double"
)


def doors_ir(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """IR doors per run, with the batch detector's rules, state kept per run."""
    rows = _rows(_arriving(spark, source_dir, files_per_batch), _right_bump(), _reading())
    needed = rows.filter(F.col("ended") | F.col("right_bump") | F.col("reading").isNotNull())
    _run_machine(needed, stateful.IrDoors, DOORS_IR_SCHEMA, sink, checkpoint)
    return spark.read.parquet(sink).select("run_id", "door_no", "seq", "ts", "reading", "score")


def collision_doors(spark: SparkSession, source_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Collision doors per run with the 20 s rule, state kept per run."""
    collisions = _arriving(spark, source_dir, files_per_batch).filter(F.col("kind").isin("bump", stateful.END_KIND))
    _run_machine(_rows(collisions, F.col("bump_side")), stateful.CollisionDoors, COLLISION_SCHEMA, sink, checkpoint)
    return spark.read.parquet(sink).select("run_id", "seq", "ts", "bump_side", "door_no", "new_door")


def mission_phases(
    spark: SparkSession, source_dir: str, runs: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Side, phase and doors of every mission tick, state kept per run."""
    stream = _with_runs(_arriving(spark, source_dir, files_per_batch), runs, "wall_follower")
    _run_machine(_mission_rows(stream), stateful.Mission, PHASES_SCHEMA, sink, checkpoint)
    return spark.read.parquet(sink).select("run_id", "seq", "ts", "side", "phase", "doors", "overshoot")


def pid_trace(
    spark: SparkSession, source_dir: str, runs: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """PID steering of active wall-following ticks, integral and error kept per run and side."""
    stream = _with_runs(_arriving(spark, source_dir, files_per_batch), runs, "wall_follower")
    readings = [
        channel(sensors, side).cast("double").alias(f"r_{side}{number}")
        for side in ("right", "left")
        for number, sensors in enumerate(("sensors", "sensors2"), 1)
    ]
    _run_machine(_mission_rows(stream, *readings), lambda run_id: stateful.Mission(run_id, pid=True), PID_SCHEMA, sink, checkpoint)
    return spark.read.parquet(sink)


def _each_snapshot(alike: DataFrame) -> DataFrame:
    """One row for each of the snapshots ``k`` to ``last_k``; ``first`` marks the one at which their state began.

    They are spread over the cluster first, since a single run can have most of them.
    """
    spread = alike.repartition(alike.sparkSession.sparkContext.defaultParallelism, "run_id", "k")
    each = spread.withColumn("first_k", F.col("k")).withColumn("k", F.explode(F.sequence("k", "last_k")))
    return each.withColumn("first", F.col("k") == F.col("first_k")).drop("first_k", "last_k")


def _snapshots(signals: DataFrame) -> DataFrame:
    each = _each_snapshot(_applied(_snapshot_rows(signals), stateful.Snapshots, SNAPSHOT_SCHEMA))
    return each.select("run_id", "k", (F.col("k") * 0.5).alias("time_s"), *SNAPSHOT_COLUMNS[3:])


def snapshots(
    spark: SparkSession, source_dir: str, runs: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Half-second snapshots of collector runs, empty intervals included."""
    _run_to_end(_snapshots(_with_runs(_arriving(spark, source_dir, files_per_batch), runs, "collector")), sink, checkpoint)
    return spark.read.parquet(sink)


BELIEFS_SCHEMA = "run_id bigint, k bigint, last_k bigint, door boolean, bump_inc bigint, distance double, ir double, passed boolean"


def belief_map(
    spark: SparkSession, source_dir: str, runs: DataFrame, features: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The robot's two questions, answered live: did it just pass a door, and how far is the wall?

    One row per usable half-second snapshot of a collection run, with the door
    posterior and wall belief of the model learned from ``features``. Door onsets
    wait in the run's state until the robot is 10 cm beyond them.
    """
    joint = cpt.joint_counts(features)
    tables = cpt.cpt_bumps_given_door(joint), cpt.cpt_wall_given_ir_door(joint), cpt.door_prior(joint)
    # Every micro-batch joins these, so they are worked out once.
    posteriors, walls = materialize(inference.door_posterior_table(*tables)), materialize(inference.wall_belief_table(*tables))
    behind, units = round(PASSED_BEHIND_MM * PATH_UNITS_PER_MM), PATH_UNITS_PER_MM
    stream = _snapshot_rows(_with_runs(_arriving(spark, source_dir, files_per_batch), runs, "collector"))
    known = _each_snapshot(_applied(stream, lambda run_id: stateful.Beliefs(run_id, behind, units), BELIEFS_SCHEMA))
    new_bumps = F.when(F.col("first"), F.col("bump_inc")).otherwise(0)
    known = known.withColumns({"door": F.expr("first AND door"), "bump_inc": new_bumps, "passed": F.expr("first AND passed")})
    scored = inference.with_beliefs(bin_features(known), posteriors, walls)
    _run_to_end(scored.select("run_id", "k", "p_door", "passed", *inference.BELIEF_COLUMNS), sink, checkpoint)
    return spark.read.parquet(sink)


def telemetry_log(
    spark: SparkSession, source_dir: str, runs: DataFrame, folder: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """The robot's CSV log of each collection run, kept up to date while runs go on: run_id, line_no, text.

    Each micro-batch keeps its lines in ``folder``/lines under its own number and
    then writes the files of its runs anew from all their lines, one file per run
    in ``folder``/logs. A micro-batch that is repeated after a stop replaces what it
    wrote, so no line is lost or there twice. Lines are kept by the day on which
    their run started, so old runs are not read again.
    """
    days = materialize(distinct_runs(runs).select("run_id", utc_date("started_at").alias("day")))

    def write(batch: DataFrame, number: int) -> None:
        kept = f"{folder}/lines"
        new = telemetry_log_lines(batch.persist()).join(days, "run_id").withColumn("batch", F.lit(number))
        # A few files for each day, not one from every task.
        new = new.repartition("day", F.pmod("run_id", F.lit(8)))
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(kept)
        batch.unpersist()
        session = batch.sparkSession
        written = session.read.schema("run_id bigint, line_no bigint, text string, day date, batch bigint").parquet(kept)
        own = written.where(F.col("batch") == number)
        touched = [row["day"] for row in own.select("day").distinct().collect()]
        lines = written.where(F.col("day").isin(touched) & (F.col("batch") <= number)) if touched else own
        lines = lines.join(own.select("run_id").distinct(), "run_id", "left_semi").dropDuplicates(["run_id", "line_no"])
        write_telemetry_logs(lines, f"{folder}/logs", replace=True)

    stream = _with_runs(_arriving(spark, source_dir, files_per_batch), runs, "collector")
    finish(spark, _snapshots(stream).writeStream.foreachBatch(write), checkpoint)
    return read_lines(spark, f"{folder}/logs").select(F.col("path").cast("long").alias("run_id"), "line_no", "text")
