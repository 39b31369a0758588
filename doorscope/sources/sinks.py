"""Writing CPT files, CSV exports and partitioned tables.

The CPT files keep the layout the robot loads: the bump and wall tables wide
(parents first, one column per child value in declared order) and the door
table long. Probabilities are rounded to 2 decimals for the files only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorscope.functions.categories import round_half_even
from doorscope.schemas import (
    BUMP_CPT_FILE,
    BUMP_CPT_HEADER,
    BUMP_LABELS,
    DOOR_CPT_FILE,
    DOOR_CPT_HEADER,
    IR_LABELS,
    MODEL_BUMPS,
    MODEL_DOOR,
    MODEL_WALL,
    WALL_CPT_FILE,
    WALL_CPT_HEADER,
    WALL_LABELS,
)

CPT_FILES = [BUMP_CPT_FILE, WALL_CPT_FILE, DOOR_CPT_FILE]


def _position(col: Column, labels: list[str]) -> Column:
    """Zero-based position of a label in its declared domain."""
    return F.array_position(F.array(*[F.lit(v) for v in labels]), col) - 1


def _shortest(p: Column) -> Column:
    """A probability rounded to 2 decimals in shortest form (0.1, 0.25, 1.0)."""
    return round_half_even(p, 2).cast("string")


def _wide_rows(cells: DataFrame, file: str, line: Column, key: Column) -> DataFrame:
    """One text line per parent row: key fields then values in child order."""
    return cells.groupBy(F.lit(file).alias("file"), line.alias("line_no"), key.alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("_ci", "_v"))).alias("_vals")
    ).select(
        "file",
        "line_no",
        F.concat_ws(",", "_key", F.array_join(F.transform("_vals", lambda x: x["_v"]), ",")).alias("text"),
    )


def cpt_file_lines(model: DataFrame) -> DataFrame:
    """Lines of the three CPT files from the long model table (file, line_no, text).

    Line 1 of each file is its header; rows follow in declared order.
    """
    spark = model.sparkSession
    headers = spark.createDataFrame(
        [
            (BUMP_CPT_FILE, 1, ",".join(BUMP_CPT_HEADER)),
            (WALL_CPT_FILE, 1, ",".join(WALL_CPT_HEADER)),
            (DOOR_CPT_FILE, 1, ",".join(DOOR_CPT_HEADER)),
        ],
        "file string, line_no long, text string",
    )
    door_index = F.when(F.col("_door") == "True", F.lit(1)).otherwise(F.lit(0))
    bumps = model.filter(F.col("model") == MODEL_BUMPS).select(
        F.col("parent1").alias("_door"), _position(F.col("child"), BUMP_LABELS).alias("_ci"), _shortest(F.col("p")).alias("_v")
    )
    bump_lines = _wide_rows(bumps, BUMP_CPT_FILE, (F.lit(2) + door_index).cast("long"), F.col("_door"))
    walls = model.filter(F.col("model") == MODEL_WALL).select(
        F.col("parent1").alias("_ir"), F.col("parent2").alias("_door"),
        _position(F.col("child"), WALL_LABELS).alias("_ci"), _shortest(F.col("p")).alias("_v"),
    )
    wall_line = (F.lit(2) + _position(F.col("_ir"), IR_LABELS) * 2 + door_index).cast("long")
    wall_lines = _wide_rows(walls, WALL_CPT_FILE, wall_line, F.concat_ws(",", "_ir", "_door"))
    door_lines = model.filter(F.col("model") == MODEL_DOOR).select(
        F.lit(DOOR_CPT_FILE).alias("file"),
        (F.lit(2) + _position(F.col("parent1"), BUMP_LABELS) * len(WALL_LABELS) + _position(F.col("parent2"), WALL_LABELS)).cast("long").alias("line_no"),
        F.concat_ws(",", "parent1", "parent2", _shortest(F.col("p"))).alias("text"),
    )
    return headers.unionByName(bump_lines).unionByName(wall_lines).unionByName(door_lines)


def write_cpt_files(lines: DataFrame, out_dir: str) -> list[str]:
    """Write each CPT file as one CSV file under ``out_dir/<file name>/``.

    The line table is tiny (at most 17 lines per file), so each file is written
    from a single partition in line order.
    """
    paths = []
    for name in CPT_FILES:
        path = f"{out_dir.rstrip('/')}/{name}"
        (
            lines.filter(F.col("file") == name)
            .coalesce(1)
            .sortWithinPartitions("line_no")
            .select("text")
            .write.mode("error")
            .text(path)
        )
        paths.append(path)
    return paths


def replace_cpt_files(lines: DataFrame, out_dir: str) -> None:
    """Write the CPT files to ``out_dir/file=<file name>/``, in place of the former ones there."""
    in_order = lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "text")
    in_order.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").text(out_dir)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a DataFrame as CSV files with a header line."""
    df.write.mode("error").option("header", True).csv(path)
    return path


def utc_date(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def write_by_date(df: DataFrame, path: str, ts: str = "ts") -> str:
    """Write Parquet partitioned by the UTC date of ``ts`` (column ``ts_date``)."""
    dated = df.withColumn("ts_date", utc_date(ts))
    # Each date's rows go to a few tasks, so no task opens a file for every date.
    spread = F.pmod(F.unix_micros(ts), F.lit(16))
    dated.repartition("ts_date", spread).write.mode("error").partitionBy("ts_date").parquet(path)
    return path
