"""Cleaning of the telemetry log before any differencing.

Rows are dropped before counters are differenced, so the change across a
dropped row lands on the next kept row, as the learner does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorscope.functions.categories import is_number
from doorscope.functions.ir import usable
from doorscope.operators.ordered import previous
from doorscope.sources.tables import distinct_telemetry, drop_bucket


def valid_ir(ir: str = "ir") -> Column:
    """IR is usable: non-null, not NaN, at least 0 (zero stays)."""
    return F.coalesce(usable(ir), F.lit(False))


def complete_readings() -> Column:
    """Bumps, doors and distance are all present; pose may be missing."""
    return F.col("bumps").isNotNull() & F.col("doors").isNotNull() & F.coalesce(
        is_number("distance"), F.lit(False)
    )


def drop_invalid_ir(df: DataFrame, ir: str = "ir") -> DataFrame:
    """Keep rows whose IR reading is usable; null and NaN readings go."""
    return df.filter(valid_ir(ir))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing bumps, doors or distance."""
    return df.filter(complete_readings())


def kept_rows(distinct: DataFrame) -> DataFrame:
    """Apply both cleaning filters to distinct telemetry rows (bucket kept)."""
    return drop_incomplete(drop_invalid_ir(distinct))


def clean_telemetry(telemetry: DataFrame) -> DataFrame:
    """Distinct telemetry rows with usable IR and complete key readings."""
    return drop_bucket(kept_rows(distinct_telemetry(telemetry)))


def cleaning_report(telemetry: DataFrame) -> DataFrame:
    """One row: distinct rows, rows with invalid IR, then missing readings, kept.

    A null IR reading counts as invalid, never as missing.
    """
    distinct = telemetry.dropDuplicates(["run_id", "seq"])
    invalid = ~valid_ir()
    missing = valid_ir() & ~complete_readings()
    return distinct.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(invalid).alias("invalid_ir"),
        F.count_if(missing).alias("missing"),
    ).withColumn("kept", F.col("rows") - F.col("invalid_ir") - F.col("missing")).select(
        *[F.col(c).cast("long").alias(c) for c in ["rows", "invalid_ir", "missing", "kept"]]
    )


def run_quality_report(telemetry: DataFrame) -> DataFrame:
    """Per run: raw rows, repeats, invalid IR, missing readings, kept rows, counter falls.

    A counter fall is a kept row whose bumps or doors is lower than on the
    previous kept row of the run (a device reset).
    """
    raw = telemetry.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = distinct_telemetry(telemetry)
    per_run = distinct.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(~valid_ir()).alias("invalid_ir"),
        F.count_if(valid_ir() & ~complete_readings()).alias("missing"),
    )
    kept = previous(
        kept_rows(distinct),
        ["run_id"],
        ["seq"],
        {"prev_bumps": F.col("bumps"), "prev_doors": F.col("doors")},
    )
    falls = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(
            (F.col("bumps") < F.col("prev_bumps")) | (F.col("doors") < F.col("prev_doors"))
        ).alias("counter_falls"),
    )
    return (
        raw.join(per_run, "run_id", "left")
        .join(falls, "run_id", "left")
        .select(
            "run_id",
            F.col("raw_rows").cast("long").alias("raw_rows"),
            (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("repeated"),
            F.col("invalid_ir").cast("long").alias("invalid_ir"),
            F.col("missing").cast("long").alias("missing"),
            F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
            F.coalesce(F.col("counter_falls"), F.lit(0)).cast("long").alias("counter_falls"),
        )
    )
