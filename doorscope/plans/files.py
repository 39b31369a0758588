"""Jobs over uploaded log files and saved CPT files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.functions.categories import round_half_even
from doorscope.operators import cleaning, cpt, validation
from doorscope.operators.features import features_of_log_rows
from doorscope.operators.features import telemetry_features as _telemetry_features
from doorscope.schemas import LOG_LINES_SCHEMA, MODEL_BUMPS, MODEL_WALL
from doorscope.session import job_dir
from doorscope.sources import logs, sinks
from doorscope.sources.model_files import read_model_files as _read_model_files
from doorscope.sources.tables import load


def _log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/log_lines.parquet")


def ingest_telemetry_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry rows of every accepted uploaded log file.

    Writes the rows as a table partitioned by file (a new upload of a path
    replaces its rows) and quarantines rejected files with the reason.
    """
    lines = _log_lines(spark, data_dir)
    rows, rejected = logs.parse_logs(lines)
    base = job_dir(spark, "ingest_telemetry_logs", fresh=False)
    logs.write_parsed_logs(rows, rejected, lines, f"{base}/table", f"{base}/quarantine")
    written = logs.read_parsed_logs(spark, f"{base}/table", rows.schema)
    current = rows.select("path").distinct()
    return written.join(current, "path", "left_semi").select(*logs.PARSED_COLUMNS)


def log_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header verdict and data/skipped line counts of every upload."""
    return logs.header_check(_log_lines(spark, data_dir))


def learn_cpts_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learner's whole job from uploaded logs to the three CPT files.

    Validates or repairs headers, reports cleaning counts (written beside the
    CPT files), learns the model with each file as a run, and writes the files.
    """
    out = job_dir(spark, "learn_cpts_from_logs")
    rows, _rejected = logs.parse_logs(_log_lines(spark, data_dir))
    rows = rows.checkpoint()
    report = cleaning.cleaning_report(rows.withColumnRenamed("path", "run_id"))
    report.write.mode("error").parquet(f"{out}/cleaning_report")
    model = cpt.learn_cpts(cpt.joint_counts(features_of_log_rows(rows, "path")))
    sinks.write_cpt_files(sinks.cpt_file_lines(model), f"{out}/cpts")
    return model


def read_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved CPT files as one long table with each parent row's total."""
    return _read_model_files(load(spark, data_dir, "model_files"))


def normalize_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of saved wide CPT files scaled to total one and rounded to 2 places."""
    cells = read_model_files(spark, data_dir).filter(F.col("model").isin(MODEL_BUMPS, MODEL_WALL))
    p_norm = F.when(F.col("row_total") == 0, F.lit(0.0)).otherwise(F.col("p") / F.col("row_total"))
    return cells.select(
        "path", "model", "parent1", "parent2", "child", "p", p_norm.alias("p_norm"),
        round_half_even(p_norm, 2).alias("p2"),
    )


def model_file_vs_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the saved CPT files next to the model learned from telemetry."""
    saved = read_model_files(spark, data_dir).select("path", "model", "parent1", "parent2", "child", F.col("p").alias("saved"))
    learned = cpt.learn_cpts(cpt.joint_counts(_telemetry_features(load(spark, data_dir, "telemetry"))))
    files = saved.select("path", "model").distinct()
    expected = files.join(learned.select("model", "parent1", "parent2", "child", F.col("p").alias("learned")), "model")
    keys = ["path", "model", "parent1", "parent2", "child"]
    e = expected.alias("e")
    s = saved.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = e.join(s, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"e.{k}")).alias(k) for k in keys],
        F.col("s.saved").alias("saved"), F.col("e.learned").alias("learned"),
    )
    return out.withColumn("diff", F.col("saved") - F.col("learned"))


def score_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each saved CPT file predicts the fleet's logged rows."""
    features = _telemetry_features(load(spark, data_dir, "telemetry"))
    return validation.score_model_files(read_model_files(spark, data_dir), features)
