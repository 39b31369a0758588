"""The door model, kept current while robots upload their log files.

Only the uploads that a micro-batch brings lines of are parsed. What each adds to
the model is kept as counts of its feature rows, at most one row per cell, and the
model is made of the counts of every path's latest upload. So a new upload of a
path takes everything out that the path's earlier ones added, however old they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from doorscope.operators import cpt
from doorscope.operators.features import features_of_log_rows
from doorscope.operators.ordered import materialize
from doorscope.schemas import LOG_LINES_SCHEMA
from doorscope.sources import logs, sinks
from doorscope.sources.sinks import utc_date
from doorscope.streaming.jobs import finish

CELLS_SCHEMA = "door boolean, bump_cat string, ir_cat string, wall_cat string"
COUNTS_SCHEMA = f"path string, upload_id bigint, {CELLS_SCHEMA}, n bigint, batch bigint"


def upload_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each upload adds to the model, and the rejected uploads with the reason.

    Counts have one row per upload and cell with feature rows; an upload without
    any has a single row with ``n`` 0, as it still replaces earlier ones.
    """
    uploads = lines.groupBy("upload_id").agg(F.min("path").alias("path"))
    # Parsing keeps the latest upload of a path, so here every upload is a path of its own.
    rows, rejected = logs.parse_logs(lines.withColumn("path", F.col("upload_id").cast("string")))
    features = features_of_log_rows(rows, "path").withColumn("upload_id", F.col("path").cast("long"))
    counts = features.groupBy("upload_id", *cpt.CELL_COLUMNS).agg(F.count("*").alias("n"))
    every = uploads.join(counts, "upload_id", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return every, rejected.drop("path").join(uploads, "upload_id")


def model_of_counts(counts: DataFrame) -> DataFrame:
    """The whole model from the newest counts of every path's latest upload."""
    latest = counts.groupBy("path").agg(F.max(F.struct("upload_id", "batch")).alias("_l")).select("path", "_l.*")
    current = counts.where("n > 0").join(latest, ["path", "upload_id", "batch"], "left_semi")
    pooled = current.groupBy(*cpt.CELL_COLUMNS).agg(F.sum("n").alias("n"))
    no_rows = cpt.joint_counts(counts.sparkSession.createDataFrame([], CELLS_SCHEMA))
    return cpt.learn_cpts(materialize(no_rows.unionByName(pooled)))


def _write(df: DataFrame, path: str, *parts: str) -> None:
    """Write partitions in place of those that an earlier try of the same micro-batch left."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def learn_cpts(
    spark: SparkSession, source_dir: str, folder: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """The model learned from all log lines that have arrived in ``source_dir``.

    ``folder`` gets the kept lines and counts, the rejected uploads with the
    reason (``rejected``) and the three CPT files (``cpts``), which each
    micro-batch brings up to date. The lines of an upload may come in any order,
    more than once and in several micro-batches. They are kept by the day of the
    upload, which all of them name, so older days are not read again.
    """
    kept, counted = f"{folder}/lines", f"{folder}/counts"

    def learned(session: SparkSession) -> DataFrame:
        return model_of_counts(session.read.schema(COUNTS_SCHEMA).parquet(counted))

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        _write(batch.withColumn("day", utc_date("uploaded_at")).withColumn("batch", F.lit(number)), kept, "day", "batch")
        schema = StructType([*LOG_LINES_SCHEMA, StructField("day", DateType()), StructField("batch", LongType())])
        written = session.read.schema(schema).parquet(kept)
        own = written.where(F.col("batch") == number)
        touched = [row["day"] for row in own.select("day").distinct().collect()]
        if not touched:
            return
        lines = (
            written.where(F.col("day").isin(touched) & (F.col("batch") <= number))
            .join(own.select("upload_id").distinct(), "upload_id", "left_semi")
            .dropDuplicates(["upload_id", "line_no"])
        )
        counts, rejected = upload_counts(materialize(lines.select(*LOG_LINES_SCHEMA.fieldNames())))
        _write(counts.withColumn("batch", F.lit(number)), counted, "batch")
        # A rejected upload is reported once: with its header.
        headed = own.where("line_no = 1").select("upload_id").distinct()
        _write(rejected.join(headed, "upload_id").withColumn("batch", F.lit(number)), f"{folder}/rejected", "batch")
        sinks.replace_cpt_files(sinks.cpt_file_lines(learned(session)), f"{folder}/cpts")

    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    finish(spark, reader.parquet(source_dir).writeStream.foreachBatch(update), checkpoint)
    return learned(spark)
