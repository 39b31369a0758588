"""Reading folders of text log files, whose lines have no number but their place in the file.

Spark splits large files, so a task sees only a block of one. Lines are numbered
within their block, the blocks' line counts are summed up per file, and each
line's number is its place in the block behind all earlier blocks. No task ever
holds a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorscope.operators.ordered import materialize
from doorscope.session import job_dir
from doorscope.sources import logs


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def file_name(location: Column, folder: str) -> Column:
    """A file's path below ``folder``.

    Spark writes a table's parts to folders named ``column=value``; a file there
    is named by the value of its own folder.
    """
    plain, above = _decoded(location), re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    below = F.substring(plain, F.instr(plain, above) + len(above), F.length(plain))
    value = F.regexp_extract(plain, "/[^/=]+=([^/]*)/[^/]*$", 1)
    return F.when(value != "", _decoded(value)).otherwise(below)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's files: upload_id (one number per file), path, line_no (from 1) and text.

    Lines end at a line feed; all other characters stay as they are.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    location, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    read = files.select(location.alias("file"), start.alias("block"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    # Numbers are given while reading, so the lines are written once with them.
    path = job_dir(spark, "log_folder_lines")
    read.write.parquet(path)
    read = spark.read.schema(read.schema).parquet(path)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        read.groupBy("file", "block")
        .agg(F.min("at").alias("first"), F.count("*").alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .withColumn("upload_id", F.min("first").over(Window.partitionBy("file")))
        .withColumn("path", file_name(F.col("file"), folder))
    )
    # Every use of the lines joins these few rows, so they are counted once.
    blocks = materialize(blocks)
    return read.join(blocks, ["file", "block"]).select(
        "upload_id", "path", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "text"
    )


def import_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Typed telemetry rows of a folder of log files, and the rejected files with the reason.

    Each file is one run. Headers, skipped lines and missing values follow
    ``logs.parse_logs``; ``seq`` numbers a file's data lines. A rejected file, or
    one that has only a header, gives no rows and doesn't stop the others.
    """
    rows, rejected = logs.parse_logs(read_lines(spark, folder))
    report = job_dir(spark, "rejected_logs")
    rejected.select("path", "reason").write.parquet(report)
    return rows, spark.read.schema("path string, reason string").parquet(report)
