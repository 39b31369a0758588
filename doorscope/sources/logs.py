"""Ingesting uploaded CSV telemetry logs (one table row per uploaded text line).

A header is accepted when it has all 8 learner names (any order, extra
columns allowed), else when its first 8 names are the robot's display names
(extras such as Surface and Speed kept), else when it has exactly 8 columns,
which are then renamed by position; any other header is rejected. Data lines
must have exactly the header's field count; status messages, blank lines and
truncated lines are skipped. ``N/A``, empty and unparsable fields are null,
except ``nan`` in a decimal column, which is NaN. Of repeated uploads of a
path, only the latest (largest upload_id) counts.

Everything is column expressions over lines joined to their file's header,
so files of any number and size are parsed in parallel.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorscope.operators.ordered import BUCKET, materialize, scan, seq_bucket
from doorscope.schemas import DISPLAY_NAMES, LEARNER_NAMES, TELEMETRY_NAMES

VERDICT_NAMES = "names"
VERDICT_DISPLAY = "display"
VERDICT_POSITION = "position"
VERDICT_REJECTED = "rejected"

# Rows of one log that are written to one file of the table.
FILE_ROWS = 1_000_000

# Telemetry columns parsed as integers; the others are decimals.
COUNTER_COLUMNS = {"bumps", "doors"}

PARSED_COLUMNS = ["path", "seq", *TELEMETRY_NAMES, "surface", "speed"]


def clean_line(text: str | Column) -> Column:
    """A line without byte-order marks, carriage returns and outer blanks."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(col, "[\\uFEFF\\r]", ""))


def _names_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def header_verdicts(lines: DataFrame) -> DataFrame:
    """Per upload: path, header names, verdict and the field index of each column.

    ``_idx_<name>`` is the 1-based field position of each telemetry column,
    ``_idx_surface`` and ``_idx_speed`` that of the optional extras (null if absent).
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "upload_id", "path",
        F.transform(F.split(clean_line("text"), ",", -1), lambda x: F.trim(x)).alias("names"),
    )
    names = F.col("names")
    has_learner = F.forall(_names_array(LEARNER_NAMES), lambda n: F.array_contains(names, n))
    is_display = F.slice(names, 1, len(DISPLAY_NAMES)) == _names_array(DISPLAY_NAMES)
    verdict = (
        F.when(has_learner, F.lit(VERDICT_NAMES))
        .when(is_display, F.lit(VERDICT_DISPLAY))
        .when(F.size(names) == len(LEARNER_NAMES), F.lit(VERDICT_POSITION))
        .otherwise(F.lit(VERDICT_REJECTED))
    )
    out = headers.withColumn("verdict", verdict).withColumn("columns", F.size(names).cast("long"))
    for i, (learner, ours) in enumerate(zip(LEARNER_NAMES, TELEMETRY_NAMES)):
        by_name = F.array_position(names, learner)
        out = out.withColumn(
            f"_idx_{ours}",
            F.when(F.col("verdict") == VERDICT_NAMES, by_name).when(
                F.col("verdict").isin(VERDICT_DISPLAY, VERDICT_POSITION), F.lit(i + 1)
            ),
        )
    for extra, name in (("surface", "Surface"), ("speed", "Speed")):
        pos = F.array_position(names, name)
        out = out.withColumn(
            f"_idx_{extra}", F.when((F.col("verdict") != VERDICT_POSITION) & (pos > 0), pos)
        )
    return out


def latest_uploads(lines: DataFrame) -> DataFrame:
    """Lines of the latest upload of each path."""
    latest = lines.groupBy("path").agg(F.max("upload_id").alias("upload_id"))
    return lines.join(latest, ["path", "upload_id"], "left_semi")


def _field(fields: Column, idx: Column) -> Column:
    raw = F.trim(F.try_element_at(fields, idx.cast("int")))
    return F.when(~raw.isin("N/A", ""), raw)


def _decimal(value: Column) -> Column:
    return F.when(F.lower(value) == "nan", F.lit(float("nan"))).otherwise((value).try_cast("double"))


def classify_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines after the header with their fields and whether ingest parses them."""
    body = lines.filter(F.col("line_no") > 1).select(
        "upload_id", "line_no", F.split(clean_line("text"), ",", -1).alias("_fields")
    )
    joined = body.join(headers.drop("path"), "upload_id")
    parsed = (F.col("verdict") != VERDICT_REJECTED) & (F.size("_fields") == F.col("columns"))
    return joined.withColumn("is_data", parsed)


def parse_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse uploaded log lines into typed rows; also return rejected uploads.

    Returns ``(rows, rejected)``: rows with the columns of ``PARSED_COLUMNS``
    for the latest upload of each accepted path, and one row per rejected
    latest upload with its path and reason.
    """
    current = latest_uploads(lines)
    headers = header_verdicts(current)
    rejected = headers.filter(F.col("verdict") == VERDICT_REJECTED).select(
        "upload_id", "path", F.concat(F.lit("header not recognised: "), F.array_join("names", ",")).alias("reason")
    )
    classified = classify_lines(current, headers).filter("is_data").join(
        headers.select("upload_id", "path"), "upload_id"
    )
    fields = F.col("_fields")
    cols = []
    for name in TELEMETRY_NAMES:
        value = _field(fields, F.col(f"_idx_{name}"))
        typed = (value).try_cast("bigint") if name in COUNTER_COLUMNS else _decimal(value)
        cols.append(typed.alias(name))
    surface = F.when(F.col("_idx_surface").isNotNull(), _field(fields, F.col("_idx_surface")))
    speed = F.when(F.col("_idx_speed").isNotNull(), (_field(fields, F.col("_idx_speed"))).try_cast("bigint"))
    # The numbering writes its input once. With typed values there, no later step parses a line again.
    staged = classified.select(
        "path", "line_no", *cols, surface.alias("surface"), speed.cast("long").alias("speed"), seq_bucket("line_no").alias(BUCKET)
    )
    numbered = scan(staged, ["path"], ["line_no"], sums={"seq": F.lit(1).cast("long")})
    rows = numbered.withColumn("seq", F.col("seq").cast("long")).select(*PARSED_COLUMNS)
    return rows, rejected


def header_check(lines: DataFrame) -> DataFrame:
    """Verdict of every upload's header with its data and skipped line counts."""
    headers = header_verdicts(lines)
    counts = classify_lines(lines, headers).groupBy("upload_id").agg(
        F.count_if("is_data").alias("data_lines"), F.count_if(~F.col("is_data")).alias("skipped_lines")
    )
    return headers.join(counts, "upload_id", "left").select(
        "upload_id", "path", "verdict", "columns",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("skipped_lines", F.lit(0)).cast("long").alias("skipped_lines"),
    )


def write_parsed_logs(
    rows: DataFrame, rejected: DataFrame, uploads: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Write parsed rows partitioned by file and quarantine rejected uploads.

    Dynamic partition overwrite replaces only the files present in this batch,
    so a new upload of a path replaces its earlier rows and rerunning the same
    input leaves the table unchanged. ``uploads`` has the paths of all uploads in
    the batch. A path that is absent from one of the tables now gets a single row
    without a path there, if an earlier upload left rows of it.
    """
    spark = rows.sparkSession
    everything = uploads.select("path").distinct()
    # Writing takes a time for each file, not for each row, so small tasks must not be joined into few large ones.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(tasks, "path", seq_bucket("seq", FILE_ROWS))
    for df, path in ((spread, table_path), (rejected, quarantine_path)):
        marked = df.withColumn("file", F.col("path"))
        earlier = _earlier_files(spark, path)
        if earlier:
            absent = everything.join(df.select("path"), "path", "left_anti")
            gone = materialize(absent.join(earlier, F.col("path") == F.col("file"), "left_semi"))
            gone = gone.select(F.lit(None).cast("string").alias("path"), F.col("path").alias("file"))
            marked = marked.unionByName(gone, allowMissingColumns=True)
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)


def _earlier_files(spark: SparkSession, path: str) -> DataFrame | None:
    """The files that have rows in a table written by ``write_parsed_logs``; None if there is no table yet."""
    try:
        written = spark.read.schema("path string, file string").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return written.where(F.col("path").isNotNull()).select("file")


def read_parsed_logs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a table written by ``write_parsed_logs``."""
    return spark.read.schema(schema).parquet(path).where(F.col("path").isNotNull()).select(*schema.names)
