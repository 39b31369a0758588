"""Reading saved or hand-tuned CPT files into the long model layout.

Files are stored one row per text line. Wide files (the bump and wall tables)
give one row per value column, with the key columns as parents and the column
header as child; the long door file gives parent1 = bump label, parent2 =
wall label and child ``True``. Door labels become ``True``/``False`` and IR
labels ``Low``/``Medium``/``High`` whatever their case or padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorscope.schemas import IR_LABELS, MODEL_BUMPS, MODEL_DOOR, MODEL_WALL


def _door_label(v: Column) -> Column:
    low = F.lower(v)
    return F.when(low == "true", F.lit("True")).when(low == "false", F.lit("False")).otherwise(v)


def _ir_label(v: Column) -> Column:
    out = v
    for label in reversed(IR_LABELS):
        out = F.when(F.lower(v) == label.lower(), F.lit(label)).otherwise(out)
    return out


def read_model_files(model_files: DataFrame) -> DataFrame:
    """Cells of every CPT file: path, model, parent1, parent2, child, p, row_total."""
    lines = model_files.dropDuplicates(["path", "line_no"]).select(
        "path", "line_no", F.transform(F.split("text", ",", -1), lambda x: F.trim(x)).alias("_f")
    )
    name = F.regexp_extract("path", r"([^/]+?)(\.csv)?$", 1)
    model = (
        F.when(name.contains(MODEL_WALL), F.lit(MODEL_WALL))
        .when(name.contains(MODEL_DOOR), F.lit(MODEL_DOOR))
        .when(name.contains(MODEL_BUMPS), F.lit(MODEL_BUMPS))
    )
    headers = lines.filter(F.col("line_no") == 1).select("path", F.col("_f").alias("_h"), model.alias("model"))
    body = lines.filter((F.col("line_no") > 1) & (F.array_join("_f", "") != "")).join(headers, "path")
    nkeys = (
        F.when(F.col("model") == MODEL_BUMPS, F.lit(1)).when(F.col("model") == MODEL_WALL, F.lit(2))
    )
    wide = body.filter(F.col("model").isin(MODEL_BUMPS, MODEL_WALL)).select(
        "path", "model", "_f", "_h", nkeys.alias("_k"),
        F.explode(F.sequence(nkeys + 1, F.size("_h"))).alias("_j"),
    )
    k1 = F.try_element_at("_f", F.lit(1))
    k2 = F.try_element_at("_f", F.lit(2))
    wide_cells = wide.select(
        "path", "model",
        F.when(F.col("model") == MODEL_BUMPS, _door_label(k1)).otherwise(_ir_label(k1)).alias("parent1"),
        F.when(F.col("model") == MODEL_WALL, _door_label(k2)).alias("parent2"),
        F.try_element_at("_h", F.col("_j")).alias("child"),
        (F.try_element_at("_f", F.col("_j"))).try_cast("double").alias("p"),
    )
    long_cells = body.filter(F.col("model") == MODEL_DOOR).select(
        "path", "model", k1.alias("parent1"), k2.alias("parent2"), F.lit("True").alias("child"),
        (F.try_element_at("_f", F.lit(3))).try_cast("double").alias("p"),
    )
    cells = wide_cells.unionByName(long_cells)
    parent_row = Window.partitionBy("path", "parent1", "parent2")
    return cells.withColumn("row_total", F.sum("p").over(parent_row))
