"""Fitting each robot's IR calibration to its own log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ir_calibration(cleaned: DataFrame, devices: DataFrame) -> DataFrame:
    """Least-squares line distance = (ir - ir_a) / ir_b per robot: device_id, rows, ir_a, ir_b, rmse.

    ``cleaned`` has run_id, ir and distance, ``devices`` run_id and device_id;
    rows of other runs are left out. Means and spreads are merged from partial
    sums, so a robot's rows never meet in one task. The constants and the error
    are null where no such line exists: all readings equal, all distances equal,
    or distances that neither rise nor fall with the reading.
    """
    fitted = cleaned.join(devices.select("run_id", "device_id"), "run_id").groupBy("device_id").agg(
        F.count("*").alias("rows"),
        F.avg("ir").alias("ir"),
        F.avg("distance").alias("distance"),
        F.var_pop("ir").alias("ir_spread"),
        F.var_pop("distance").alias("distance_spread"),
        F.covar_pop("ir", "distance").alias("common"),
        ((F.min("ir") < F.max("ir")) & (F.min("distance") < F.max("distance"))).alias("varied"),
    )
    ir_b = F.when(F.col("varied"), F.try_divide("ir_spread", "common"))
    left = F.col("distance_spread") - F.col("common") ** 2 / F.col("ir_spread")
    return fitted.withColumn("ir_b", ir_b).select(
        "device_id",
        "rows",
        (F.round(F.col("ir") - F.col("distance") * F.col("ir_b"), 2) + 0.0).alias("ir_a"),  # never a negative zero
        "ir_b",
        F.when(F.col("ir_b").isNotNull(), F.round(F.sqrt(F.greatest(left, F.lit(0.0))), 2)).alias("rmse"),
    )
