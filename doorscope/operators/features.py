"""Model features from the cleaned telemetry log.

Cumulative counters are differenced per run along ``seq``: a door onset is a
rise of the door counter since the previous kept row, and the bump increment
is the rise of the bump counter (falls after a device reset give 0). Readings
are binned into the model's categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorscope.functions.categories import bump_category, ir_category, wall_category
from doorscope.operators.cleaning import kept_rows
from doorscope.operators.ordered import BUCKET, previous, seq_bucket
from doorscope.sources.tables import distinct_telemetry

FEATURE_COLUMNS = [
    "run_id",
    "seq",
    "time_s",
    "distance",
    "ir",
    "x_mm",
    "y_mm",
    "heading_deg",
    "door",
    "bump_inc",
    "bump_cat",
    "wall_cat",
    "ir_cat",
]


def door_onsets_and_increments(kept: DataFrame, key: str = "run_id") -> DataFrame:
    """Add ``door`` and ``bump_inc`` by differencing counters along ``seq``.

    ``kept`` must already be cleaned and carry the bucket column.
    """
    diffed = previous(
        kept, [key], ["seq"], {"_prev_bumps": F.col("bumps"), "_prev_doors": F.col("doors")}
    )
    return (
        diffed.withColumn(
            "door", F.coalesce(F.col("doors") - F.col("_prev_doors") > 0, F.lit(False))
        )
        .withColumn(
            "bump_inc",
            F.greatest(F.coalesce(F.col("bumps") - F.col("_prev_bumps"), F.lit(0)), F.lit(0)).cast(
                "long"
            ),
        )
        .drop("_prev_bumps", "_prev_doors")
    )


def bin_features(df: DataFrame) -> DataFrame:
    """Add the bump, wall and IR categories."""
    return (
        df.withColumn("bump_cat", bump_category("bump_inc"))
        .withColumn("wall_cat", wall_category("distance"))
        .withColumn("ir_cat", ir_category("ir"))
    )


def features_from_kept(kept: DataFrame, key: str = "run_id") -> DataFrame:
    """Features from cleaned rows that carry the bucket column (bucket kept)."""
    return bin_features(door_onsets_and_increments(kept, key))


def telemetry_features(telemetry: DataFrame) -> DataFrame:
    """One feature row per kept (run_id, seq) of a telemetry table."""
    kept = kept_rows(distinct_telemetry(telemetry))
    return features_from_kept(kept).select(*FEATURE_COLUMNS)


def features_of_log_rows(rows: DataFrame, key: str) -> DataFrame:
    """Features of parsed log rows keyed by ``key`` (for example a file path).

    ``rows`` must hold one row per (key, seq) with the telemetry columns.
    """
    staged = rows.withColumn(BUCKET, seq_bucket("seq"))
    return features_from_kept(kept_rows(staged), key).drop(BUCKET)
