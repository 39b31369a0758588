"""Learning the model's conditional probability tables (CPTs).

Everything is derived from one joint count over (door, bump, IR, wall)
categories: at most 96 cells per model, computed with partial aggregation, so
the shuffle is tiny whatever the input size. Unseen combinations are added
from the declared domains with an ``explode`` of a literal array (no join
against the data). The tables are then small arithmetic over those counts.

``by`` columns learn one model per group (run, surface, device) in the same
pass; the default pools every run after each run was differenced on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorscope.schemas import (
    BUMP_LABELS,
    DOOR_CELL_DEFAULT,
    DOOR_VALUES,
    IR_LABELS,
    MODEL_BUMPS,
    MODEL_DOOR,
    MODEL_PRIOR,
    MODEL_WALL,
    WALL_LABELS,
)

CELL_COLUMNS = ["door", "bump_cat", "ir_cat", "wall_cat"]


def _domain() -> Column:
    """The 96 declared (door, bump, IR, wall) cells as a literal array of structs."""
    return F.array(
        *[
            F.struct(
                F.lit(d).alias("door"),
                F.lit(b).alias("bump_cat"),
                F.lit(i).alias("ir_cat"),
                F.lit(w).alias("wall_cat"),
            )
            for d, b, i, w in product(DOOR_VALUES, BUMP_LABELS, IR_LABELS, WALL_LABELS)
        ]
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null matches null (a null group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def joint_counts(
    features: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Rows per (by..., door, bump_cat, ir_cat, wall_cat), every declared cell present.

    ``groups`` lists the groups, each once; by default they are those with at least
    one feature row. With no ``by`` there is one group even when there are no
    rows, so every cell has ``n = 0``.
    """
    by = list(by)
    counts = features.groupBy(*by, *CELL_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("n"))
    if groups is None and by:
        groups = counts.select(*by).distinct()
    elif groups is None:
        groups = features.sparkSession.range(1).select()
    cells = groups.select(*by, F.inline(_domain()))
    joined = _null_safe_join(cells, counts, [*by, *CELL_COLUMNS], "left")
    return joined.select(*by, *CELL_COLUMNS, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def _conditional(
    joint: DataFrame, by: Sequence[str], parents: list[str], child: str
) -> DataFrame:
    """Counts of ``child`` per parent combination, with the parent total ``n``."""
    by = list(by)
    cnt = joint.groupBy(*by, *parents, child).agg(F.sum("n").cast("long").alias("count"))
    parent_w = Window.partitionBy(*by, *parents)
    return cnt.withColumn("n", F.sum("count").over(parent_w).cast("long"))


def laplace(count: Column, n: Column, k: int, alpha: float = 1.0) -> Column:
    """``(count + alpha) / (n + alpha * k)``; 1/k for an unseen parent."""
    return (count + F.lit(alpha)) / (n + F.lit(alpha * k))


def cpt_bumps_given_door(joint: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Laplace-smoothed P(bump_cat | door): 2 x 4 cells per group."""
    t = _conditional(joint, by, ["door"], "bump_cat")
    return t.select(*by, "door", "bump_cat", "n", "count", laplace(F.col("count"), F.col("n"), len(BUMP_LABELS)).alias("p"))


def cpt_bumps_frequency_smoothed(joint: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Variant bump table adding one to proportions: ``(count/n + 1) / (1 + K)``.

    It stays between 1/(1+K) and 2/(1+K) at any sample size; an unseen parent
    gives 1/K each.
    """
    k = len(BUMP_LABELS)
    t = _conditional(joint, by, ["door"], "bump_cat")
    p = F.when(F.col("n") == 0, F.lit(1.0 / k)).otherwise(
        (F.col("count") / F.col("n") + F.lit(1.0)) / F.lit(1.0 + k)
    )
    return t.select(*by, "door", "bump_cat", "n", "count", p.alias("p"))


def cpt_wall_given_ir_door(joint: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Laplace-smoothed P(wall_cat | ir_cat, door): 3 x 2 x 4 cells per group."""
    t = _conditional(joint, by, ["ir_cat", "door"], "wall_cat")
    return t.select(*by, "ir_cat", "door", "wall_cat", "n", "count", laplace(F.col("count"), F.col("n"), len(WALL_LABELS)).alias("p"))


def conditional_frequencies(joint: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unsmoothed P(wall_cat | ir_cat, door); null where the parent has no rows."""
    t = _conditional(joint, by, ["ir_cat", "door"], "wall_cat")
    return t.select(
        *by, "ir_cat", "door", "wall_cat", "n", "count",
        F.try_divide(F.col("count").cast("double"), F.col("n").cast("double")).alias("freq"),
    )


def cpt_door_given_bumps_wall(
    joint: DataFrame, by: Sequence[str] = (), default: float = DOOR_CELL_DEFAULT
) -> DataFrame:
    """Unsmoothed door-onset rate per (bump_cat, wall_cat); ``default`` when unseen.

    A seen cell without doors gives 0.0.
    """
    by = list(by)
    t = joint.groupBy(*by, "bump_cat", "wall_cat").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("door"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("doors"),
    )
    p = F.when(F.col("rows") == 0, F.lit(default)).otherwise(F.col("doors") / F.col("rows"))
    return t.select(*by, "bump_cat", "wall_cat", "rows", "doors", p.alias("p"))


def door_prior(joint: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows that are door onsets, unsmoothed; null without rows."""
    by = list(by)
    t = joint.groupBy(*by).agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("door"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("onsets"),
    )
    return t.select(
        *by, "rows", "onsets",
        F.try_divide(F.col("onsets").cast("double"), F.col("rows").cast("double")).alias("prior"),
    )


def _door_label(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col, F.lit("True")).otherwise(F.lit("False"))


def learn_cpts(
    joint: DataFrame, by: Sequence[str] = (), smoothing: str = "counts"
) -> DataFrame:
    """The whole model as one long table of 49 rows per group.

    Columns: by..., model, parent1, parent2, child, n, count, p (unrounded).
    ``smoothing='proportions'`` swaps in the variant bump table.
    """
    by = list(by)
    if smoothing == "counts":
        bumps = cpt_bumps_given_door(joint, by)
    elif smoothing == "proportions":
        bumps = cpt_bumps_frequency_smoothed(joint, by)
    else:
        raise ValueError(f"unknown smoothing {smoothing!r}")
    null = F.lit(None).cast("string")
    parts = [
        bumps.select(
            *by, F.lit(MODEL_BUMPS).alias("model"), _door_label("door").alias("parent1"),
            null.alias("parent2"), F.col("bump_cat").alias("child"), "n", "count", "p",
        ),
        cpt_wall_given_ir_door(joint, by).select(
            *by, F.lit(MODEL_WALL).alias("model"), F.col("ir_cat").alias("parent1"),
            _door_label("door").alias("parent2"), F.col("wall_cat").alias("child"), "n", "count", "p",
        ),
        cpt_door_given_bumps_wall(joint, by).select(
            *by, F.lit(MODEL_DOOR).alias("model"), F.col("bump_cat").alias("parent1"),
            F.col("wall_cat").alias("parent2"), F.lit("True").alias("child"),
            F.col("rows").alias("n"), F.col("doors").alias("count"), "p",
        ),
        door_prior(joint, by).select(
            *by, F.lit(MODEL_PRIOR).alias("model"), null.alias("parent1"), null.alias("parent2"),
            F.lit("True").alias("child"), F.col("rows").alias("n"), F.col("onsets").alias("count"),
            F.col("prior").alias("p"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
