"""Scoring feature rows with the learned model.

The bump and wall tables form the network ``Door -> Bumps`` and
``(IR, Door) -> Wall``; the door table is a separate direct estimator. All
lookups are precomputed over the declared domains (12, 16 or 48 combinations),
so the join against the data is a broadcast of a table whose size is fixed by
the domains, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorscope.schemas import WALL_LABELS

BELIEF_COLUMNS = ["very_close", "close", "moderate", "far"]


def door_probability(features: DataFrame, door_cpt: DataFrame) -> DataFrame:
    """Each feature row's door probability from the door table (16 cells)."""
    table = door_cpt.select("bump_cat", "wall_cat", F.col("p").alias("p_door"))
    return features.join(F.broadcast(table), ["bump_cat", "wall_cat"], "left").select(
        "run_id", "seq", "bump_cat", "wall_cat", F.coalesce("p_door", F.lit(0.10)).alias("p_door")
    )


def door_marginal(prior: DataFrame) -> DataFrame:
    """Two rows (door, p_d): P(door = true) is the prior, P(false) its complement."""
    return prior.select(
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("door"), (1 - F.col("prior")).alias("p_d")),
                F.struct(F.lit(True).alias("door"), F.col("prior").alias("p_d")),
            )
        )
    )


def _door_given_bumps(bumps_cpt: DataFrame, prior: DataFrame) -> DataFrame:
    """P(door | bump_cat) from P(door) P(bump_cat | door), normalised over door."""
    joint = bumps_cpt.join(F.broadcast(door_marginal(prior)), "door").select(
        "door", "bump_cat", (F.col("p") * F.col("p_d")).alias("w")
    )
    total = F.sum("w").over(Window.partitionBy("bump_cat"))
    return joint.select("door", "bump_cat", (F.col("w") / total).alias("p_d_b"))


def wall_belief_table(bumps_cpt: DataFrame, wall_cpt: DataFrame, prior: DataFrame) -> DataFrame:
    """Belief over wall bins for each (bump_cat, ir_cat): 12 rows, 4 columns.

    belief(w) = sum over door of P(w | ir, door) P(door | bumps).
    """
    pdb = _door_given_bumps(bumps_cpt, prior)
    wall = wall_cpt.select("ir_cat", "door", "wall_cat", F.col("p").alias("p_w"))
    prod = pdb.join(wall, "door").groupBy("bump_cat", "ir_cat").pivot("wall_cat", WALL_LABELS).agg(
        F.sum(F.col("p_w") * F.col("p_d_b"))
    )
    return prod.select(
        "bump_cat", "ir_cat", *[F.col(f"`{w}`").alias(c) for w, c in zip(WALL_LABELS, BELIEF_COLUMNS)]
    )


def door_posterior_table(bumps_cpt: DataFrame, wall_cpt: DataFrame, prior: DataFrame) -> DataFrame:
    """P(door | bumps, ir, wall) for each of the 48 evidence combinations."""
    b = bumps_cpt.select("door", "bump_cat", F.col("p").alias("p_b"))
    w = wall_cpt.select("ir_cat", "door", "wall_cat", F.col("p").alias("p_w"))
    terms = b.join(w, "door").join(F.broadcast(door_marginal(prior)), "door").select(
        "door", "bump_cat", "ir_cat", "wall_cat", (F.col("p_d") * F.col("p_b") * F.col("p_w")).alias("t")
    )
    return terms.groupBy("bump_cat", "ir_cat", "wall_cat").agg(
        F.try_divide(F.sum(F.when(F.col("door"), F.col("t")).otherwise(F.lit(0.0))), F.sum("t")).alias("p_door")
    )


def wall_distance_belief(features: DataFrame, bumps_cpt: DataFrame, wall_cpt: DataFrame, prior: DataFrame) -> DataFrame:
    """Distribution over the four wall bins for each feature row."""
    table = wall_belief_table(bumps_cpt, wall_cpt, prior)
    return features.join(F.broadcast(table), ["bump_cat", "ir_cat"], "left").select(
        "run_id", "seq", *BELIEF_COLUMNS
    )


def with_beliefs(features: DataFrame, posteriors: DataFrame, walls: DataFrame) -> DataFrame:
    """Add the door posterior and the wall belief from their tables of 48 and 12 rows."""
    return features.join(F.broadcast(posteriors), ["bump_cat", "ir_cat", "wall_cat"], "left").join(
        F.broadcast(walls), ["bump_cat", "ir_cat"], "left"
    )


def belief_map(features: DataFrame, bumps_cpt: DataFrame, wall_cpt: DataFrame, prior: DataFrame) -> DataFrame:
    """Door posterior from bump, IR and wall evidence, with the wall belief."""
    post = door_posterior_table(bumps_cpt, wall_cpt, prior)
    walls = wall_belief_table(bumps_cpt, wall_cpt, prior)
    return with_beliefs(features, post, walls).select("run_id", "seq", "p_door", *BELIEF_COLUMNS)


def motion_cpt(features: DataFrame, child: str, labels: list[str], alpha: float = 1.0) -> DataFrame:
    """Laplace-smoothed P(child category | door) over the declared labels: 2 x K cells."""
    counts = features.groupBy("door", child).agg(F.count(F.lit(1)).alias("count"))
    cells = features.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("door"), F.lit(c).alias(child)) for d in (False, True) for c in labels]))
    )
    full = cells.join(counts, ["door", child], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    n = F.sum("count").over(Window.partitionBy("door"))
    return full.select("door", child, "count", ((F.col("count") + alpha) / (n + alpha * len(labels))).alias("p"))


def _by_door(table: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Spread a per-door value into ``<name>_f`` and ``<name>_t`` columns per key combination."""
    return table.groupBy(*keys).agg(
        F.max(F.when(~F.col("door"), F.col(value))).alias(f"{name}_f"),
        F.max(F.when(F.col("door"), F.col(value))).alias(f"{name}_t"),
    )


def belief_with_motion(
    features: DataFrame, bumps_cpt: DataFrame, wall_cpt: DataFrame, prior: DataFrame,
    speed_cpt: DataFrame, turn_cpt: DataFrame,
) -> DataFrame:
    """Door posterior and wall belief with speed and turn as further evidence of the door.

    Speed and turn are children of the door node, like bumps:
    P(door | b, ir, w, s, t) is proportional to P(door) P(b | door)
    P(w | ir, door) P(s | door) P(t | door), and the wall belief is
    sum over door of P(w | ir, door) P(door | b, s, t). Every table is fixed
    by the declared domains, so each is broadcast.
    """
    marg = door_marginal(prior)
    door_terms = (
        bumps_cpt.select("door", "bump_cat", F.col("p").alias("p_b"))
        .join(speed_cpt.select("door", "speed_cat", F.col("p").alias("p_s")), "door")
        .join(turn_cpt.select("door", "turn_cat", F.col("p").alias("p_t")), "door")
        .join(marg, "door")
        .select("door", "bump_cat", "speed_cat", "turn_cat", (F.col("p_d") * F.col("p_b") * F.col("p_s") * F.col("p_t")).alias("m"))
    )
    motion = _by_door(door_terms, ["bump_cat", "speed_cat", "turn_cat"], "m", "m")
    wall_rows = wall_cpt.select("ir_cat", "door", "wall_cat", F.col("p").alias("p_w"))
    seen_wall = _by_door(wall_rows, ["ir_cat", "wall_cat"], "p_w", "w")
    wall_by_ir = wall_rows.groupBy("ir_cat").pivot("wall_cat", WALL_LABELS).agg(
        F.max(F.when(~F.col("door"), F.col("p_w"))).alias("f"), F.max(F.when(F.col("door"), F.col("p_w"))).alias("t")
    )
    scored = (
        features.join(F.broadcast(motion), ["bump_cat", "speed_cat", "turn_cat"], "left")
        .join(F.broadcast(seen_wall), ["ir_cat", "wall_cat"], "left")
        .join(F.broadcast(wall_by_ir), ["ir_cat"], "left")
    )
    t_true = F.col("m_t") * F.col("w_t")
    t_false = F.col("m_f") * F.col("w_f")
    pd_t = F.try_divide(F.col("m_t"), F.col("m_t") + F.col("m_f"))
    beliefs = [
        (F.col(f"`{w}_t`") * pd_t + F.col(f"`{w}_f`") * (F.lit(1.0) - pd_t)).alias(c)
        for w, c in zip(WALL_LABELS, BELIEF_COLUMNS)
    ]
    return scored.select(
        "run_id", "seq", "speed_cat", "turn_cat",
        F.try_divide(t_true, t_true + t_false).alias("p_door"), *beliefs,
    )
