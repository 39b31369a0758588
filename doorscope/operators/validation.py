"""How well models answer for rows they were not learned from.

A model sees only a row's categories, so its error follows from the counts of
the 96 category cells. Each table is read once to count them; everything after
works on at most 96 rows a robot, however long the logs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorscope.operators.cpt import CELL_COLUMNS, joint_counts, laplace
from doorscope.schemas import BUMP_LABELS, DOOR_CELL_DEFAULT, MODEL_BUMPS, MODEL_DOOR, MODEL_WALL, WALL_LABELS


def _estimates() -> tuple[dict[str, Column], Column]:
    """Per cell: its squared error under each estimator, learned from the counts ``others`` of its robot's rows.

    The second value says whether there is anything to learn from.
    """

    def total(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("device_id", *keys))

    others = F.col("others")
    onsets = F.when(F.col("door"), others).otherwise(0)
    prior = F.try_divide(total(onsets), total(others))
    bumps = laplace(total(others, "door", "bump_cat"), total(others, "door"), len(BUMP_LABELS))
    wall = laplace(total(others, "ir_cat", "door", "wall_cat"), total(others, "ir_cat", "door"), len(WALL_LABELS))
    door_and_bumps = F.when(F.col("door"), prior).otherwise(1 - prior) * bumps
    y = F.col("door").cast("double")
    in_cell = total(others, "bump_cat", "wall_cat")
    rate = F.when(in_cell == 0, F.lit(DOOR_CELL_DEFAULT)).otherwise(F.try_divide(total(onsets, "bump_cat", "wall_cat"), in_cell))
    columns = {
        "prior": (prior - y) ** 2,
        "door_table": (rate - y) ** 2,
        "_wall": wall,
        "_door_and_bumps": door_and_bumps,
    }
    return columns, total(others) > 0


def belief_validation(features: DataFrame, devices: DataFrame) -> DataFrame:
    """Brier score of every estimator for each robot, by a model of all other robots' rows.

    ``devices`` has run_id and device_id; rows of other runs are left out. The
    model of all others is the total of the counts less the robot's own. Four
    estimators: the prior, the door table, the belief (door posterior) and the
    distribution over wall distances. ``brier`` is null without other rows.
    """
    own = joint_counts(features.join(devices.select("run_id", "device_id"), "run_id"), ["device_id"])
    everything = own.groupBy(*CELL_COLUMNS).agg(F.sum("n").alias("total"))
    cells = own.join(everything, CELL_COLUMNS).withColumn("others", F.col("total") - F.col("n")).repartition("device_id")
    estimates, learned = _estimates()
    evidence = Window.partitionBy("device_id", "bump_cat", "ir_cat", "wall_cat")
    terms = cells.select("*", learned.alias("_learned"), *[c.alias(name) for name, c in estimates.items()])
    joint = F.col("_wall") * F.col("_door_and_bumps")
    posterior = F.try_divide(F.sum(F.when(F.col("door"), joint).otherwise(0.0)).over(evidence), F.sum(joint).over(evidence))
    believed = terms.select(
        "*",
        ((posterior - F.col("door").cast("double")) ** 2).alias("belief"),
        F.try_divide(F.sum(joint).over(evidence), F.sum("_door_and_bumps").over(evidence)).alias("_p_wall"),
    )
    # The four categories' squares, each of which is there for both door values.
    squares = F.sum(F.col("_p_wall") ** 2).over(Window.partitionBy("device_id", "bump_cat", "ir_cat", "door"))
    errors = believed.select("*", (squares - 2 * F.col("_p_wall") + 1).alias("wall"))
    names = ["prior", "door_table", "belief", "wall"]
    rows = F.sum("n")
    scored = errors.groupBy("device_id").agg(
        rows.alias("rows"),
        F.sum(F.when(F.col("door"), F.col("n")).otherwise(0)).alias("onsets"),
        *[F.when(F.bool_and("_learned"), F.try_divide(F.sum(F.when(F.col("n") > 0, F.col("n") * F.col(c))), rows)).alias(c) for c in names],
    )
    return scored.unpivot(["device_id", "rows", "onsets"], names, "estimator", "brier").select(
        "device_id", "estimator", "rows", "onsets", "brier"
    )


def score_model_files(cells: DataFrame, features: DataFrame) -> DataFrame:
    """Brier score of each saved model file over all feature rows: path, model, rows, missing, brier.

    ``cells`` are the files' entries (see ``read_model_files``). A wide file's
    rows are scaled to total one; a category that only its header lacks has
    probability 0, and a whole missing row gives each category a quarter. A door
    file answers ``DOOR_CELL_DEFAULT`` for cells it lacks. ``missing`` counts the
    feature rows for which the file has no entry. Scores are null without rows.
    """
    door = F.when(F.col("door"), "True").otherwise("False")
    seen = joint_counts(features).select(
        "door",
        "n",
        F.inline(
            F.array(
                _question(MODEL_BUMPS, door, None, F.col("bump_cat")),
                _question(MODEL_WALL, F.col("ir_cat"), door, F.col("wall_cat")),
                _question(MODEL_DOOR, F.col("bump_cat"), F.col("wall_cat"), F.lit("True")),
            )
        ),
    )
    scaled = F.when(F.col("row_total") == 0, 0.0).otherwise(F.col("p") / F.col("row_total"))
    entries = (
        cells.where("p is not null")
        .groupBy("path", "parent1", "parent2", "child")
        .agg(F.max(F.when(F.col("model") == MODEL_DOOR, F.col("p")).otherwise(scaled)).alias("p"))
        .groupBy(F.col("path").alias("file"), F.col("parent1").alias("p1"), F.col("parent2").alias("p2"))
        .agg(F.map_from_entries(F.collect_list(F.struct("child", "p"))).alias("entry"))
    )
    same = (F.col("path") == F.col("file")) & F.col("parent1").eqNullSafe(F.col("p1")) & F.col("parent2").eqNullSafe(F.col("p2"))
    found = cells.select("path", "model").distinct().join(seen, "model").join(entries, same, "left")

    p = F.try_element_at("entry", "own")
    domain = F.when(F.col("model") == MODEL_BUMPS, F.array(*map(F.lit, BUMP_LABELS))).otherwise(F.array(*map(F.lit, WALL_LABELS)))
    squares = F.aggregate(
        domain,
        F.lit(0.0),
        lambda total, c: total + (_chance(c, domain) - (c == F.col("own")).cast("double")) ** 2,
    )
    of_door = (F.coalesce(p, F.lit(DOOR_CELL_DEFAULT)) - F.col("door").cast("double")) ** 2
    error = F.when(F.col("model") == MODEL_DOOR, of_door).otherwise(squares)
    return (
        found.groupBy("path", "model")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(p.isNull(), F.col("n")).otherwise(0)).alias("missing"),
            F.try_divide(F.sum(F.col("n") * error), F.sum("n")).alias("brier"),
        )
        .select("path", "model", "rows", "missing", "brier")
    )


def _question(model: str, parent1: Column, parent2: Column | None, own: Column) -> Column:
    """What a kind of file is asked about a row: the parents to look up and the row's own category."""
    second = F.lit(None).cast("string") if parent2 is None else parent2
    return F.struct(F.lit(model).alias("model"), parent1.alias("parent1"), second.alias("parent2"), own.alias("own"))


def _chance(category: Column, domain: Column) -> Column:
    """A category's probability in the file's row ``entry``; equal ones if the file lacks the row."""
    return F.when(F.col("entry").isNull(), 1 / F.size(domain)).otherwise(F.coalesce(F.try_element_at("entry", category), F.lit(0.0)))
