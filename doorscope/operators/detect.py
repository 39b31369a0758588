"""Door detectors and periodic sampling: cooldown folds over candidate events.

- IR doors: IR samples scoring at least 0.6 are candidates; the first is a
  door and each later one more than 5 s after the last *accepted* door is the
  next. At this threshold bump evidence changes the score, never the decision.
- Collision doors: a collision more than 20 s after the collision that started
  the current door starts the next one; the others belong to the current door.
- Front samples: the front channel is sampled at the first reading at least
  5 s after the previous sample, counting from the run's start; the grid drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorscope.functions.categories import is_number
from doorscope.functions.ir import channel, has_channels
from doorscope.operators.ordered import debounce
from doorscope.operators.signals import scored_samples, t_us
from doorscope.sources.tables import distinct_runs

IR_DOOR_COOLDOWN_US = 5_000_000
COLLISION_DOOR_COOLDOWN_US = 20_000_000
FRONT_SAMPLE_EVERY_US = 5_000_000


def detect_doors_ir(state: DataFrame, cooldown_us: int = IR_DOOR_COOLDOWN_US) -> DataFrame:
    """Accepted IR doors: run_id, door_no, seq, ts, reading, score (bucket kept)."""
    candidates = scored_samples(state).filter("candidate").withColumn("_t", t_us())
    flagged = debounce(candidates, ["run_id"], "_t", "seq", cooldown_us)
    doors = flagged.filter("accepted")
    return doors.select("run_id", F.col("n_accepted").alias("door_no"), "seq", "ts", "reading", "score", "_bucket")


def detect_doors_collision(distinct: DataFrame, cooldown_us: int = COLLISION_DOOR_COOLDOWN_US) -> DataFrame:
    """Every collision with the door it belongs to and whether it starts one."""
    collisions = distinct.filter(F.col("kind") == "bump").withColumn("_t", t_us())
    flagged = debounce(collisions, ["run_id"], "_t", "seq", cooldown_us)
    return flagged.select(
        "run_id", "seq", "ts", "bump_side",
        F.col("n_accepted").alias("door_no"), F.col("accepted").alias("new_door"),
    )


def sample_front_distance(
    distinct: DataFrame, runs: DataFrame, every_us: int = FRONT_SAMPLE_EVERY_US
) -> DataFrame:
    """Front-channel samples of collector runs: run_id, sample_no, seq, ts, front."""
    collector = distinct_runs(runs).filter(F.col("program") == "collector").select("run_id", "limit_s")
    signals = distinct.join(collector, "run_id")
    starts = signals.groupBy("run_id").agg(F.min(t_us()).alias("_t0"))
    front = channel("sensors", "front")
    candidates = (
        signals.filter((F.col("kind") == "ir") & has_channels("sensors") & F.coalesce(is_number(front), F.lit(False)))
        .join(starts, "run_id")
        .withColumn("_t", t_us())
        .filter(F.col("limit_s").isNull() | ((F.col("_t") - F.col("_t0")) < F.col("limit_s") * F.lit(1_000_000.0)))
        .withColumn("front", front)
    )
    flagged = debounce(candidates, ["run_id"], "_t", "seq", every_us, inclusive=True, seed_us="_t0")
    samples = flagged.filter("accepted")
    return samples.select("run_id", F.col("n_accepted").alias("sample_no"), "seq", "ts", "front")
