"""Hard negatives for contrastive training: vectors of other labels that score just below a positive.

Every vector is cut into segments, and each segment's mean and deviation are
stored with it. Over one segment, an inner product differs from the product of
the means by no more than the product of the deviations (each times the
segment's length), so a few numbers bound a score from both sides. Bounds from
long segments are tried first and those from shorter ones on what is left; only
vectors that may still be wanted are scored exactly.

Anchors and vectors meet in blocks of fixed size, whatever their labels. Scores
are whole numbers, so ties are exact and results don't depend on the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from doorscope.llm.common import stored

#: Entries are counted in whole steps of this part of a unit; larger ones than LARGEST could overflow a score.
STEPS, LARGEST = 256, 1e6
#: Segments of a vector at each level of the bounds.
LEVELS = (4, 16)
BLOCK_VECTORS, BLOCK_ANCHORS, TOGETHER = 8192, 16_384, 64
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this percentage of its positive, and no more than it.
LEAST_PERCENT = 80

PAIRS = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, label, entries) with an id, a label and a vector of finite numbers below ``LARGEST``."""
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("entries"))
    finite = F.forall("entries", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("entries") > 0))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def summaries(x: np.ndarray) -> np.ndarray:
    """Mean and deviation of each vector's segments at all levels, both times the root of the segment's length."""
    out = []
    for level in LEVELS:
        parts = np.array_split(x, min(level, x.shape[1]), axis=1)
        roots = np.sqrt([p.shape[1] for p in parts])
        out += [np.stack([f(p, axis=1) for p in parts], axis=1) * roots for f in (np.mean, np.std)]
    return np.concatenate(out, axis=1).astype(np.float32)


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = np.floor(_matrix(batch.column("entries"), batch.num_rows) * STEPS)
            columns = [batch.column("vec_id"), batch.column("label"), _lists(x.astype(np.int32)), _lists(summaries(x))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "x", "segments"])


class Block:
    """Vectors with their segments' means and deviations, in the order of their ids."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("vec_id")
        self.ids = self.table["vec_id"].to_numpy()
        self.labels = self.table["label"].to_numpy()
        self.x = _matrix(self.table["x"], len(self.ids)).astype(float)
        self.segments = _matrix(self.table["segments"], len(self.ids)).astype(float)
        self.norms = np.sqrt((self.x**2).sum(axis=1))

    def level(self, k: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = [min(level, self.x.shape[1]) for level in LEVELS]
        at = 2 * sum(sizes[:k])
        return self.segments[rows, at : at + sizes[k]], self.segments[rows, at + sizes[k] : at + 2 * sizes[k]]


Wanted = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def exact_scores(anchors: Block, rows: np.ndarray, vectors: Block, columns: np.ndarray, wanted: Wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the vectors that the bounds leave: (columns, scores, whether a pair is left).

    ``wanted(columns, lower, upper)`` says which pairs may still be needed.
    """
    left = np.ones((len(rows), len(columns)), bool)
    for k in range(len(LEVELS)):
        (mean, deviation), (means, deviations) = anchors.level(k, rows), vectors.level(k, columns)
        middle, reach = mean @ means.T, deviation @ deviations.T
        reach += 1e-5 * np.outer(anchors.norms[rows], vectors.norms[columns]) + 0.5  # rounding of what is stored
        left &= wanted(columns, middle - reach, middle + reach)
        kept = left.any(axis=0)
        columns, left = columns[kept], left[:, kept]
    a, b = anchors.x[rows], vectors.x[columns]
    if anchors.norms[rows].max(initial=0) * vectors.norms[columns].max(initial=0) >= 2.0**52:
        a, b = a.astype(np.int64), b.astype(np.int64)  # slower, but exact for large entries too
    return columns, (a @ b.T).astype(np.int64), left


def _nearest_positives(anchors: Block, vectors: Block, positives: int) -> pa.Table:
    """Each anchor's best vectors of its own label in the block."""
    found = []
    for label in set(anchors.labels) & set(vectors.labels):
        own, same = np.flatnonzero(anchors.labels == label), np.flatnonzero(vectors.labels == label)
        for at in range(0, len(own), TOGETHER):
            rows = own[at : at + TOGETHER]

            def wanted(columns: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
                others = anchors.ids[rows][:, None] != vectors.ids[columns]
                if len(columns) <= positives:
                    return others
                sure = np.partition(np.where(others, lower, -np.inf), -positives, axis=1)[:, -positives]
                return others & (upper >= sure[:, None])

            columns, scores, left = exact_scores(anchors, rows, vectors, same, wanted)
            for row, score, mine in zip(rows, scores, left, strict=True):
                mine = np.flatnonzero(mine)
                best = mine[np.argsort(-score[mine], kind="stable")[:positives]]
                found.append((np.full(len(best), anchors.ids[row]), vectors.ids[columns[best]], score[best]))
    parts = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table(list(parts), names=["anchor_id", "positive_id", "positive_score"])


def _nearest_negatives(anchors: Block, vectors: Block, negatives: int, least_percent: int) -> pa.Table:
    """For each anchor and positive, the best vectors of other labels in the allowed range of scores."""
    found: list[tuple] = []
    positives = anchors.table["positives"].to_pylist()
    high = np.array([max(p["positive_score"] for p in own) for own in positives])
    low = np.array([min(p["positive_score"] for p in own) for own in positives])
    low = np.maximum(low, 0) * (least_percent / 100) - 1
    everything = np.arange(len(vectors.ids))
    for at in range(0, len(anchors.ids), TOGETHER):
        rows = np.arange(at, min(at + TOGETHER, len(anchors.ids)))

        def wanted(columns: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
            other = anchors.labels[rows][:, None] != vectors.labels[columns]
            return other & (upper >= low[rows][:, None]) & (lower <= high[rows][:, None])

        columns, scores, left = exact_scores(anchors, rows, vectors, everything, wanted)
        left &= (scores >= low[rows][:, None]) & (scores <= high[rows][:, None])
        for row, score, mine in zip(rows, scores, left, strict=True):
            mine = np.flatnonzero(mine)
            mine = mine[np.argsort(-score[mine], kind="stable")]
            for p in positives[row]:
                top = p["positive_score"]
                first = np.searchsorted(-score[mine], -top)
                near = [k for k in mine[first : first + negatives] if 100 * int(score[k]) >= least_percent * top]
                found += [(anchors.ids[row], p["positive_id"], top, vectors.ids[columns[k]], score[k]) for k in near]
    names = [c.split()[0] for c in PAIRS.split(", ")]
    return pa.table([np.array(c, np.int64) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 5, names=names)


def _met(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], search: Callable[[Block, Block], pa.Table], schema: str) -> DataFrame:
    """``search`` over every block of anchors with every block of vectors."""

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(other, each)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([np.zeros(0, np.int64)] * len(schema.split(",")), names=[c.split()[0] for c in schema.split(", ")])
        return search(Block(left), Block(right))

    a, v = blocks
    left, right = dealt(anchors, "a", a, "v", v), dealt(vectors, "v", v, "a", a)
    return left.groupBy("a", "v").cogroup(right.groupBy("a", "v")).applyInArrow(meet, schema)


def mine(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """Hard negatives of the vectors that meet the condition ``anchors``, from vec_id, label and embedding.

    A score is the inner product of two vectors in whole steps. An anchor's
    positives are its best other vectors of the same label; for each of them come
    the best vectors of other labels that score at most as high and at least
    ``least_percent`` of it. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without id, label or a usable vector (see
    ``usable``) take no part, nor do vectors of another length than most. Rows
    with an anchor's own id are not its positives, other repeated rows count
    each; an anchor that is there twice is mined once. Anchors without positives
    and positives without negatives give no rows.
    """
    spark = vectors.sparkSession
    clean = usable(vectors)
    usual = clean.groupBy(F.size("entries").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not usual:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    columns = "vec_id long, label string, x array<int>, segments array<float>"
    rows = stored(clean.where(F.size("entries") == usual["width"]).mapInArrow(_summarised, columns), "summarised_vectors")
    asked = rows.where(anchors).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK_ANCHORS)), max(1, -(-usual["count"] // BLOCK_VECTORS))

    def first(df: DataFrame, keys: list[str], score: str, vec_id: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = _met(
        asked, rows, blocks, lambda a, v: _nearest_positives(a, v, positives), "anchor_id long, positive_id long, positive_score long"
    )
    chosen = (
        first(near, ["anchor_id"], "positive_score", "positive_id", positives)
        .where("positive_score >= 0")  # nothing lies between a negative score and a part of it
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    known = stored(asked.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    pairs = _met(known, rows, blocks, lambda a, v: _nearest_negatives(a, v, negatives, least_percent), PAIRS)
    return first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
