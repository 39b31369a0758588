"""Whitening of embedding vectors: uncorrelated components of equal variance, the strongest first.

Entries are turned into whole numbers first (fixed point), so means and
deviations are exact and don't depend on how the table is spread. Each task adds
up a covariance matrix of its own rows around the mean, and Spark adds up the
tasks' matrices. Only that matrix, whose size depends on the vectors' length
alone, reaches the driver, which splits it into components; the projection goes
back to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorscope.llm.common import load, stored
from doorscope.llm.spectral import EPS, eigenvectors

#: Fixed point: steps to a unit and the number that stands for zero.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 32
COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x): the entries of every non-empty, wholly finite vector as whole numbers."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("entries"))
    finite = F.forall("entries", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return rows.where(finite & (F.size("entries") > 0)).select(
        "vec_id", F.transform("entries", lambda c: F.floor(c * STEPS) + ZERO).cast("array<long>").alias("x")
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    entries = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(batch.num_rows, -1)


def _added_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of a matrix that ``measure`` gets from a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_matrix(batch))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total)], names=["i", "j", "v"])

    cells = rows.select("x").mapInArrow(add, f"i int, j int, v {kind}").groupBy("i", "j").agg(F.sum("v").alias("v"))
    found = cells.toPandas()
    out = np.zeros((found["i"].max() + 1, found["j"].max() + 1), found["v"].dtype)
    out[found["i"], found["j"]] = found["v"]
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component (numbered from 1), from columns vec_id and embedding.

    n: vectors that the whitening is fitted to, which are all that take part;
    deviation: sum of the squares of n times the entries' distances from the
    mean; whitened: the vector's coordinate; explained: the component's share of
    the variance; identity_error: largest entry by which the covariance of the
    whitened vectors differs from the identity.

    Vectors that are null, empty or hold null, NaN or infinite entries take no
    part, nor do those of another length than most; repeated rows count each. A
    component without variance has a null coordinate, as has a deviation beyond
    the range of long; without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    rows = stored(fixed_point(vectors), "fixed_point_vectors")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not usual:
        return spark.createDataFrame([], COLUMNS)
    n, width = usual["count"], usual["width"]
    rows = rows.where(F.size("x") == width)
    sums = _added_up(rows, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _added_up(rows, products, "double") / n
    values, axes = eigenvectors((covariance + covariance.T) / 2)
    varied = int((values > width * EPS * values[0]).sum()) if values[0] > 0 else 0
    listed, varied = min(components, width), min(components, varied)
    shared = spark.sparkContext.broadcast(axes[:, :varied] / np.sqrt(values[:varied]))

    def moments(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ shared.value
        return np.vstack([y.T @ y, y.sum(axis=0)])

    error = None
    if varied:
        found = _added_up(rows, moments, "double") / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(varied)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch) - sums
            squares = (away * away).sum(axis=1)  # exact as long as the sum itself fits
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63
            whitened = np.full((len(away), listed), np.nan)
            whitened[:, :varied] = away / n @ shared.value
            flat = pa.array(whitened.ravel(), from_pandas=True)
            ends = pa.array(np.arange(0, whitened.size + 1, listed, dtype=np.int32))
            columns = [batch.column("vec_id"), pa.array(squares, mask=~fits), pa.ListArray.from_arrays(ends, flat)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v)) for v in values[:listed] / max(values.sum(), 1e-300)])
    return (
        rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding vector."""
    return whiten(load(spark, data_dir, "embeddings"))
