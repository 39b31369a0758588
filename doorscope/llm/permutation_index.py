"""Nearest neighbours by inner product with a permutation index.

A vector is represented by its nearest pivots in order. Vectors close to each
other see the pivots in nearly the same order, so candidates are ranked by the
footrule distance between orders, and the best of them are compared exactly.

The index is split into blocks of vectors. Each block holds an inverted file:
for every pivot, the place that each of the block's vectors gives it (0 beyond
the listed ones). A query adds up the files of its own nearest pivots only. A
fixed share of every block is compared exactly, so recall doesn't fall as the
table grows. Equal vectors are indexed once, with the smallest of their ids, so
that many copies of one don't take the places of others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from doorscope.llm.common import load, sampled

#: Pivots are a sample of this many vectors; an order lists the nearest ones.
PIVOTS, LISTED = 512, 128
#: Share of a block's vectors, and least number of them, that a query is compared with exactly.
CANDIDATE_SHARE, LEAST_CANDIDATES = 0.1, 1000
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4096
NEIGHBOURS = 20
QUERY_STEP = 20


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) whose vector is neither null nor zero and wholly finite."""
    row = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return row.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def distinct(vectors: DataFrame, neighbours: int, parts: int) -> DataFrame:
    """Rows (vec_id, vec_ids, embedding): each different vector with its smallest ids, and the first of them.

    No id is listed more than ``neighbours`` times, and twice as many ids are
    listed, so enough are left without a query's own. Large groups are cut down
    in ``parts`` parts first.
    """

    def smallest(ids: str) -> Column:
        return F.slice(F.sort_array(F.flatten(F.collect_list(ids))), 1, 2 * neighbours).alias("vec_ids")

    repeats = F.least(F.count("*"), F.lit(neighbours)).cast("int")
    rows = (
        vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        .repartition("embedding", "part")
        .groupBy("embedding", "part", "vec_id")
        .agg(repeats.alias("n"))
    )
    ids = F.array_repeat("vec_id", F.col("n")).alias("ids")
    cut = rows.select("embedding", "part", ids).groupBy("embedding", "part").agg(smallest("ids"))
    return cut.groupBy("embedding").agg(smallest("vec_ids")).withColumn("vec_id", F.get("vec_ids", F.lit(0)))


def orders(vectors: np.ndarray, pivots: np.ndarray, top_norm: float) -> np.ndarray:
    """Each vector's listed pivots, nearest first.

    Vectors get one more coordinate that brings all to the largest norm; then
    the largest inner product is the smallest distance. ``pivots`` have it already.
    """
    extra = np.sqrt(np.maximum(top_norm**2 - (vectors**2).sum(axis=1), 0)) if top_norm else np.zeros(len(vectors))
    near = -(np.column_stack([vectors, extra]) @ pivots.T)
    listed = min(LISTED, len(pivots))
    return np.argsort(near, axis=1, kind="stable")[:, :listed]


def search_block(
    queries: pd.DataFrame, vectors: pd.DataFrame, pivots: np.ndarray, top_norm: float, neighbours: int
) -> pd.DataFrame:
    """Each query's nearest vectors of one block of different vectors (see ``distinct``)."""
    vectors = vectors.sort_values("vec_id", kind="stable")
    ids, data = vectors["vec_ids"].to_list(), np.stack(vectors["embedding"].to_numpy())
    wanted = np.stack(queries["embedding"].to_numpy())
    order = orders(data, pivots, top_norm)
    listed, n = order.shape[1], len(data)
    places = np.arange(listed, 0, -1, dtype=np.int16)
    files = np.zeros((len(pivots), n), np.int16)
    files[order, np.arange(n)[:, None]] = places
    candidates = min(n, max(LEAST_CANDIDATES, int(CANDIDATE_SHARE * n)))
    found = []
    for query_id, query, near in zip(
        queries["vec_id"].to_numpy(), wanted, orders(wanted, pivots, 0.0), strict=True
    ):
        # The footrule distance falls by twice this sum from that of orders without a common pivot.
        common = np.zeros(n, np.int16)
        for pivot, place in zip(near, places, strict=True):
            common += np.minimum(files[pivot], place)
        if candidates < n:  # ties to the smaller vec_id
            rank = common.astype(np.int64) * n - np.arange(n)
            best = np.sort(np.argpartition(-rank, candidates - 1)[:candidates])
        else:
            best = np.arange(n)
        score = (data[best] * query).sum(axis=1)
        first = np.argsort(-score, kind="stable")[: neighbours + 1]  # one may have the query's id alone
        groups = [ids[i] for i in best[first]]
        near_ids, near_scores = np.concatenate(groups), np.repeat(score[first], [len(g) for g in groups])
        others = near_ids != query_id
        near_ids, near_scores = near_ids[others], near_scores[others]
        top = np.lexsort((near_ids, -near_scores))[:neighbours]
        found.append((np.full(len(top), query_id), near_ids[top], near_scores[top]))
    query_ids, vec_ids, scores = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors, ties to the smaller vec_id.

    Both tables have vec_id and embedding. Unusable vectors (see ``usable``)
    take no part, nor do those of another length than most; vectors with
    the query's own vec_id are not its neighbours. Without usable vectors the
    result is empty.
    """
    spark = vectors.sparkSession
    clean = usable(vectors)
    lengths = clean.groupBy(F.size("embedding").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), "width").first()
    if not usual:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = usual["width"]
    clean = clean.where(F.size("embedding") == width)
    sample = sampled(clean, "vec_id", PIVOTS, usual["count"]).collect()
    size, top = clean.agg(
        F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    ).first()
    top_norm = float(top or 0) ** 0.5
    pivots = np.array([r["embedding"] for r in sample])
    norms = (pivots**2).sum(axis=1)
    shared = spark.sparkContext.broadcast(
        np.column_stack([pivots, np.sqrt(np.maximum(top_norm**2 - norms, 0))])
    )
    asked = usable(queries).where(F.size("embedding") == width)
    blocks = max(1, -(-size // BLOCK_VECTORS))
    different = distinct(clean, neighbours, blocks)
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(left, right, shared.value, top_norm, neighbours)

    pairs = (
        dealt(asked, "q", query_blocks, "v", blocks)
        .groupBy("q", "v")
        .cogroup(dealt(different, "v", blocks, "q", query_blocks).groupBy("q", "v"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
