"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from doorscope.llm import permutation_index

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_scores(spark, data_root):
    out = permutation_index.nearest_vectors(spark, f"{data_root}/sf0.1").toPandas()
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas().sort_values("vec_id")
    ids, data = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    hits = []
    for query, part in out.groupby("query_id"):
        score = data @ data[ids == query][0]
        score[ids == query] = -np.inf
        best = np.argsort(-score, kind="stable")[:20]
        hits.append(len(set(ids[best]) & set(part["vec_id"])) / 20)
        assert np.allclose(part["score"], score[np.searchsorted(ids, part["vec_id"])])
    assert len(hits) == (ids % 20 == 0).sum() and np.mean(hits) >= 0.95


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 0.0]) for i in range(1, 30)]
    rows += [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [None, 1.0]), (44, [float("inf"), 0.0]), (45, [3.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    out = permutation_index.nearest(vectors, vectors.where("vec_id in (2, 40, 41)")).orderBy("rank").collect()
    assert [r["vec_id"] for r in out] == [45, 1, *range(3, 21)]
    assert permutation_index.nearest(vectors.limit(0), vectors).count() == 0


def test_recall_beside_many_copies(spark):
    """Made-up vectors, a third of them equal; the queries' neighbours are little nearer than the copies."""
    rng = np.random.default_rng(4)

    def directions(n):
        x = rng.normal(size=(n, 32))
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    data, asked = directions(9000), list(range(2, 302, 30))
    data[::3] = data[0]
    data[asked] = data[0] + directions(10)
    data[1:600:3] = np.repeat(data[asked] / np.linalg.norm(data[asked], axis=1, keepdims=True), 20, axis=0) + 0.95 * directions(200)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<double>")
    out = permutation_index.nearest(vectors, vectors.where(F.col("vec_id").isin(asked))).toPandas()
    hits = []
    for query in asked:
        score = data @ data[query]
        score[query] = -np.inf
        best = np.argsort(-score, kind="stable")[:20]
        hits.append(len(set(best) & set(out["vec_id"][out["query_id"] == query])) / 20)
    assert np.mean(hits) >= 0.95


def test_one_vector_of_another_length(spark):
    """Made-up vectors; the one with the smallest hash of its id is too long."""
    odd = spark.range(1000).orderBy(F.xxhash64("id")).first()["id"]
    rows = [(i, [1.0, float(i)]) for i in range(1, 30) if i != odd] + [(odd, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert permutation_index.nearest(vectors, vectors.where(F.col("vec_id") != odd).limit(1)).count() == 20
