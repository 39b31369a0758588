"""Whitening against numpy's eigenvectors of the whole table."""

import numpy as np
import pytest

from doorscope.llm import spectral, whitening

SCHEMA = "vec_id long, embedding array<double>, x string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("gap", [1.0, 1e-6, 1e-13, 1e-15, 1e-16, 0.0])
def test_eigenvectors(size, gap):
    """Made-up spectra, half of whose values lie close together or are equal."""
    rng = np.random.default_rng(size)
    values = np.where(np.arange(size) % 2, rng.random(size), 0.5 + gap * rng.random(size))
    basis, _ = np.linalg.qr(rng.normal(size=(size, size)))
    a = basis * values @ basis.T
    a = (a + a.T) / 2
    found, vectors = spectral.eigenvectors(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13)


def plain(data):
    x = np.floor(64 * data) + 1_000_000
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / len(z))
    return z @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300)), values[::-1] / values.sum(), (len(z) * x - x.sum(axis=0)) ** 2


def test_equals_numpy(spark, small_dir):
    found = whitening.whitened_vectors(spark, small_dir).toPandas().sort_values(["vec_id", "component"])
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas().sort_values("vec_id")
    whitened, explained, squares = plain(np.stack(table["embedding"]).astype(float))
    assert len(found) == 32 * len(table) and set(found["n"]) == {len(table)}
    own = found["whitened"].to_numpy().reshape(-1, 32)
    signs = np.sign((own * whitened[:, :32]).sum(axis=0))
    assert np.allclose(own * signs, whitened[:, :32], atol=1e-8)
    assert np.allclose(found["explained"].to_numpy().reshape(-1, 32), explained[:32])
    assert (found["deviation"].to_numpy().reshape(-1, 32)[:, 0] == squares.sum(axis=1).astype(int)).all()
    assert np.allclose(np.cov(own.T, bias=True), np.eye(32), atol=1e-9) and found["identity_error"].max() < 1e-9


def test_odd_vectors(spark):
    """Made-up vectors on a line, with rows that take no part and a repeated one."""
    rows = [(i, [float(i), 2.0 * i, 1.0], "clash") for i in range(10)] + [(3, [3.0, 6.0, 1.0], "clash")]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0], [1.0, 2.0]]
    vectors = spark.createDataFrame(rows + [(20 + i, v, None) for i, v in enumerate(odd)], SCHEMA)
    out = whitening.whiten(vectors).toPandas().sort_values(["component", "vec_id"])
    assert len(out) == 33 and set(out["n"]) == {11} and out["identity_error"].max() < 1e-9
    first = out["whitened"][out["component"] == 1].to_numpy()
    assert np.isclose(first.var(), 1) and np.allclose(np.diff(np.unique(first.round(9))), np.ptp(first) / 9)
    assert out["whitened"][out["component"] > 1].isna().all()
    assert out["explained"].tolist() == pytest.approx([1.0] * 11 + [0.0] * 22)


def test_equal_vectors_and_empty_table(spark):
    vectors = spark.createDataFrame([(i, [0.5, 1.0], None) for i in range(3)], SCHEMA)
    out = whitening.whiten(vectors).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in out] == [(0, None, 0.0, None)] * 6
    assert whitening.whiten(vectors.limit(0)).count() == 0
