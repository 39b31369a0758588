"""Hard negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def plain(rows, step):
    """All results of ``mine`` with anchors whose id is a multiple of ``step``."""
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in rows}
    labels, out = {i: label for i, label, _ in rows}, []
    for a in x:
        if a % step:
            continue
        scores = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for p, positive in [s for s in scores if labels[s[1]] == labels[a]][:5]:
            near = [s for s in scores if labels[s[1]] != labels[a] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 90_000.0])
def test_equals_all_pairs(spark, monkeypatch, scale):
    """Made-up vectors around a few directions, many of them equal and a third with one label."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 18))
    data = (centres[rng.integers(6, size=600)] + 0.4 * rng.normal(size=(600, 18))) * scale
    data[::5] = data[0]
    labels = np.where(np.arange(600) % 3 == 0, 1, rng.integers(9, size=600))
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, data, strict=True))]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 7 == 0)
    wanted = plain(rows, 7)
    assert len(wanted) > 1000 and sorted(map(tuple, found.collect())) == wanted


def test_bounds_hold_and_leave_out(monkeypatch):
    """Made-up vectors, smooth along their length as many real ones are, so that segments say much."""
    rng = np.random.default_rng(6)
    x = np.floor(256 * np.repeat(rng.normal(size=(300, 8)), 8, axis=1) + 9 * rng.normal(size=(300, 64)))
    table = {"vec_id": list(range(300)), "label": ["a"] * 300, "x": x.astype(int).tolist(), "segments": hard_negatives.summaries(x).tolist()}
    block = hard_negatives.Block(hard_negatives.pa.table(table))
    exact, seen = x @ x[:10].T, []

    def wanted(columns, lower, upper):
        assert (lower <= exact[columns].T).all() and (exact[columns].T <= upper).all()
        seen.append(len(columns))
        return upper >= np.partition(lower, -5, axis=1)[:, -5:-4]

    columns, scores, left = hard_negatives.exact_scores(block, np.arange(10), block, np.arange(300), wanted)
    assert left.mean() * len(columns) < 30 and (scores == exact[columns].T).all()


def test_odd_rows(spark):
    """Made-up rows: some take no part, one is repeated, and one anchor has no other vector of its label."""
    rows = [(0, 1, [1.0, 0.0], None), (1, 1, [0.9, 0.0], None), (2, 2, [0.8, 0.0], None), (2, 2, [0.8, 0.0], None), (10, 3, [1.0, 0.0], None)]
    odd = [(20, None, [1.0, 0.0]), (21, 2, None), (22, 2, [None, 1.0]), (23, 2, [float("nan"), 1.0]), (24, 2, [float("inf"), 1.0]), (25, 2, []), (26, 2, [0.8]), (None, 2, [0.8, 0.0])]
    vectors = spark.createDataFrame(rows + rows[:1] + [(*r, None) for r in odd], SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 58880, 52224), (0, 1, 2, 2, 58880, 52224)]
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
