"""Fingerprints and source targets against plain Python."""

import re

import pytest
from xxhash import xxh64_intdigest

from doorscope.llm import simhash, source_mix


@pytest.mark.parametrize("text", [None, " \n", "One", "a B c", "a b c d", "x y z é 漢 x y z é 漢 x", "a\x0bb\x1cc d e " * 200])
def test_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == wanted


@pytest.mark.parametrize("sizes", [[5], [100, 100, 100], [1, 1000, 10, 0], [10, 5000, 40, 700, 3], [7, 7, 7, 100_000]])
def test_targets_stop_at_three_times_the_source(spark, sizes):
    """Shares by weight, where what is above a source's limit goes to the others until none is above."""
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    size = dict(zip(names, sizes, strict=True))
    full: dict = {}
    while True:
        left = sum(sizes) - sum(full.values())
        total = sum(weights[n] for n in names if n not in full)
        target = {n: left * weights[n] / total for n in names if n not in full}
        above = {n: 3.0 * size[n] for n, t in target.items() if t > 3 * size[n]}
        if not above:
            break
        full |= above
    table = spark.createDataFrame(list(size.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(table).collect()}
    assert found == pytest.approx(full | target)
