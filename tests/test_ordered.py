"""Bucketed scans and cooldown folds against plain Python versions."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from doorscope.operators.ordered import BUCKET, debounce, previous, scan


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    # Key 1 is hot (many rows over many buckets); key 2 is small; key 3 has one row.
    for key, n in ((1, 400), (2, 12), (3, 1)):
        for seq in range(n):
            v = None if rnd.random() < 0.2 else rnd.randint(-3, 9)
            rows.append((key, seq, v, seq // 37))
    return rows


def _brute_scan(rows):
    out = {}
    by_key = {}
    for key, seq, v, _ in sorted(rows):
        by_key.setdefault(key, []).append((seq, v))
    for key, items in by_key.items():
        total, last, prev_last = 0, None, None
        for seq, v in items:
            prev_last = last
            total += v or 0
            if v is not None:
                last = v
            out[(key, seq)] = (total, last, prev_last)
    return out


def test_scan_matches_running_values(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, f"k long, seq long, v long, {BUCKET} long")
    got = scan(
        df, ["k"], ["seq"],
        sums={"total": F.coalesce("v", F.lit(0))},
        lasts={"last": F.col("v"), "before": F.col("v")},
        exclusive=["before"],
    ).collect()
    expected = _brute_scan(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["total"], r["last"], r["before"]) == expected[(r["k"], r["seq"])]


def test_descending_scan_gives_next_value(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, f"k long, seq long, v long, {BUCKET} long")
    got = {(r["k"], r["seq"]): r["nxt"] for r in scan(df, ["k"], ["seq"], lasts={"nxt": F.col("v")}, descending=True).collect()}
    for key, seq, _, _ in rows:
        later = [v for k, s, v, _ in sorted(rows) if k == key and s >= seq and v is not None]
        assert got[(key, seq)] == (later[0] if later else None)


def test_previous_keeps_null_values(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, f"k long, seq long, v long, {BUCKET} long")
    got = {(r["k"], r["seq"]): r["pv"] for r in previous(df, ["k"], ["seq"], {"pv": F.col("v")}).collect()}
    values = {(k, s): v for k, s, v, _ in rows}
    for key, seq, _, _ in rows:
        assert got[(key, seq)] == (values[(key, seq - 1)] if seq > 0 else None)


def _brute_debounce(times, cooldown, inclusive, seed=None):
    last, flags = seed, []
    for t in times:
        gap_ok = last is None or (t - last >= cooldown if inclusive else t - last > cooldown)
        flags.append(gap_ok)
        if gap_ok:
            last = t
    return flags


def test_debounce_counts_from_last_accepted(spark):
    rnd = random.Random(5)
    rows = []
    for key, n in ((1, 300), (2, 9)):
        t = 0
        for seq in range(n):
            t += rnd.choice([1, 2, 3, 5, 8, 13])
            rows.append((key, seq, t, t // 50))
    df = spark.createDataFrame(rows, f"k long, seq long, t long, {BUCKET} long")
    for inclusive in (False, True):
        got = {(r["k"], r["seq"]): r["accepted"] for r in debounce(df, ["k"], "t", "seq", 5, inclusive=inclusive).collect()}
        for key in (1, 2):
            items = [(s, t) for k, s, t, _ in rows if k == key]
            flags = _brute_debounce([t for _, t in items], 5, inclusive)
            assert [got[(key, s)] for s, _ in items] == flags


@pytest.mark.parametrize("inclusive", [False, True])
def test_debounce_of_a_run_that_never_pauses(spark, inclusive):
    """Every event lies within the cooldown of the one before, over many buckets, some of them with one event."""
    rnd = random.Random(9)
    rows, t = [], 0
    for seq in range(1500):
        t += rnd.choice([0, 1, 1, 2, 3]) if seq % 300 < 250 else 19
        rows.append((1, seq, t, t // 40, -3))
    df = spark.createDataFrame(rows, f"k long, seq long, t long, {BUCKET} long, seed long")
    for seed in (None, "seed"):
        found = debounce(df, ["k"], "t", "seq", 20, inclusive=inclusive, seed_us=seed).orderBy("seq").collect()
        flags = _brute_debounce([r[2] for r in rows], 20, inclusive, seed and -3)
        assert [r["accepted"] for r in found] == flags
        assert [r["n_accepted"] for r in found] == list(itertools.accumulate(map(int, flags)))


def test_debounce_with_seed_time(spark):
    rows = [(1, 0, 3, 0, 0), (1, 1, 6, 0, 0), (1, 2, 12, 0, 0), (2, 0, 50, 0, 40)]
    df = spark.createDataFrame(rows, f"k long, seq long, t long, {BUCKET} long, seed long")
    got = {(r["k"], r["seq"]): r["accepted"] for r in debounce(df, ["k"], "t", "seq", 5, seed_us="seed").collect()}
    assert [got[(1, s)] for s in range(3)] == _brute_debounce([3, 6, 12], 5, False, seed=0)
    assert got[(2, 0)] is True
