"""Jobs with reference SQL give the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from doorscope.plans import files, mission, reference_sql, reference_sql_names, signals, telemetry

JOBS = {}
for module in (telemetry, signals, mission, files):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_sql_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, duck, name):
    got = JOBS[name](spark, tables)
    cur = duck.execute(reference_sql(name))
    sql_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert set(sql_cols) <= set(got.columns)
    assert _rows(got.select(*sql_cols).collect()) == _rows(expected)
