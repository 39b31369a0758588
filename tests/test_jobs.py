"""Every named job runs over the odd-rows tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from doorscope.plans import files, mission, signals, telemetry

JOBS = {
    name: fn
    for module in (telemetry, signals, mission, files)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, data_root, name, folder):
    df = JOBS[name](spark, os.path.join(data_root, folder))
    assert df.columns
    assert all(not c.startswith("_") for c in df.columns)
    assert df.count() >= 0
