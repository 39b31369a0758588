"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``<data_dir>/<table>.parquet``).
Reference SQL for a job, where its result can be stated in SQL, sits beside
the jobs as ``sql/<job>.sql`` and is used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of a job, or None when the job has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
