"""Log files written as tables and folders: repeated uploads, and the files spread over tasks."""

from __future__ import annotations

import datetime as dt
import os
import re

from doorscope.operators.snapshots import write_telemetry_logs
from doorscope.schemas import LEARNER_NAMES, LOG_LINES_SCHEMA
from doorscope.sources import logs

GOOD, BAD = ",".join(LEARNER_NAMES), "when,what"


def uploaded(spark, upload_id: int, headers: dict[str, str]):
    """Made-up uploads, one for each path, with one data line that names the upload."""
    row = {
        "uploaded_at": dt.datetime(2026, 3, 1, tzinfo=dt.UTC),
    }
    rows = [
        row | {"upload_id": upload_id + i, "path": path, "line_no": n, "text": text}
        for i, (path, header) in enumerate(headers.items())
        for n, text in ((1, header), (2, f"0.50,{upload_id},0,100.00,5.00,1.00,2.00,3.00"))
    ]
    return spark.createDataFrame([tuple(r[name] for name in LOG_LINES_SCHEMA.names) for r in rows], LOG_LINES_SCHEMA)


def test_new_uploads_replace_earlier_ones_and_leave_no_other_files(spark, tmp_path):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")

    def write(upload_id, headers):
        lines = uploaded(spark, upload_id, headers)
        rows, rejected = logs.parse_logs(lines)
        logs.write_parsed_logs(rows, rejected, lines, table, quarantine)
        kept = {r["path"]: r["bumps"] for r in logs.read_parsed_logs(spark, table, rows.schema).collect()}
        return kept, {r["path"] for r in logs.read_parsed_logs(spark, quarantine, rejected.schema).collect()}

    assert write(10, {"a": GOOD, "b": GOOD}) == ({"a": 10, "b": 10}, set())
    assert not [name for name in os.listdir(quarantine) if name.startswith("file=")]
    assert write(20, {"b": BAD, "c": BAD}) == ({"a": 10}, {"b", "c"})
    assert not os.path.exists(f"{table}/file=c")
    assert write(30, {"b": GOOD, "a": GOOD}) == ({"a": 30, "b": 30}, {"c"})


def test_files_are_written_by_many_tasks(spark, tmp_path):
    """Small files would otherwise all be left to a single task."""
    lines = spark.range(400).selectExpr("id % 40 AS run_id", "id DIV 40 AS line_no", "string(id) AS text")
    write_telemetry_logs(lines, str(tmp_path / "runs"))
    rows, rejected = logs.parse_logs(found := uploaded(spark, 1, {f"run {i}": GOOD for i in range(40)}))
    logs.write_parsed_logs(rows, rejected, found, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    for folder in ("runs", "table"):
        files = [p.name for p in (tmp_path / folder).glob("*=*/part-*")]
        assert len(files) == 40
        assert len({re.match(r"part-(\d+)", name)[1] for name in files}) > 4
