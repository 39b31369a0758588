"""Folders of log files: line numbers across split files, names, and rejected files."""

from __future__ import annotations

from doorscope.schemas import DISPLAY_NAMES, LEARNER_NAMES
from doorscope.sources import log_folder


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    lines = {"a/long one+1.csv": [f"line {i} {'x' * (i % 90)}\r" for i in range(30_000)], "b.csv": ["﻿é", "", " 漢 "]}
    for name, text in lines.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(text) + "\n", encoding="utf-8", newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        assert spark.read.text(str(tmp_path / "a")).rdd.getNumPartitions() > 5
        found = log_folder.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, text in lines.items():
        own = sorted((r["line_no"], r["text"].lstrip("﻿")) for r in found if r["path"] == name)
        assert own == [(i + 1, t.lstrip("﻿")) for i, t in enumerate(text)]
    assert len({r["upload_id"] for r in found}) == len(lines)


def test_rows_and_rejected_files(spark, tmp_path):
    """Made-up log files: learner names with a status message, display names with extras, unknown names, a header alone."""
    files = {
        "robot=R 1%2Frun_1.csv/part": [",".join(LEARNER_NAMES), "0.50,1,0,100.00,N/A,1.00,2.00,3.00", "Bumped!", "", "1.00,2,0,nan,7.25,1.00,2.00,3.00 "],
        "run_2.csv": [",".join([*DISPLAY_NAMES, "Surface", "Speed"]), "0.50,1,0,100.00,5.00,,,,Carpet,100"],
        "run_3.csv": ["when,what", "1,2"],
        "run_4.csv": [",".join(LEARNER_NAMES)],
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(text) + "\n")
    rows, rejected = log_folder.import_logs(spark, str(tmp_path))
    found = sorted(repr(tuple(r)) for r in rows.collect())
    assert found == sorted(
        repr(r)
        for r in [
            ("R 1/run_1.csv", 1, 0.5, 1, 0, 100.0, None, 1.0, 2.0, 3.0, None, None),
            ("R 1/run_1.csv", 2, 1.0, 2, 0, float("nan"), 7.25, 1.0, 2.0, 3.0, None, None),
            ("run_2.csv", 1, 0.5, 1, 0, 100.0, 5.0, None, None, None, "Carpet", 100),
        ]
    )
    assert [tuple(r) for r in rejected.collect()] == [("run_3.csv", "header not recognised: when,what")]
