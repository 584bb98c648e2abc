"""The shift stream reading delivered CSV files directly, stopped and restarted."""

from __future__ import annotations

import os

from punchclock import schemas
from punchclock.operators.validation import validate_employees
from punchclock.streaming import shift_stream

HEADER = "﻿id;employee_id;start_date;start_time;stop_date;stop_time"


def _deliver(folder: str, name: str, rows: list[str], stamp: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join([HEADER, *rows]))
    os.utime(path, (stamp, stamp))


def test_stream_from_files_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root = str(tmp_path / "stream")
    # Made-up shifts for two employees; the second file repeats id 1, so it must fail whole.
    employees = validate_employees(
        spark.createDataFrame([(7, "Ala Kos"), (8, "Ola Lis")], schemas.STAGED_EMPLOYEES)
    )
    _deliver(landing, "w1.csv", ["1;7;2.01.2024;8:00:00;2.01.2024;16:00:00", "2;8;2.01.2024;9:00:00;2.01.2024;19:30:00"], 1_704_200_000)
    shift_stream.run_shift_stream(spark, landing, root, employees, source="files")
    _deliver(landing, "w2.csv", ["1;7;3.01.2024;8:00:00;3.01.2024;16:00:00", "3;7;3.01.2024;8:00:00;3.01.2024;9:00:00"], 1_704_300_000)
    _deliver(landing, "w3.csv", ["4;8;4.01.2024;8:00:00;4.01.2024;25:00:00", "5;9;4.01.2024;8:00:00;4.01.2024;12:00:00"], 1_704_400_000)
    out = shift_stream.run_shift_stream(spark, landing, root, employees, source="files")
    # Restarting with nothing new changes nothing.
    out = shift_stream.run_shift_stream(spark, landing, root, employees, source="files")
    assert sorted(r["id"] for r in out.staging().collect()) == [1, 2, 4, 5]
    assert sorted(r["id"] for r in out.accepted().collect()) == [1, 2]
    rules = sorted((r["id"], r["rule"]) for r in out.violations().collect())
    assert rules == [(4, "V7"), (4, "V8"), (5, "V9")]
    hours = {(r["employee_id"], r["month"]): r["hours"] for r in shift_stream.monthly_hours_result(out).collect()}
    assert {k: str(v) for k, v in hours.items()} == {(7, 1): "8.000000", (8, 1): "10.500000"}
