"""Streams over landed lines: monthly changes, waiting shifts, and stops at any point."""

from __future__ import annotations

from datetime import datetime

import pytest

from punchclock import schemas
from punchclock.session import fresh_location
from punchclock.streaming import shift_stream, timesheet_stream
from punchclock.streaming.ledger import BatchLedger

TIMES = "1.02.2024;8:00:00;1.02.2024;9:00:00"


def land(spark, folder, name, day, *rows):
    """Land one made-up file; its first line is the header."""
    lines = [(name, n, line, datetime(2024, 3, day)) for n, line in enumerate(["header", *rows], 1)]
    spark.createDataFrame(lines, schemas.DELIVERED_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_batches_write_only_the_months_they_touch(spark, monkeypatch):
    monkeypatch.setattr(shift_stream, "MOST_CHANGES", 2)
    landing, root = fresh_location(spark, "landing"), fresh_location(spark, "stream")
    employees = spark.createDataFrame([(1, "Ann"), (2, "Bob")], schemas.STAGED_EMPLOYEES)
    for n, employee in enumerate([1, 2, 1, 1, 2], 1):
        land(spark, landing, f"f{n}", n, f"{n};{employee};{TIMES}")
        out = shift_stream.run_shift_stream(spark, landing, root, employees)
    assert sorted((r.employee_id, r.shifts, r.seconds, r.last_file) for r in out.monthly_hours().collect()) == [(1, 3, 10800, "f4"), (2, 2, 7200, "f5")]
    written = [[t for t in a["tables"] if t.startswith("monthly_hours")] for a in out.ledger.newest()["attempts"]]
    assert written == [["monthly_hours"], ["monthly_hours"], ["monthly_hours_whole"], ["monthly_hours"], ["monthly_hours_whole"]]
    first = out.ledger.newest()["attempts"][1]["attempt"]
    assert spark.read.parquet(out.ledger.table_path("monthly_hours", first)).count() == 1


def test_shifts_wait_for_their_employee_across_stops(spark, monkeypatch):
    employees, shifts, root = (fresh_location(spark, name) for name in ("employees", "shifts", "stream"))

    def run():
        found = timesheet_stream.run_timesheet_stream(spark, employees, shifts, root).collect()
        return sorted((r.id, r.employee_id, r.accepted_at.day) for r in found)

    land(spark, employees, "e1", 2, "1;Ann", "2;B0b")
    land(spark, shifts, "s1", 1, f"10;1;{TIMES}", f"11;3;{TIMES}", f"12;2;{TIMES}", f"13;;{TIMES}", "14;3;x;x;x;x")
    assert run() == [(10, 1, 2)]
    land(spark, employees, "e2", 5, "3;Cleo", "0;Nobody")
    land(spark, shifts, "s2", 6, f"20;3;{TIMES}", f"21;4;{TIMES}")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(BatchLedger, "commit", fail)
        with pytest.raises(Exception, match="made up"):
            run()
    complete = [(10, 1, 2), (11, 3, 5), (13, 0, 5), (20, 3, 6)]
    assert run() == run() == complete
    land(spark, employees, "e3", 7, "3;Again", "4;Dan")  # id 3 is taken, so the file fails
    land(spark, employees, "e4", 8, "4;Dan")
    assert run() == [*complete, (21, 4, 8)]
