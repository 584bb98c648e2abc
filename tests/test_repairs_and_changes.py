"""Misformatted shifts read again, and what deliveries change in the clean tables."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from punchclock import schemas
from punchclock.functions.timestamps import parse_misformatted_instant
from punchclock.plans import changes, replay, rules
from punchclock.plans.context import Timesheets
from punchclock.session import fresh_location
from punchclock.sources import tables

DAY_FIRST = re.compile(r"(?P<d>[0-9]{1,2})\.(?P<m>[0-9]{1,2})\.(?P<y>[0-9]{4})")
ISO = re.compile(r"(?P<y>[0-9]{4})-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})")
TIME = re.compile(r" *([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:[.,]([0-9]+))?)?")


def plain_instant(day, time):
    """The instant by Python's own calendar, or None."""
    if day is None or time is None:
        return None
    date, clock = DAY_FIRST.fullmatch(day) or ISO.fullmatch(day), TIME.fullmatch(time)
    if not date or not clock:
        return None
    hour, minute, second, fraction = clock.groups()
    try:
        return datetime(int(date["y"]), int(date["m"]), int(date["d"]), int(hour), int(minute), int(second or 0), int(((fraction or "") + "000000")[:6]))
    except ValueError:
        return None


def test_other_layouts_are_read_only_if_they_mean_one_instant(spark):
    days = ["1.2.2024", "01.12.2024", "2024-02-29", "2023-02-29", "2024-2-01", "1/2/2024", "1.2.24", "1.13.2024", "31.4.2024", "2024-01-05 ", "", None, "1.2.2024x"]
    times = ["8:00", "8:00:00", " 8:05", "08:00:00.1234567", "24:00", "8:60", "8:00 AM", "8:0", "8:00:", "8:00,5", "8.00", "", None]
    rows = [(d, t) for d in days for t in times]
    read = spark.createDataFrame(rows, "d string, t string").select("d", "t", parse_misformatted_instant("d", "t")["ts"].alias("ts")).collect()
    assert {(r.d, r.t): r.ts for r in read} == {(d, t): plain_instant(d and d.strip(), t) for d, t in rows}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_repaired_shifts_equal_plain_reading_and_are_published_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    t, root = Timesheets(spark, path), fresh_location(spark, "repaired")
    got = sorted(map(tuple, replay.repair_misformatted_shifts(spark, path, dest=root).collect()))
    invalid = {r.id for rule in (rules.worktime_start_invalid, rules.worktime_stop_invalid) for r in rule(spark, path).collect()}
    known = {r.employee_id for r in t.accepted_employees.collect()}
    want = []
    for r in t.staged_worktimes.collect():
        start, stop = plain_instant(r.start_date, r.start_time), plain_instant(r.stop_date, r.stop_time)
        if r.id in invalid and r.id >= 0 and (r.employee_id or 0) in known and start and stop and start <= stop:
            want.append((r.id, r.employee_id or 0, start, stop))
    assert got == sorted(want)
    assert got or folder == "odd"
    assert replay.repair_misformatted_shifts(spark, path, dest=root).count() == 0
    (shifts,) = tables.read_current(spark, root, "worktimes")
    assert sorted(r.id for r in shifts.select("id").collect()) == sorted([r.id for r in t.clean_worktimes.select("id").collect()] + [r[0] for r in got])


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_changes_lead_from_the_old_clean_tables_to_the_new(spark, request, folder):
    path = request.getfixturevalue(folder)
    t, root = Timesheets(spark, path), fresh_location(spark, "changes")
    got = changes.clean_table_changes(spark, path, dest=root).collect()
    new_employees, new_shifts = tables.read_current(spark, root, "employees", "worktimes")
    employees = {r.employee_id: r.full_name for r in t.accepted_employees.collect()}
    shifts = {r.id: (r.employee_id, r.start_ts, r.stop_ts) for r in t.clean_worktimes.collect()}
    for c in got:
        table, row = (employees, c.full_name) if c.entity == "employee" else (shifts, (c.employee_id, c.start_ts, c.stop_ts))
        assert (c.record_id in table) == (c.change != "insert")
        if c.change == "delete":
            del table[c.record_id]
            assert tuple(c)[3:] == (None,) * 4
        else:
            assert table.get(c.record_id) != row and (c.entity == "employee" or c.change == "insert")
            table[c.record_id] = row
    assert employees == {r.employee_id: r.full_name for r in new_employees.collect()}
    assert shifts == {r.id: (r.employee_id, r.start_ts, r.stop_ts) for r in new_shifts.collect()}

    gone = {c.record_id for c in got if (c.entity, c.change) == ("worktime", "delete")}
    assert gone == {r.id for r in rules.foreign_key_violations(spark, path).collect()}
    added = {c.record_id for c in got if (c.entity, c.change) == ("worktime", "insert")}
    assert added >= {r.id for r in replay.replay_rejected_shifts(spark, path).collect()}
    assert changes.clean_table_changes(spark, path, dest=root).count() == 0


def test_differences_tell_nulls_from_missing_rows(spark):
    old = spark.createDataFrame([(1, None), (2, "Ann"), (3, "Bo"), (4, None)], schemas.STAGED_EMPLOYEES)
    new = spark.createDataFrame([(1, None), (2, "ann"), (4, "Di"), (5, None)], schemas.STAGED_EMPLOYEES)
    got = changes.differences("employee", "employee_id", old, new).select("record_id", "change", "employee_id", "full_name")
    assert sorted(map(tuple, got.collect())) == [(2, "update", 2, "ann"), (3, "delete", None, None), (4, "update", 4, "Di"), (5, "insert", 5, None)]


def test_changes_are_listed_without_shuffling_clean_shifts(spark, monkeypatch):
    # All rows are made up for the test. Bo's new name breaks a rule, Cy's is right now, and Di is new.
    times = ("1.02.2024", "8:00:00", "1.02.2024", "16:00:00")
    arrived = datetime(2024, 3, 1)
    start = {
        "temp_employees": spark.createDataFrame([(1, "Ann"), (2, "Bo"), (3, "C1")], schemas.STAGED_EMPLOYEES),
        "temp_worktimes": spark.createDataFrame([(i, e, *times) for i, e in ((1, 1), (2, 2), (3, 3), (4, 5), (5, None))], schemas.STAGED_WORKTIMES),
    }
    files = {"temp_employees": ["2;B0", "3;Cy", "5;Di"], "temp_worktimes": [";".join((i, *times)) for i in ("10;1", "11;2", "12;3", "13;9")]}
    delivered = {
        name: spark.createDataFrame([(name, n, line, arrived) for n, line in enumerate(["header", *lines], 1)], "file_name string, line_no long, line string, received_at timestamp_ntz")
        for name, lines in files.items()
    }
    plans, write = {}, tables.write_table

    def watched(df, path, *by):
        plans[path.split("/")[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, path, *by)

    monkeypatch.setattr(tables, "write_table", watched)
    got = changes.merge_deliveries(spark, fresh_location(spark, "changes"), start, delivered).collect()
    assert sorted((c.entity, c.record_id, c.change, c.employee_id) for c in got) == [
        ("employee", 2, "delete", None), ("employee", 3, "insert", 3), ("employee", 5, "insert", 5),
        ("worktime", 2, "delete", None), ("worktime", 3, "insert", 3), ("worktime", 4, "insert", 5),
        ("worktime", 10, "insert", 1), ("worktime", 12, "insert", 3),
    ]
    assert "BroadcastExchange" in plans["changes"] and "Exchange hashpartitioning" not in plans["changes"]
