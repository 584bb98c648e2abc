"""Reports as of their request against reports on earlier files alone, and payroll runs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from punchclock.operators import loading, reports, validation
from punchclock.plans import payroll
from punchclock.plans import reports as jobs
from punchclock.plans.context import Timesheets
from punchclock.session import fresh_location
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE

REPORTS = {"absence": reports.absent_employees_report, "hours": reports.work_hours_report, "overtime": reports.overtime_report}
SHIFTS = "id long, employee_id long, start_date date, start_ts timestamp_ntz, stop_ts timestamp_ntz, received_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_requests_see_only_earlier_files(spark, request, folder):
    t = Timesheets(spark, request.getfixturevalue(folder))
    got = defaultdict(list)
    for r in jobs.reports_as_of_request(spark, t.folder).collect():
        got[r.call_id].append(tuple(r)[1:])
    calls = t.report_calls.orderBy("requested_at").collect()
    for call in calls[:: len(calls) // 4]:
        staged = []
        for lines, layout in ((t.employee_lines, EMPLOYEE_FILE), (t.shift_lines, WORKTIME_FILE)):
            rows, _ = loading.staged_rows(lines.where(F.col("received_at") <= F.lit(call.requested_at).cast("timestamp_ntz")), layout)
            staged.append(rows)
        employees = validation.validate_employees(staged[0])
        shifts = validation.validate_worktimes(staged[1], employees)
        rows = REPORTS[call.report](employees, shifts, call.month, call.year).collect() if call.report in REPORTS else []
        want = [(call.report, r.ID, r.Osoba, None if call.report == "absence" else r[2]) for r in rows]
        assert sorted(got[call.call_id], key=repr) == sorted(want, key=repr)


def test_each_request_gets_what_was_known_at_its_time(spark, monkeypatch):
    monkeypatch.setattr(reports, "REQUESTS_PER_ARRAY", 2)
    day = [datetime(2024, 2, n) for n in range(1, 10)]
    employees = spark.createDataFrame([(1, "Ann", day[0]), (2, "Bo", day[4])], "employee_id long, full_name string, received_at timestamp_ntz")
    start = datetime(2024, 1, 5, 8)
    shifts = spark.createDataFrame(
        [(n, e, start.date(), start, start + timedelta(hours=h), at) for n, e, h, at in ((1, 1, 9, day[2]), (2, 1, 10, day[5]), (3, 2, 1, day[1]))], SHIFTS
    )
    asked = [(10 * i + n, report, 1, 2024, day[at]) for n, report in enumerate(("absence", "hours", "overtime", "unknown")) for i, at in enumerate((0, 1, 2, 4, 8))]
    calls = spark.createDataFrame(asked, "call_id long, report string, month int, year int, requested_at timestamp_ntz")
    got = {(r.call_id, r.ID): r.value for r in reports.reports_as_of_request(employees, shifts, calls).collect()}
    nine, ten = Decimal(9), Decimal(19)
    absent = {(0, 1): None, (10, 1): None}
    hours = {(21, 1): nine, (31, 1): nine, (31, 2): Decimal(1), (41, 1): ten, (41, 2): Decimal(1)}
    overtime = {(22, 1): Decimal(1), (32, 1): Decimal(1), (32, 2): Decimal(0), (42, 1): Decimal(3), (42, 2): Decimal(0)}
    assert got == absent | hours | overtime


def plain_run(received, start):
    """First month whose run closes after the arrival, from the month of the start on."""
    month = date(start.year, start.month, 1)
    while True:
        following = (month + timedelta(days=32)).replace(day=1)
        if received < datetime(following.year, following.month, 5):
            return month
        month = following


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_every_shift_is_paid_in_the_first_run_that_knows_it(spark, request, folder):
    t = Timesheets(spark, request.getfixturevalue(folder))
    rows, files = loading.staged_rows(t.shift_lines, WORKTIME_FILE)
    arrived = {r.file_name: r.received_at for r in files.collect()}
    accepted = validation.typed_worktimes(validation.accepted_worktimes(rows, t.accepted_employees), "file_name").collect()
    want = defaultdict(lambda: [0, 0])
    for s in accepted:
        seconds = int((s.stop_ts.replace(microsecond=0) - s.start_ts.replace(microsecond=0)).total_seconds())
        sums = want[plain_run(arrived[s.file_name], s.start_ts), s.employee_id, s.start_ts.date().replace(day=1)]
        sums[0] += seconds
        sums[1] += max(0, seconds * 1_000_000 // 3600 - 8_000_000)
    million = Decimal(1_000_000)
    got = payroll.payroll_runs_with_adjustments(spark, t.folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (s, s * 1_000_000 // 3600 / million, o / million) for k, (s, o) in want.items()}
    assert len(got) == len(want)


def test_closed_runs_stay_as_they_are(spark):
    root, start = fresh_location(spark, "payroll"), datetime(2024, 1, 31, 20)

    def shift(n, received, hours=9):
        return (n, 1, start.date(), start, start + timedelta(hours=hours), received)

    def run(now, *shifts):
        return sorted((r.run_month.month, r.work_month.month, r.seconds // 3600) for r in payroll.close_runs(root, spark.createDataFrame(shifts, SHIFTS), now).collect())

    known, late, later = shift(1, datetime(2024, 2, 4, 23, 59)), shift(2, datetime(2024, 2, 5)), shift(3, datetime(2024, 3, 5), 1)
    assert run(datetime(2024, 2, 4), known) == []
    assert run(datetime(2024, 2, 5), known) == [(1, 1, 9)]
    assert run(datetime(2024, 3, 4), known, late) == [(1, 1, 9)]
    assert run(datetime(2024, 3, 5), known, late) == [(1, 1, 9), (2, 1, 9)]
    assert run(None, known, late, later) == [(1, 1, 9), (2, 1, 9), (3, 1, 1)]
    assert run(None, known, late, later) == [(1, 1, 9), (2, 1, 9), (3, 1, 1)]
