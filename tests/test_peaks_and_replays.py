"""Peaks of staffing against a plain sweep, name histories, and shifts judged again."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, time

import pytest

from punchclock.operators import validation
from punchclock.plans import analytics, loading, replay, rules
from punchclock.plans import reference_sql as ref
from punchclock.plans.context import Timesheets
from punchclock.session import fresh_location
from punchclock.sources import tables
from tests.helpers import assert_same_rows, duck

SHIFTS = "id long, employee_id long, start_ts timestamp_ntz, stop_ts timestamp_ntz"


def plain_peaks(shifts):
    """(day, peak, since) by following all arrivals and departures in order of time."""
    periods = defaultdict(list)
    for _, employee, start, stop in sorted(shifts, key=lambda s: s[2]):
        mine = periods[employee or 0]
        if start == stop:
            continue
        if mine and start <= mine[-1][1]:
            mine[-1][1] = max(mine[-1][1], stop)
        else:
            mine.append([start, stop])
    changes = defaultdict(int)
    days = {s[2].date() for s in shifts}
    for day in days:
        changes[datetime.combine(day, time())] += 0
    for start, stop in (p for mine in periods.values() for p in mine):
        changes[start] += 1
        changes[stop] -= 1
    peaks, at_work = {}, 0
    for at in sorted(changes):
        at_work += changes[at]
        if at_work > peaks.get(at.date(), (-1,))[0]:
            peaks[at.date()] = (at_work, at)
    return sorted((day, *peaks[day]) for day in days)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_peaks_equal_a_plain_sweep(spark, request, folder):
    path = request.getfixturevalue(folder)
    shifts = [tuple(r) for r in Timesheets(spark, path).clean_worktimes.select(*[c.split()[0] for c in SHIFTS.split(", ")]).collect()]
    assert sorted(map(tuple, analytics.peak_staffing_per_day(spark, path).collect())) == plain_peaks(shifts)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_name_history_equals_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = loading.employee_name_history(spark, path).collect()
    assert_same_rows(got, duck(path, ref.EMPLOYEE_NAME_HISTORY_SQL))
    now = {r.employee_id: r.full_name for r in got if r.valid_to is None}
    assert len(now) == len({r.employee_id for r in got})
    assert all(now[r.employee_id] == r.full_name for r in loading.employee_master_upsert(spark, path).collect())


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_replayed_shifts_are_published_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    t, root = Timesheets(spark, path), fresh_location(spark, "replay")
    got = replay.replay_rejected_shifts(spark, path, dest=root).collect()
    merged = loading.merged_employees(t.staged_employees, t.employee_lines)
    names = {r.employee_id: r.full_name for r in validation.validate_employees(merged).collect()}
    unknown = {r.id: r.employee_id or 0 for r in rules.worktime_employee_unknown(spark, path).collect()}
    assert got and {r.id: (r.employee_id, r.full_name) for r in got} == {i: (e, names[e]) for i, e in unknown.items() if e in names}

    accepted = {r.id for r in t.clean_worktimes.select("id").collect()}
    for _ in range(2):
        employees, shifts, log = tables.read_current(spark, root, "employees", "worktimes", "validation_errors")
        published = [r.id for r in shifts.select("id").collect()]
        assert len(published) == len(set(published)) and set(published) == accepted | {r.id for r in got}
        assert shifts.join(employees, "employee_id", "left_anti").count() == 0
        assert {r.record_id for r in log.where("rule = 'V9'").collect()} == set(unknown) - {r.id for r in got}
        assert replay.replay_rejected_shifts(spark, path, dest=root).count() == 0
