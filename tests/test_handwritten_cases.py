"""Hand-written staged rows for every rule boundary, with exact messages and report values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from punchclock import schemas
from punchclock.operators import reports, validation

EMPLOYEES = [
    (0, "Żaneta Ćma"),
    (1, " "),
    (2, ""),
    (3, "Anna-Maria Lis"),
    (4, "é"),
    (5, "Jan Lis"),
    (-6, "R2"),
]

SHIFTS = [
    (1, 0, "2.01.2023", "8:00:00", "02.01.2023", "16:00:00"),
    (2, 0, "31.01.2023", "22:00:00", "1.02.2023", "07:30:00"),
    (3, 1, "3.01.2023", "08:00:00", "3.01.2023", "08:00:00"),
    (4, 0, "31.02.2023", "08:00:00", "1.03.2023", "08:00:00"),
    (5, 0, "4.01.2023", "08:00:00", "4.01.2023", "24:00:00"),
    (6, 0, "4.1.2023", "08:00:00", "4.01.2023", "16:00"),
    (7, 0, "5.01.2023", "16:00:00", "5.01.2023", "08:00:00"),
    (8, 3, "5.01.2023", "08:00:00", "5.01.2023", "16:00:00"),
    (9, 99, "5.01.2023", "08:00:00", "5.01.2023", "16:00:00"),
    (-10, -1, "5.01.2023", "08:00:00", "5.01.2023", "16:00:00"),
    (11, 5, "26.03.2023", "01:00:00", "26.03.2023", "04:01:00"),
    # Grammar corners: spaces before the time, fractions, zero year, second 60, no seconds.
    (12, 0, "6.01.2023", " 8:00:00", "6.01.2023", "8:00:00.5"),
    (13, 0, "7.01.0000", "08:00:00", "7.01.2023", "09:00:00"),
    (14, 0, "8.01.2023", "08:00:60", "8.01.2023", "09:00:00"),
    (15, 0, "9.01.2023", "08:00:00,123456789", "9.01.2023", "08:00:00.1234567"),
    (16, None, "9.01.2023", "08:00:00", "9.01.2023", "09:00:00"),
    (17, 0, None, "08:00:00", "9.01.2023", "09:00:00"),
    (18, 0, "29.02.2024", "23:59:59", "1.03.2024", "00:00:00"),
    (19, 0, "002.01.2023", "08:00:00", "2.01.2023", "09:00:00"),
]

EXPECTED_RULES = {
    ("employee", 2): ["V2"],
    ("employee", 3): ["V3"],
    ("employee", 4): ["V3"],
    ("employee", -6): ["V1", "V3"],
    ("worktime", 4): ["V6"],
    ("worktime", 5): ["V7", "V8"],
    ("worktime", 6): ["V6", "V7"],
    ("worktime", 7): ["V8"],
    ("worktime", 8): ["V9"],
    ("worktime", 9): ["V9"],
    ("worktime", -10): ["V4", "V5"],
    ("worktime", 13): ["V6"],
    ("worktime", 14): ["V6"],
    ("worktime", 15): ["V8"],
    ("worktime", 17): ["V6"],
    ("worktime", 19): ["V6"],
}


@pytest.fixture(scope="module")
def frames(spark):
    emp = spark.createDataFrame(EMPLOYEES, schemas.STAGED_EMPLOYEES)
    wt = spark.createDataFrame(SHIFTS, schemas.STAGED_WORKTIMES)
    accepted = validation.validate_employees(emp)
    clean = validation.validate_worktimes(wt, accepted)
    return emp, wt, accepted, clean


def test_every_rule_fires_where_expected(frames):
    emp, wt, accepted, _ = frames
    log = validation.validation_errors(
        validation.annotate_employees(emp), validation.annotate_worktimes(wt, accepted)
    ).collect()
    got: dict = {}
    for r in sorted(log, key=lambda r: r["id"]):
        got.setdefault((r["entity"], r["record_id"]), []).append(r["rule"])
    assert got == EXPECTED_RULES
    assert sorted(r["id"] for r in log) == list(range(1, len(log) + 1))


def test_messages_are_exact(frames):
    emp, wt, accepted, _ = frames
    msgs = {
        (r["entity"], r["record_id"], r["rule"]): r["message"]
        for r in validation.violation_rows(
            validation.annotate_employees(emp), validation.annotate_worktimes(wt, accepted)
        ).collect()
    }
    assert msgs[("employee", -6, "V1")] == "Employee ID -6 is invalid"
    assert msgs[("employee", 2, "V2")] == "Employee (id: 2); Employee full name is empty"
    assert msgs[("employee", 3, "V3")] == "Employee (id: 3); Employee full name contains invalid characters"
    assert msgs[("worktime", -10, "V4")] == "WorkTime ID -10 is invalid"
    assert msgs[("worktime", -10, "V5")] == "WorkTime (id: -10); Employee ID -1 is invalid"
    assert msgs[("worktime", 4, "V6")] == "WorkTime (id: 4); Start date and time is invalid"
    assert msgs[("worktime", 5, "V7")] == "WorkTime (id: 5); Stop date and time is invalid"
    assert msgs[("worktime", 7, "V8")] == "WorkTime (id: 7); Start date and time is after stop date and time"
    assert msgs[("worktime", 9, "V9")] == "WorkTime (id: 9); Employee ID 99 does not exist"


def test_clean_shifts_are_typed(frames):
    *_, clean = frames
    rows = {r["id"]: r for r in clean.collect()}
    # Shift 16 has no employee id, which reads as employee 0, an accepted employee here.
    assert set(rows) == {1, 2, 3, 11, 12, 16, 18}
    assert rows[12]["start_time"] == "08:00:00" and rows[12]["stop_ts"].microsecond == 500000
    assert str(rows[2]["stop_date"]) == "2023-02-01"


@pytest.mark.parametrize(
    "month,year,absent,hours,overtime",
    [
        (1, 2023, {5}, {0: Decimal("17.500000"), 1: Decimal("0.000000")}, {0: Decimal("1.500000"), 1: Decimal("0.000000")}),
        (2, 2023, {0, 1, 5}, {}, {}),
        (3, 2023, {0, 1}, {5: Decimal("3.016666")}, {5: Decimal("0.000000")}),
        (13, 2023, {0, 1, 5}, {}, {}),
    ],
)
def test_reports(frames, month, year, absent, hours, overtime):
    _, _, accepted, clean = frames
    # Leave out the grammar-corner shifts so the expected values stay those of the cases above.
    clean = clean.where("id not in (12, 16, 18)")
    got_absent = {r["ID"] for r in reports.absent_employees_report(accepted, clean, month, year).collect()}
    got_hours = {r["ID"]: r["Godziny"] for r in reports.work_hours_report(accepted, clean, month, year).collect()}
    got_ot = {r["ID"]: r["Nadgodziny"] for r in reports.overtime_report(accepted, clean, month, year).collect()}
    assert got_absent == absent
    assert got_hours == hours
    assert got_ot == overtime
