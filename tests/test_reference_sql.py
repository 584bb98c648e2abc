"""Each validation and report job against its DuckDB statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from punchclock.plans import reference_sql as ref
from punchclock.plans import reports, rules
from tests.helpers import assert_same_rows, duck

CASES = [
    ("validate_employees", lambda s, d: rules.validate_employees(s, d), ref.VALIDATE_EMPLOYEES_SQL),
    ("validate_worktimes", lambda s, d: rules.validate_worktimes(s, d), ref.VALIDATE_WORKTIMES_SQL),
    ("parse_shift_times", rules.parse_shift_times, ref.PARSE_SHIFT_TIMES_SQL),
    ("shift_durations", rules.shift_durations, ref.SHIFT_DURATIONS_SQL),
    ("employee_shift_detail", rules.employee_shift_detail, ref.EMPLOYEE_SHIFT_DETAIL_SQL),
    ("absent_2023_01", lambda s, d: reports.absent_employees_report(s, d), ref.absent_employees_report_sql()),
    ("absent_2024_03", lambda s, d: reports.absent_employees_report(s, d, 3, 2024), ref.absent_employees_report_sql(3, 2024)),
    ("absent_13", lambda s, d: reports.absent_employees_report(s, d, 13, 2023), ref.absent_employees_report_sql(13, 2023)),
    ("hours_2023_01", lambda s, d: reports.work_hours_report(s, d), ref.work_hours_report_sql()),
    ("hours_2024_07", lambda s, d: reports.work_hours_report(s, d, 7, 2024), ref.work_hours_report_sql(7, 2024)),
    ("overtime_2023_01", lambda s, d: reports.overtime_report(s, d), ref.overtime_report_sql()),
    ("overtime_2024_02", lambda s, d: reports.overtime_report(s, d, 2, 2024), ref.overtime_report_sql(2, 2024)),
    ("monthly_hours", reports.monthly_hours_all_months, ref.MONTHLY_HOURS_ALL_MONTHS_SQL),
    ("monthly_overtime", reports.monthly_overtime_all_months, ref.MONTHLY_OVERTIME_ALL_MONTHS_SQL),
    ("monthly_absence", reports.monthly_absence_counts, ref.MONTHLY_ABSENCE_COUNTS_SQL),
] + [
    (f"rule_{code}", getattr(rules, rule.name), ref.RULE_VIOLATIONS_SQL[code])
    for code, rule in __import__("punchclock.operators.validation", fromlist=["RULES"]).RULES.items()
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    got = job(spark, folder).collect()
    assert_same_rows(got, duck(folder, sql))


def test_hours_report_is_sorted_descending(spark, sf001):
    rows = reports.work_hours_report(spark, sf001, 1, 2024).collect()
    values = [r["Godziny"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert len(rows) > 0
