"""Jobs for the monthly reports: one month, all months, and the logged report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchclock.operators import loading, reports, validation
from punchclock.plans.context import Timesheets
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, FileKind


def absent_employees_report(spark: SparkSession, tables_dir: str, month: int = 1, year: int = 2023) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.absent_employees_report(t.accepted_employees, t.clean_worktimes, month, year)


def work_hours_report(spark: SparkSession, tables_dir: str, month: int = 1, year: int = 2023) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.work_hours_report(t.accepted_employees, t.clean_worktimes, month, year)


def overtime_report(spark: SparkSession, tables_dir: str, month: int = 1, year: int = 2023) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.overtime_report(t.accepted_employees, t.clean_worktimes, month, year)


def monthly_hours_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.monthly_hours_all_months(t.accepted_employees, t.clean_worktimes)


def monthly_overtime_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.monthly_overtime_all_months(t.accepted_employees, t.clean_worktimes)


def monthly_absence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.monthly_absence_counts(t.accepted_employees, t.clean_worktimes)


def cumulative_hours_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_hours_year_to_date(monthly_hours_all_months(spark, tables_dir))


def month_over_month_hours_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month_hours_change(monthly_hours_all_months(spark, tables_dir))


def daily_overtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return reports.daily_overtime_report(t.accepted_employees, t.clean_worktimes)


def _staged_with_arrival(lines: DataFrame, layout: FileKind) -> DataFrame:
    rows, files = loading.staged_rows(lines, layout)
    return rows.join(files.select("file_name", "received_at"), "file_name")


def reports_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each logged request from the files that had been delivered when it was made.

    Whether a file loads depends on earlier files alone, so one load of all files tells what
    was staged at any time.
    """
    t = Timesheets(spark, tables_dir)
    employees = validation.validate_employees(_staged_with_arrival(t.employee_lines, EMPLOYEE_FILE), "received_at")
    accepted = validation.accepted_worktimes(_staged_with_arrival(t.shift_lines, WORKTIME_FILE), employees)
    return reports.reports_as_of_request(employees, validation.typed_worktimes(accepted, "received_at"), t.report_calls)
