"""Reports over published clean tables.

After ``pipeline.validate_staged_data`` (or ``timesheet_etl_run``) has published the clean
employees and the clean shifts partitioned by start month, monthly reports need not parse
the staged text again: they read the current version of the clean tables, and the month
predicate prunes the shift table to one ``start_month`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchclock.operators import reports
from punchclock.sources import tables


def _published(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    employees, shifts = tables.read_current(spark, root, "employees", "worktimes")
    return employees, shifts


def absent_employees_report(spark: SparkSession, published_root: str, month: int = 1, year: int = 2023) -> DataFrame:
    employees, shifts = _published(spark, published_root)
    return reports.absent_employees_report(employees, shifts, month, year)


def work_hours_report(spark: SparkSession, published_root: str, month: int = 1, year: int = 2023) -> DataFrame:
    employees, shifts = _published(spark, published_root)
    return reports.work_hours_report(employees, shifts, month, year)


def overtime_report(spark: SparkSession, published_root: str, month: int = 1, year: int = 2023) -> DataFrame:
    employees, shifts = _published(spark, published_root)
    return reports.overtime_report(employees, shifts, month, year)


def monthly_hours_all_months(spark: SparkSession, published_root: str) -> DataFrame:
    employees, shifts = _published(spark, published_root)
    return reports.monthly_hours_all_months(employees, shifts.drop("start_month"))
