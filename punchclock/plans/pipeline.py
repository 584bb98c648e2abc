"""The validator run and the end-to-end load-validate-publish run.

All tables of a run go into one new version folder, which becomes current when the last
table is written (see ``punchclock.sources.tables``). Readers therefore switch to the new
tables together, and a run that fails at any step leaves all earlier tables in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock import schemas
from punchclock.operators import constraints, loading, validation
from punchclock.plans.context import Timesheets
from punchclock.session import checkpoint_dir, output_root
from punchclock.sources import tables
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, read_delivered_files


def start_month(start_date: str = "start_date") -> F.Column:
    return F.date_format(F.col(start_date), "yyyy-MM")


def validate_and_publish(
    staged_employees: DataFrame, staged_worktimes: DataFrame, dest: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Judge both staging tables, then publish clean tables and the violation log together.

    Returns the per-row judgement (entity, record_id, violations, accepted) and the
    published tables read back, keyed 'employees', 'worktimes', 'validation_errors'.
    """
    version = tables.new_version(dest)
    result = validate_into(staged_employees, staged_worktimes, version)
    tables.commit_version(staged_employees.sparkSession, version)
    return result


def validate_into(
    staged_employees: DataFrame, staged_worktimes: DataFrame, version: str, keys_checked: bool = False, also: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the outcome of :func:`validate_and_publish` into a version that isn't current yet.

    ``keys_checked`` tells that the staging keys are known to be unique. Clean shifts keep
    the columns ``also`` of the staged ones.
    """
    spark = staged_employees.sparkSession
    checkpoint_dir(spark)
    # Staging keys are primary keys (C1); a violation stops the run before any write.
    if not keys_checked:
        constraints.assert_no_rows(constraints.duplicate_keys(staged_employees, "employee_id"), "employee staging key")
        constraints.assert_no_rows(constraints.duplicate_keys(staged_worktimes, "id"), "shift staging key")
    emp = validation.annotate_employees(staged_employees).checkpoint(eager=True)
    accepted_emp = emp.where(F.size("violations") == 0).select("employee_id", "full_name")
    wt = validation.annotate_worktimes(staged_worktimes, accepted_emp).drop("_emp", "_known").checkpoint(eager=True)
    clean_shifts = validation.typed_worktimes(wt.where(F.col("accepted")), *also)
    # Every clean shift refers to a clean employee (C2); null ids are exempt.
    constraints.assert_no_rows(
        constraints.foreign_key_violations(clean_shifts, accepted_emp, "employee_id"), "clean shift employee"
    )
    log = validation.validation_errors(emp, wt)
    judged = emp.select(
        F.lit("employee").alias("entity"), F.col("employee_id").alias("record_id"), F.size("violations").alias("violations")
    ).unionByName(
        wt.select(F.lit("worktime").alias("entity"), F.col("id").alias("record_id"), F.size("violations").alias("violations"))
    ).withColumn("accepted", F.col("violations") == 0)
    by_month = clean_shifts.withColumn("start_month", start_month())
    published = {
        "employees": tables.write_table(accepted_emp, f"{version}/employees"),
        "worktimes": tables.write_table(by_month, f"{version}/worktimes", "start_month").drop("start_month"),
        "validation_errors": tables.write_table(log, f"{version}/validation_errors"),
    }
    return judged, published


def validate_staged_data(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Run the validator over both staging tables and publish its three output tables."""
    t = Timesheets(spark, tables_dir)
    judged, _ = validate_and_publish(t.staged_employees, t.staged_worktimes, dest or f"{output_root(spark)}/validated")
    return judged


def publish_clean_shifts_by_month(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the clean shift table partitioned by start month (yyyy-MM) and read it back.

    Reports filtering on start_month read only that month's folder (partition pruning).
    """
    t = Timesheets(spark, tables_dir)
    table = dest or f"{output_root(spark)}/clean_shifts_by_month"
    rows = t.clean_worktimes.withColumn("start_month", start_month())
    published = tables.replace_table(rows, table, "start_month")
    return published.select(*[f.name for f in schemas.CLEAN_WORKTIMES.fields], "start_month")


def run_pipeline_on_lines(employee_lines: DataFrame, shift_lines: DataFrame, root: str) -> DataFrame:
    """Delivered lines to staging to clean tables; returns the published clean shifts.

    Both staging tables start empty and are replaced, as are the clean tables and the
    violation log, so a rerun leaves the same five tables. Readers see all five change at
    once, or none if a step fails.
    """
    spark = shift_lines.sparkSession
    version = tables.new_version(root)
    emp_rows, _ = loading.staged_rows(employee_lines, EMPLOYEE_FILE)
    wt_rows, _ = loading.staged_rows(shift_lines, WORKTIME_FILE)
    staged_emp = tables.write_table(emp_rows.drop("file_name"), f"{version}/temp_employees")
    staged_wt = tables.write_table(wt_rows.drop("file_name"), f"{version}/temp_worktimes")
    _, published = validate_into(staged_emp, staged_wt, version)
    tables.commit_version(spark, version)
    return published["worktimes"].select(*[f.name for f in schemas.CLEAN_WORKTIMES.fields])


def timesheet_etl_run(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """End-to-end run over the delivered-lines tables of a folder."""
    t = Timesheets(spark, tables_dir)
    return run_pipeline_on_lines(t.employee_lines, t.shift_lines, dest or f"{output_root(spark)}/etl")


def run_pipeline(spark: SparkSession, employees_path: str, worktimes_path: str, dest: str) -> DataFrame:
    """End-to-end run over folders of delivered CSV files (read whole, line by line)."""
    return run_pipeline_on_lines(
        read_delivered_files(spark, employees_path), read_delivered_files(spark, worktimes_path), dest
    )
