"""Jobs for the row rules, the validated tables, the violation log and the constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock import schemas
from punchclock.operators import constraints, joins, validation
from punchclock.plans import loading
from punchclock.plans.context import Timesheets
from punchclock.session import fresh_location
from punchclock.sources import tables


def _employee_rule(code: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = Timesheets(spark, tables_dir)
        return validation.employee_rule_violations(t.staged_employees, code)

    job.__name__ = validation.RULES[code].name
    job.__doc__ = f"Staged employees breaking rule {code} ({job.__name__}), with its message."
    return job


def _worktime_rule(code: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = Timesheets(spark, tables_dir)
        return validation.worktime_rule_violations(t.staged_worktimes, code, t.accepted_employees)

    job.__name__ = validation.RULES[code].name
    job.__doc__ = f"Staged shifts breaking rule {code} ({job.__name__}), with its message."
    return job


employee_id_negative = _employee_rule("V1")
employee_name_empty = _employee_rule("V2")
employee_name_charset = _employee_rule("V3")
worktime_id_negative = _worktime_rule("V4")
worktime_employee_negative = _worktime_rule("V5")
worktime_start_invalid = _worktime_rule("V6")
worktime_stop_invalid = _worktime_rule("V7")
worktime_start_after_stop = _worktime_rule("V8")
worktime_employee_unknown = _worktime_rule("V9")


def validate_employees(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Accepted employees, published as the clean employee table's new version and read back."""
    t = Timesheets(spark, tables_dir)
    dest = dest or fresh_location(spark, "employees")
    return tables.replace_table(t.accepted_employees, dest)


def validate_worktimes(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Accepted shifts, typed, published as the clean shift table's new version and read back."""
    t = Timesheets(spark, tables_dir)
    dest = dest or fresh_location(spark, "worktimes")
    return tables.replace_table(t.clean_worktimes, dest)


def validation_error_log(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The numbered violation log of V1-V9, published as a new version and read back."""
    t = Timesheets(spark, tables_dir)
    log = validation.validation_errors(
        validation.annotate_employees(t.staged_employees),
        validation.annotate_worktimes(t.staged_worktimes, t.accepted_employees),
    )
    dest = dest or fresh_location(spark, "validation_errors")
    return tables.replace_table(log, dest)


def parse_shift_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    parsed = validation.parse_worktimes(t.staged_worktimes)
    return parsed.select(
        "id",
        F.col("start.ts").alias("start_ts"),
        F.col("stop.ts").alias("stop_ts"),
        F.col("start.ts").cast("date").alias("start_date"),
        F.col("stop.ts").cast("date").alias("stop_date"),
    )


def shift_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    parsed = validation.parse_worktimes(t.staged_worktimes)
    return parsed.where(F.col("start").isNotNull() & F.col("stop").isNotNull()).select(
        "id", (F.col("stop.sec") - F.col("start.sec")).alias("seconds")
    )


def shifts_starting_in_month(spark: SparkSession, tables_dir: str, month: int = 1, year: int = 2023) -> DataFrame:
    from punchclock.operators.reports import in_month

    t = Timesheets(spark, tables_dir)
    parsed = validation.parse_worktimes(t.staged_worktimes)
    return parsed.where(in_month(F.col("start.ts").cast("date"), month, year)).select(
        *[f.name for f in schemas.STAGED_WORKTIMES.fields]
    )


def shifts_with_accepted_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return joins.shifts_with_employee(t.staged_worktimes, t.accepted_employees).select("id", "employee_id")


def orphan_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return joins.orphan_shifts(t.staged_worktimes, t.staged_employees, t.accepted_employees)


def employee_shift_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    return joins.employee_shifts(t.accepted_employees, t.clean_worktimes)


def null_staged_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    emp = constraints.null_fields(t.staged_employees, "employee", "employee_id", schemas.STAGED_COLUMNS["employee"])
    wt = constraints.null_fields(t.staged_worktimes, "worktime", "id", schemas.STAGED_COLUMNS["worktime"])
    return emp.unionByName(wt)


def missing_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids that otherwise valid shifts refer to, with 'rejected' or 'missing'."""
    t = Timesheets(spark, tables_dir)
    unknown = validation.worktime_rule_violations(t.staged_worktimes, "V9", t.accepted_employees)
    per_id = unknown.groupBy(F.coalesce("employee_id", F.lit(0).cast("long")).alias("employee_id")).agg(
        F.count(F.lit(1)).alias("shifts")
    )
    staged_ids = t.staged_employees.select("employee_id", F.lit(True).alias("_staged"))
    return per_id.join(staged_ids, "employee_id", "left").select(
        "employee_id",
        "shifts",
        F.when(F.col("_staged"), F.lit("rejected")).otherwise(F.lit("missing")).alias("status"),
    )


def rejected_shifts_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    ann = validation.annotate_worktimes(t.staged_worktimes, t.accepted_employees)
    rejected = ann.where(F.size("violations") > 0)
    return rejected.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform("violations", lambda v: v["rule"]))))).alias("rules"),
    )


def _annotated(t: Timesheets):
    return (
        validation.annotate_employees(t.staged_employees),
        validation.annotate_worktimes(t.staged_worktimes, t.accepted_employees),
    )


def staging_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged, accepted, rejected and violation counts per entity after validation."""
    t = Timesheets(spark, tables_dir)
    log = validation.violation_rows(*_annotated(t))
    return reconcile("employee", t.staged_employees, t.accepted_employees, log, "employee_id").unionByName(
        reconcile("worktime", t.staged_worktimes, t.clean_worktimes, log, "id")
    )


def reconcile(entity: str, staged: DataFrame, accepted: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Compare the staged rows of one entity with the accepted rows and the violation log.

    ``rejected_without_violation`` counts staged rows that are neither accepted nor logged.
    """
    passed = accepted.select(F.col(key).alias("record_id"), F.lit(1).alias("_passed"))
    logged = log.where(F.col("entity") == entity).groupBy("record_id").agg(F.count(F.lit(1)).alias("_logged"))
    rows = staged.select(F.col(key).alias("record_id")).join(passed, "record_id", "left").join(logged, "record_id", "left")
    gone = F.col("_passed").isNull()
    return rows.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count("_passed").alias("accepted"),
        F.count(F.when(gone, 1)).alias("rejected"),
        F.coalesce(F.sum("_logged"), F.lit(0)).cast("long").alias("violations"),
        F.count(F.when(gone & F.col("_logged").isNull(), 1)).alias("rejected_without_violation"),
    ).select(F.lit(entity).alias("entity"), "*")


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean shifts whose employee no longer passes once the delivered names are merged in."""
    t = Timesheets(spark, tables_dir)
    merged = loading.merged_employees(t.staged_employees, t.employee_lines)
    orphans = constraints.foreign_key_violations(t.clean_worktimes, validation.validate_employees(merged), "employee_id")
    return orphans.select("id", "employee_id").join(merged, "employee_id", "left").select("id", "employee_id", "full_name")


def error_counts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    rows = validation.violation_rows(*_annotated(t))
    return rows.groupBy("rule", "entity").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("record_id").alias("records")
    )
