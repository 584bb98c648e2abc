"""Judge rejected shifts again: once their employees have been delivered, or in another layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.operators import validation
from punchclock.plans import pipeline
from punchclock.plans.context import Timesheets
from punchclock.plans.loading import merged_employees
from punchclock.session import checkpoint_dir, fresh_location
from punchclock.sources import tables


def replay_into(root: str, staged_worktimes: DataFrame, merged: DataFrame) -> DataFrame:
    """Publish the shifts that were rejected for their employee alone and are right by now.

    ``root`` holds the tables of a validation run, ``merged`` all employees as they are now.
    The violation log tells which shifts to judge, so no other is read in full. The new
    version has the accepted employees, all earlier clean shifts and the new ones, and a log
    without the violations that no longer hold: a further run finds nothing more to publish.
    Employees of earlier clean shifts stay, even if their new name breaks a rule.
    Returns the shifts that this run publishes, with their employee's name.
    """
    spark = staged_worktimes.sparkSession
    checkpoint_dir(spark)
    employees, log = tables.read_current(spark, root, "employees", "validation_errors")
    accepted = validation.validate_employees(merged).checkpoint()
    unknown = log.where("entity = 'worktime' and rule = 'V9'").select(F.col("record_id").alias("id"))
    rejected = validation.parse_worktimes(staged_worktimes.join(unknown, "id", "left_semi"))
    replayed = validation.typed_worktimes(rejected).join(accepted, "employee_id").checkpoint()

    kept = employees.join(accepted, "employee_id", "left_anti")
    _publish_also(root, accepted.unionByName(kept), replayed.drop("full_name"), log)
    return replayed.select("id", "employee_id", "full_name", "start_ts", "stop_ts")


def _publish_also(root: str, employees: DataFrame, shifts: DataFrame, log: DataFrame) -> None:
    """Publish ``employees``, the clean shifts so far and ``shifts``, and the log without these."""
    spark = shifts.sparkSession
    earlier, version = tables.current_version(spark, root), tables.new_version(root)
    tables.write_table(employees, f"{version}/employees")
    tables.write_table(shifts.withColumn("start_month", pipeline.start_month()), f"{version}/worktimes", "start_month")
    tables.continue_table(spark, version, "worktimes", earlier)
    settled = shifts.select(F.col("id").alias("record_id"), F.lit("worktime").alias("entity"))
    tables.write_table(log.join(settled, ["record_id", "entity"], "left_anti").select(*log.columns), f"{version}/validation_errors")
    tables.commit_version(spark, version)


def repair_into(root: str, staged_worktimes: DataFrame) -> DataFrame:
    """Publish shifts that were rejected for the layout of a date or time and are right otherwise.

    ``root`` holds the tables of a validation run, whose violation log tells which shifts to read
    again. A repaired shift leaves the log, so a further run publishes it no second time.
    Returns the shifts that this run publishes.
    """
    spark = staged_worktimes.sparkSession
    checkpoint_dir(spark)
    employees, log = tables.read_current(spark, root, "employees", "validation_errors")
    invalid = log.where("entity = 'worktime' and rule in ('V6', 'V7')").select(F.col("record_id").alias("id")).distinct()
    misread = staged_worktimes.join(invalid, "id", "left_semi")
    repaired = validation.repaired_worktimes(misread, employees).checkpoint()
    _publish_also(root, employees, repaired, log)
    return repaired.select("id", "employee_id", "start_ts", "stop_ts")


def repair_misformatted_shifts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Recover shifts whose date or time was written in another unambiguous layout.

    The staged tables are validated first if ``dest`` holds no published tables yet.
    """
    t = Timesheets(spark, tables_dir)
    root = dest or fresh_location(spark, "repaired")
    if tables.current_version(spark, root) is None:
        pipeline.validate_and_publish(t.staged_employees, t.staged_worktimes, root)
    return repair_into(root, t.staged_worktimes)


def replay_rejected_shifts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Merge the delivered employee files and publish the shifts this makes acceptable.

    The staged tables are validated first if ``dest`` holds no published tables yet.
    """
    t = Timesheets(spark, tables_dir)
    root = dest or fresh_location(spark, "replayed")
    if tables.current_version(spark, root) is None:
        pipeline.validate_and_publish(t.staged_employees, t.staged_worktimes, root)
    return replay_into(root, t.staged_worktimes, merged_employees(t.staged_employees, t.employee_lines))
