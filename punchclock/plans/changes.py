"""Deliveries into existing staging, with a list of what they change in the clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.operators import validation
from punchclock.operators.joins import broadcast_if_small
from punchclock.plans.context import Timesheets
from punchclock.plans.incremental import stage_deliveries
from punchclock.plans.loading import merged_employees
from punchclock.plans.pipeline import validate_into
from punchclock.session import fresh_location
from punchclock.sources import staging, tables

CHANGE = ("entity", "record_id", "change", "employee_id", "full_name", "start_ts", "stop_ts")


def differences(entity: str, key: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of a clean table that were inserted, updated or deleted, by a key that is unique in both.

    Columns that ``old`` and ``new`` share are compared exactly, nulls included. A change holds the
    new row, and nulls for a deleted one and for columns that the table doesn't have.
    """
    compared = [c for c in old.columns if c != key]
    before = old.select(F.col(key).alias("record_id"), F.struct(F.lit(True), *compared).alias("_old"))
    after = new.select(
        F.col(key).alias("record_id"), F.struct(F.lit(True), *compared).alias("_compared"), F.struct(*new.columns).alias("_new")
    )
    change = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "delete")
        .when(~F.col("_old").eqNullSafe(F.col("_compared")), "update")
    )
    both = before.join(after, "record_id", "full").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select(F.lit(entity).alias("entity"), "record_id", "change", *_values(new.columns, "_new."))


def _values(held: list[str], within: str = "") -> list[Column]:
    """The values that a change shows, null where the table has no such column."""
    return [
        (F.col(f"{within}{name}") if name in held else F.lit(None)).cast(kind).alias(name)
        for name, kind in (("employee_id", "long"), ("full_name", "string"), ("start_ts", "timestamp_ntz"), ("stop_ts", "timestamp_ntz"))
    ]


def shift_changes(change: str, shifts: DataFrame) -> DataFrame:
    """Shifts that were all inserted or all deleted, as rows of the list of changes."""
    held = shifts.columns if change == "insert" else []
    return shifts.select(F.lit("worktime").alias("entity"), F.col("id").alias("record_id"), F.lit(change).alias("change"), *_values(held))


def merge_deliveries(spark: SparkSession, root: str, start: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> DataFrame:
    """Merge delivered files into both staging tables, publish the outcome, and return its changes.

    Delivered names replace staged ones; shift files are appended whole or not at all. Staging
    and clean tables are those of the current version below ``root``, or ``start`` and its valid
    rows if there is none. New staging, clean tables, violation log and the list of changes become
    current together. Applying the changes to the old clean tables gives the new ones, so a
    further run with the same files lists none.
    """
    version, earlier_parts, shifts = tables.new_version(root), staging.current_parts(spark, root), None
    if earlier_parts:
        staged, employees, shifts = tables.read_current(spark, root, "temp_employees", "employees", "worktimes")
    else:
        staged = start["temp_employees"]
        employees = validation.validate_employees(staged)
    merged = tables.write_table(merged_employees(staged, delivered["temp_employees"]), f"{version}/temp_employees")
    name = "temp_worktimes"
    parts = stage_deliveries(spark, root, version, {name: start[name]}, {name: delivered[name]})
    _, published = validate_into(merged, staging.union_of(spark, parts, name), version, keys_checked=True)
    people = differences("employee", "employee_id", employees, published["employees"]).checkpoint()

    # Staged shifts never change. Which ones are clean changes with their employees alone, so only
    # shifts of employees that came or went are looked at, and the newly staged ones. Those are
    # judged once more, which moves less data than finding them among all clean shifts.
    came, went = (
        broadcast_if_small(people.where(F.col("change") == c).select(F.col("record_id").alias("employee_id"))) for c in ("insert", "delete")
    )
    if shifts is None:
        theirs = start[name].withColumn("employee_id", F.coalesce("employee_id", F.lit(0).cast("long")))
        gone = validation.validate_worktimes(theirs.join(went, "employee_id", "left_semi"), employees)
    else:
        gone = shifts.join(went, "employee_id", "left_semi")
    theirs = published["worktimes"].join(came, "employee_id", "left_semi")
    delivered_shifts = validation.validate_worktimes(staging.rows_staged_in(spark, version, name), published["employees"])
    new = theirs.unionByName(delivered_shifts.join(came, "employee_id", "left_anti"))
    changes = people.unionByName(shift_changes("delete", gone)).unionByName(shift_changes("insert", new))
    listed = tables.write_table(changes.select(*CHANGE), f"{version}/changes")
    tables.commit_version(spark, version)
    return listed


def clean_table_changes(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Merge the delivered files of a folder into its staged tables and list what changes."""
    t = Timesheets(spark, tables_dir)
    start = {"temp_employees": t.staged_employees, "temp_worktimes": t.stored_worktimes}
    delivered = {"temp_employees": t.employee_lines, "temp_worktimes": t.shift_lines}
    return merge_deliveries(spark, dest or fresh_location(spark, "changes"), start, delivered)
