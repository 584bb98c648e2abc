"""Monthly payroll runs, with adjustments for shifts that were delivered after their month's run.

The run of a month closes some days into the next month. It pays all shifts that were delivered
by then and start in that month, and those of earlier months that no earlier run could know.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.functions.timestamps import as_hours_decimal, micro_hours, overtime_micro_hours
from punchclock.operators import loading, validation
from punchclock.operators.joins import shift_seconds
from punchclock.plans.context import Timesheets
from punchclock.session import fresh_location
from punchclock.sources import tables
from punchclock.sources.delivered import WORKTIME_FILE

# A month's run closes at midnight at the start of this day of the next month.
CLOSE_DAY = 5


def _first_day(day: Column) -> Column:
    return F.trunc(day, "month")


def pay(shifts: DataFrame) -> DataFrame:
    """What each run pays per employee and month of work.

    ``shifts`` are clean shifts with ``received_at``. Each belongs to the earliest run that closes
    after its arrival and isn't of a month before its start.
    """
    start = _first_day(F.col("start_ts").cast("date"))
    # The run of the month in which a shift would have arrived, had it come CLOSE_DAY - 1 days earlier, is still open.
    still_open = _first_day(F.date_sub(F.col("received_at").cast("date"), CLOSE_DAY - 1))
    by = [F.greatest(start, still_open).alias("run_month"), F.col("emp").alias("employee_id"), start.alias("work_month")]
    sums = shift_seconds(shifts).groupBy(*by).agg(
        F.sum("seconds").alias("seconds"), F.sum(overtime_micro_hours(F.col("seconds"))).alias("_overtime")
    )
    hours, overtime = as_hours_decimal(micro_hours(F.col("seconds"))), as_hours_decimal(F.col("_overtime"))
    return sums.select("run_month", "employee_id", "work_month", "seconds", hours.alias("hours"), overtime.alias("overtime"))


def close_runs(root: str, shifts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the runs that have closed by ``now`` to the pay table below ``root``, and return the table.

    Runs that closed by the time of an earlier call stay as they are, whatever is delivered later.
    Without ``now``, all runs that have shifts to pay are closed.
    """
    spark = shifts.sparkSession
    earlier = tables.current_version(spark, root)
    until = spark.read.parquet(f"{earlier}/closed").first().until if earlier else None
    closes = F.date_add(F.add_months("run_month", 1), CLOSE_DAY - 1).cast("timestamp_ntz")
    due = pay(shifts)
    if until is not None:
        due = due.where(closes > F.lit(until).cast("timestamp_ntz"))
    if now is not None:
        due = due.where(closes <= F.lit(now).cast("timestamp_ntz"))
    version = tables.new_version(root)
    paid = tables.write_table(due, f"{version}/pay")
    latest = [t for t in (until, now or paid.select(F.max(closes)).first()[0]) if t is not None]
    closed = spark.createDataFrame([(max(latest, default=None),)], "until timestamp_ntz")
    tables.write_table(closed.coalesce(1), f"{version}/closed")
    if earlier:
        tables.continue_table(spark, version, "pay", earlier)
    tables.commit_version(spark, version)
    return tables.read_current(spark, root, "pay")[0]


def payroll_runs_with_adjustments(
    spark: SparkSession, tables_dir: str, dest: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Load the delivered shift files, and pay their valid shifts run by run."""
    t = Timesheets(spark, tables_dir)
    rows, files = loading.staged_rows(t.shift_lines, WORKTIME_FILE)
    staged = rows.join(files.select("file_name", "received_at"), "file_name")
    accepted = validation.accepted_worktimes(staged, t.accepted_employees)
    shifts = validation.typed_worktimes(accepted, "received_at")
    return close_runs(dest or fresh_location(spark, "payroll"), shifts, now)
