"""Deliveries into staging that already holds data.

A run adds the rows of newly delivered files to both staging tables, judges old and new rows
together, and switches to the new staging, clean tables and violation log at once. A record of
all files tells which ones earlier runs have dealt with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock import schemas
from punchclock.operators import constraints, loading
from punchclock.plans.context import Timesheets
from punchclock.plans.pipeline import validate_into
from punchclock.session import fresh_location
from punchclock.sources import staging, tables
from punchclock.sources.staging import Part


def stage_deliveries(
    spark: SparkSession, root: str, version: str, start: dict[str, DataFrame], delivered: dict[str, DataFrame]
) -> list[Part]:
    """Stage the files of ``delivered`` (lines by staging table) that no earlier run has judged.

    Staging is that of the current version below ``root``, or ``start`` if there is none. A
    file loads whole or not at all; it fails on a malformed line and on an id that repeats,
    that an earlier file staged, or that staging already holds. Writes new parts and the
    record of files into ``version`` and returns the parts staging then consists of.
    """
    parts = staging.current_parts(spark, root)
    known = spark.createDataFrame([], staging.FILES)
    if parts:
        (known,) = tables.read_current(spark, root, "files")
    for name, rows in start.items() if not parts else ():
        part = staging.write_part(staging.staged_by_hand(rows), name, f"{version}/first")
        constraints.assert_no_rows(constraints.duplicate_keys(part.read(spark), part.layout.key), f"key of {name}")
        parts.append(part)
    judged = [known]
    for name, lines in delivered.items():
        layout = staging.STAGING[name]
        done = known.where(F.col("kind") == layout.kind).select("file_name", "received_at")
        new = lines.join(done, ["file_name", "received_at"], "left_anti").select(*lines.columns)
        held = [p.read(spark).select(layout.key) for p in parts if p.name == name]
        rows, files = loading.staged_rows(new, layout, existing_ids=held)
        size = F.when(F.col("loaded"), F.col("data_lines")).otherwise(0)
        judged.append(files.select(F.lit(layout.kind).alias("kind"), "file_name", "received_at", "loaded", size.alias("rows")))
        if files.where("loaded and data_lines > 0").limit(1).count():
            parts.append(staging.write_part(rows, name, version))
    record = judged[0]
    for more in judged[1:]:
        record = record.unionByName(more)
    tables.write_table(record, f"{version}/files")
    parts = staging.gathered(spark, parts, version)
    staging.write_parts_list(spark, parts, version)
    return parts


def add_delivered_files(
    spark: SparkSession, root: str, start: dict[str, DataFrame], delivered: dict[str, DataFrame]
) -> DataFrame:
    """Stage new files, validate the whole staging, and publish all tables together.

    Returns the clean shifts with the file that staged each. If a step fails, readers keep all
    tables as they were before. A further run with the same files changes no table.
    """
    version = tables.new_version(root)
    parts = stage_deliveries(spark, root, version, start, delivered)
    employees, worktimes = (staging.union_of(spark, parts, name) for name in staging.STAGING)
    # Every part was checked against the earlier ones, so the keys of their union are unique.
    _, published = validate_into(employees, worktimes, version, keys_checked=True, also=("file_name",))
    tables.commit_version(spark, version)
    return published["worktimes"].select(*schemas.CLEAN_WORKTIMES.names, "file_name")


def incremental_timesheet_run(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Add the delivered files of a folder to its staged tables and publish the outcome."""
    t = Timesheets(spark, tables_dir)
    start = {"temp_employees": t.staged_employees, "temp_worktimes": t.stored_worktimes}
    delivered = {"temp_employees": t.employee_lines, "temp_worktimes": t.shift_lines}
    return add_delivered_files(spark, dest or fresh_location(spark, "timesheets"), start, delivered)


def append_shift_files_to_staging(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Append delivered shift files to shift staging; one row per file ever delivered there.

    ``staging.read_staging`` reads the outcome. Staging starts as the staged shifts of the
    folder; further runs into the same ``dest`` add to what earlier ones left there.
    """
    t = Timesheets(spark, tables_dir)
    root = dest or fresh_location(spark, "worktime_staging")
    version = tables.new_version(root)
    stage_deliveries(spark, root, version, {"temp_worktimes": t.stored_worktimes}, {"temp_worktimes": t.shift_lines})
    tables.commit_version(spark, version)
    (files,) = tables.read_current(spark, root, "files")
    return files.select("file_name", "received_at", "loaded", "rows")
