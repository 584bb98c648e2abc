"""Deliveries into staging that holds data, against a file-by-file version in Python."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from punchclock import schemas
from punchclock.operators import loading, validation
from punchclock.plans import incremental
from punchclock.session import fresh_location
from punchclock.sources import staging, tables
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE
from punchclock.sources.tables import employee_lines, shift_lines, staged_employees, staged_worktimes

CLEAN = ["employees", "worktimes", "validation_errors"]


def everything(spark, root):
    """All five tables of the current version, as sorted rows."""
    found = [staging.read_staging(spark, root, name) for name in staging.STAGING] + tables.read_current(spark, root, *CLEAN)
    return [sorted(map(repr, df.collect())) for df in found]


def shift_file(name, day, *rows):
    lines = ["id;employee_id;start_date;start_time;stop_date;stop_time", *rows]
    return [(name, n, line, datetime(2024, 1, day)) for n, line in enumerate(lines, 1)]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_run_equals_rules_over_all_staged_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    root = fresh_location(spark, "incremental")
    got = incremental.incremental_timesheet_run(spark, path, dest=root)
    starts, lines = (staged_employees(spark, path), staged_worktimes(spark, path)), (employee_lines(spark, path), shift_lines(spark, path))
    whole = []
    for start, delivered, layout in zip(starts, lines, (EMPLOYEE_FILE, WORKTIME_FILE)):
        rows, _ = loading.staged_rows(delivered, layout, existing_ids=start.select(layout.key))
        whole.append(staging.staged_by_hand(start).unionByName(rows))
    accepted = validation.accepted_worktimes(whole[1], validation.validate_employees(whole[0]))
    want = validation.typed_worktimes(accepted, "file_name")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    before = everything(spark, root)
    incremental.incremental_timesheet_run(spark, path, dest=root)
    assert everything(spark, root) == before


def test_later_deliveries_add_to_earlier_ones_and_failures_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(staging, "MOST_PARTS", 2)
    root = fresh_location(spark, "incremental")
    # Made-up deliveries. Employee 0 is accepted, so a shift without an employee id counts as theirs.
    start = {
        "temp_employees": spark.createDataFrame([(0, "Nobody"), (5, "Ann")], schemas.STAGED_EMPLOYEES),
        "temp_worktimes": spark.createDataFrame([(1, None, "1.01.2024", "8:00:00", "1.01.2024", "9:00:00")], schemas.STAGED_WORKTIMES),
    }
    times = "1.01.2024;8:00:00;1.01.2024;9:00:00"

    def run(*files):
        lines = spark.createDataFrame([line for f in files for line in f], schemas.DELIVERED_LINES)
        return sorted((r.id, r.employee_id, r.file_name) for r in incremental.add_delivered_files(spark, root, start, {"temp_worktimes": lines}).collect())

    first, clash, second = shift_file("a", 2, f"10;5;{times}"), shift_file("b", 3, f"10;5;{times}", f"11;5;{times}"), shift_file("c", 4, f"20;5;{times}")
    assert run(first) == [(1, 0, None), (10, 5, "a")]
    assert run(clash, second) == [(1, 0, None), (10, 5, "a"), (20, 5, "c")]
    assert run(first, clash, shift_file("d", 5, f"30;6;{times}")) == [(1, 0, None), (10, 5, "a"), (20, 5, "c")]
    (files,) = tables.read_current(spark, root, "files")
    assert {r.file_name: (r.loaded, r.rows) for r in files.collect()} == {"a": (True, 1), "b": (False, 0), "c": (True, 1), "d": (True, 1)}
    before = everything(spark, root)

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(validation, "validation_errors", fail)
    with pytest.raises(OSError):
        run(shift_file("e", 6, f"40;5;{times}"))
    assert everything(spark, root) == before


def test_repeated_keys_in_the_first_staging_are_refused(spark):
    twice = spark.createDataFrame([(1, "Ala"), (1, "Ola")], schemas.STAGED_EMPLOYEES)
    root = fresh_location(spark, "incremental")
    with pytest.raises(ValueError, match="temp_employees"):
        incremental.stage_deliveries(spark, root, tables.new_version(root), {"temp_employees": twice}, {})


def test_key_check_does_not_shuffle_staging(spark, sf001):
    root = fresh_location(spark, "incremental")
    incremental.append_shift_files_to_staging(spark, sf001, dest=root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.range(1000).select(F.col("id")).repartition(3)
        for part in staging.current_parts(spark, root):
            plan = loading._files_with_staged_ids(new.withColumn("file_name", F.lit("f")), part.read(spark).select("id"), "id", 0, 999)
            text = plan._jdf.queryExecution().executedPlan().toString()
            assert "Bucketed: true" in text and text.count("hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
