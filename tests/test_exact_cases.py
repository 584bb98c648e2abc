"""Small hand-written cases: file ends, time zones, large sums, model months, audits, keys.

All names and shifts are made up for the tests.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from punchclock.functions.timestamps import as_hours_decimal, micro_hours, time_of_day
from punchclock.operators import reports, validation
from punchclock.plans import incremental, loading, rules
from punchclock.session import fresh_location
from punchclock.sources import staging
from punchclock.sources.delivered import read_employee_files
from punchclock.streaming.shift_stream import MONTHLY, _merge_monthly

CLEAN = "id long, employee_id long, start_date date, start_ts timestamp_ntz, stop_ts timestamp_ntz"


def shift(key, employee, start, stop):
    return (key, employee, start.date(), start, stop)


def test_final_line_break_starts_no_line(spark, tmp_path):
    text = "employee_id;full_name\r\n1;Ann\r\n2;Bob"
    for name, end in (("a", ""), ("b", "\r\n"), ("c", "\r\n\r\n")):
        (tmp_path / f"{name}.csv").write_bytes((text + end).encode())
    rows = read_employee_files(spark, str(tmp_path)).collect()
    by_file = {n: [(r.employee_id, r.full_name, r.reason) for r in rows if r.file_name.endswith(f"{n}.csv")] for n in "abc"}
    assert sorted(by_file["a"]) == sorted(by_file["b"]) == [(1, "Ann", None), (2, "Bob", None)]
    assert [r[2] for r in by_file["c"]].count("fields") == 1


def test_time_of_day_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        row = spark.createDataFrame([(datetime(2024, 3, 31, 2, 30, 5),)], "t timestamp_ntz").select(time_of_day("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "02:30:05"


def test_hours_of_large_sums_are_exact(spark):
    seconds = [0, 1, 3599, 199_999_999_999, 10_000_000_000_001, -3601]
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = {r.s: r.h for r in df.select("s", as_hours_decimal(micro_hours(F.col("s"))).alias("h")).collect()}
    for s in seconds:
        millionths = abs(s) * 10**6 // 3600 * (1 if s >= 0 else -1)
        assert got[s] == Decimal(millionths).scaleb(-6)


def test_reconciliation_finds_a_row_lost_without_a_violation(spark):
    staged = spark.createDataFrame([(1,), (2,), (3,)], "employee_id long")
    log = spark.createDataFrame([("employee", 2), ("employee", 2), ("worktime", 3)], "entity string, record_id long")
    row = rules.reconcile("employee", staged, staged.filter("employee_id = 1"), log, "employee_id").first()
    assert tuple(row) == ("employee", 3, 1, 2, 2, 1)


def test_daily_overtime_sums_the_day_first(spark):
    day = lambda h: datetime(2024, 5, 1, h)
    clean = spark.createDataFrame([shift(1, 7, day(0), day(6)), shift(2, 7, day(8), day(14)), shift(3, 8, day(0), day(8)), shift(4, 9, day(0), day(9))], CLEAN)
    employees = spark.createDataFrame([(7, "Ann"), (8, "Bob")], "employee_id long, full_name string")
    got = {r.employee_id: (r.full_name, r.total_seconds, r.overtime) for r in reports.daily_overtime_report(employees, clean).collect()}
    assert got == {7: ("Ann", 43_200, Decimal("4.000000")), 8: ("Bob", 28_800, Decimal("0.000000"))}


def test_last_file_is_the_latest_over_all_batches(spark):
    columns = "employee_id long, start_ts timestamp_ntz, seconds long, file_name string, received_at timestamp_ntz"
    start = datetime(2024, 5, 1, 8)
    late = spark.createDataFrame([(1, start, 60, "late", datetime(2024, 6, 2))], columns)
    early = spark.createDataFrame([(1, start, 60, "early", datetime(2024, 6, 1))], columns)
    first = _merge_monthly(spark.createDataFrame([], MONTHLY), late)
    row = _merge_monthly(first, early).first()
    assert (row.last_file, row.shifts, row.seconds) == ("late", 2, 120)


def test_reruns_into_one_place_add_nothing_twice(spark, sf0001):
    for job in (rules.validate_employees, rules.validation_error_log, loading.load_worktime_files):
        dest = fresh_location(spark, "rerun")
        assert job(spark, sf0001, dest=dest).count() == job(spark, sf0001, dest=dest).count()
    dest = fresh_location(spark, "rerun")
    status = incremental.append_shift_files_to_staging(spark, sf0001, dest=dest)
    appended = status.agg(F.sum("rows")).first()[0]
    together = staging.read_staging(spark, dest, "temp_worktimes")
    staged = spark.read.parquet(f"{sf0001}/temp_worktimes.parquet").count()
    assert together.count() == together.select("id").distinct().count() == staged + appended


def test_orphans_come_from_delivered_names_that_break_a_rule(spark, sf001):
    orphans = rules.foreign_key_violations(spark, sf001).collect()
    delivered = {r.employee_id: r.full_name for r in loading.employee_master_upsert(spark, sf001).collect()}
    assert orphans and all(delivered[r.employee_id] == r.full_name for r in orphans)
    names = spark.createDataFrame([(r.employee_id, r.full_name) for r in orphans], "employee_id long, full_name string")
    assert validation.validate_employees(names).count() == 0
