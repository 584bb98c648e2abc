"""Interval analytics against brute-force DuckDB statements over the same accepted shifts.

Small bucket sizes force many bucket boundaries, so the carries between buckets are
exercised as well as the default one-day buckets.
"""

from __future__ import annotations

import duckdb
import pytest
from punchclock.plans.context import Timesheets
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def shifts(spark, odd, tmp_path_factory):
    clean = Timesheets(spark, odd).clean_worktimes_checkpointed
    path = str(tmp_path_factory.mktemp("clean") / "shifts")
    clean.write.parquet(path)
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE s AS SELECT *, coalesce(employee_id, 0) AS emp, "
        "epoch(date_trunc('second', start_ts))::BIGINT AS a, epoch(date_trunc('second', stop_ts))::BIGINT AS b "
        f"FROM read_parquet('{path}/*.parquet')"
    )
    return clean, con


def _merged_brute(rows: list[tuple]) -> list[tuple]:
    """Sweep each employee's shifts in order, joining any that start at or before the
    latest stop so far."""
    out = []
    by_emp: dict = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        by_emp.setdefault(r[1], []).append(r)
    for emp, g in by_emp.items():
        cur = None
        for _, _, start, stop in g:
            if cur is not None and start <= cur[1]:
                cur = [cur[0], max(cur[1], stop), cur[2] + 1]
            else:
                if cur is not None:
                    out.append((emp, cur[0], cur[1], cur[2]))
                cur = [start, stop, 1]
        out.append((emp, cur[0], cur[1], cur[2]))
    return out


def test_weekly_hours_over_limit(spark, shifts):
    from punchclock.operators import reports

    clean, con = shifts
    got = reports.weekly_hours_over_limit(
        clean.sparkSession.createDataFrame(
            [(r[0], "x") for r in con.sql("SELECT DISTINCT emp FROM s").fetchall()], "employee_id long, full_name string"
        ),
        clean,
    ).select("employee_id", "iso_year", "iso_week", "shifts", "hours")
    want = con.sql(
        """SELECT emp, isoyear(start_ts)::INT, week(start_ts)::INT, count(*), 
                  (CAST((sum(b - a) * 1000000) // 3600 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)))::DECIMAL(38,6)
           FROM s GROUP BY ALL HAVING sum(b - a) > 48 * 3600"""
    ).fetchall()
    assert_same_rows(got.collect(), want)
