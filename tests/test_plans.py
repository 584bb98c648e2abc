"""Physical-plan checks: the hot paths stay in the JVM and filters reach the scans."""

from __future__ import annotations

import pytest

from punchclock.plans import analytics, pipeline, reports, rules
from punchclock.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.work_hours_report,
        reports.overtime_report,
        reports.absent_employees_report,
        reports.monthly_hours_all_months,
        rules.validate_worktimes,
        analytics.requested_reports_batch,
        analytics.gaps_between_shifts,
        analytics.overlapping_shifts,
        analytics.hours_rank_per_month,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_month_filter_prunes_published_partitions(spark, sf0001, tmp_path):
    dest = str(tmp_path / "by_month")
    pipeline.publish_clean_shifts_by_month(spark, sf0001, dest)
    published = tables.read_current(spark, dest)
    one_month = published.where("start_month = '2024-01'").select("id", "start_ts")
    scan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in scan and "2024-01" in scan
    assert "ReadSchema: struct<id:bigint,start_ts:timestamp_ntz>" in scan
    assert one_month.count() == published.where("start_month = '2024-01'").count()


def test_rule_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(rules.worktime_id_negative(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,employee_id:bigint>" in plan
