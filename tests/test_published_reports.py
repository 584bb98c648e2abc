"""Reports over the published, month-partitioned clean tables equal reports over staging."""

from __future__ import annotations

import pytest

from punchclock.plans import pipeline, published, reports


@pytest.fixture(scope="module")
def published_root(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    pipeline.validate_staged_data(spark, odd, dest=root)
    return root


@pytest.mark.parametrize("month,year", [(1, 2023), (2, 2024), (12, 2024), (13, 2023)])
def test_reports_match(spark, odd, published_root, month, year):
    for name in ("absent_employees_report", "work_hours_report", "overtime_report"):
        got = sorted(getattr(published, name)(spark, published_root, month, year).collect())
        want = sorted(getattr(reports, name)(spark, odd, month, year).collect())
        assert got == want, name


def test_month_report_reads_one_partition(spark, published_root):
    plan = published.work_hours_report(spark, published_root, 3, 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in plan and "(start_month#" in plan and "2024-03" in plan


def test_all_months_match(spark, odd, published_root):
    got = sorted(published.monthly_hours_all_months(spark, published_root).collect())
    want = sorted(reports.monthly_hours_all_months(spark, odd).collect())
    assert got == want
