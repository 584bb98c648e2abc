"""Rankings, running totals and approximate aggregates against exact computations."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from punchclock.plans import analytics, reports
from punchclock.plans.context import Timesheets
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def monthly(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("monthly")
    con = duckdb.connect()
    for name, df in (
        ("h", reports.monthly_hours_all_months(spark, sf001)),
        ("o", reports.monthly_overtime_all_months(spark, sf001)),
    ):
        df.write.parquet(str(root / name))
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{root / name}/*.parquet')")
    return con


def test_hours_rank(spark, sf001, monthly):
    want = monthly.sql(
        "SELECT year, month, employee_id, hours, rank() OVER (PARTITION BY year, month ORDER BY hours DESC)::INT FROM h"
    ).fetchall()
    assert_same_rows(analytics.hours_rank_per_month(spark, sf001).collect(), want)


def test_top_overtime(spark, sf001, monthly):
    want = monthly.sql(
        """SELECT * FROM (SELECT year, month,
                  row_number() OVER (PARTITION BY year, month ORDER BY overtime DESC, employee_id)::INT AS p,
                  employee_id, full_name, overtime FROM o WHERE overtime > 0) WHERE p <= 10"""
    ).fetchall()
    assert_same_rows(analytics.top_overtime_per_month(spark, sf001).collect(), want)


def test_top_overtime_limits_before_the_shuffle(spark, sf001):
    plan = analytics.top_overtime_per_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cumulative_and_change(spark, sf001, monthly):
    ytd = monthly.sql(
        "SELECT employee_id, year, month, hours, sum(hours) OVER (PARTITION BY employee_id, year ORDER BY month) FROM h"
    ).fetchall()
    assert_same_rows(reports.cumulative_hours_year_to_date(spark, sf001).collect(), ytd)
    mom = monthly.sql(
        """WITH k AS (SELECT employee_id, year * 12 + month - 1 AS m, hours FROM h),
                keys AS (SELECT employee_id, m FROM k UNION SELECT employee_id, m + 1 FROM k)
           SELECT keys.employee_id, (keys.m // 12)::INT, (keys.m % 12 + 1)::INT,
                  coalesce(c.hours, 0)::DECIMAL(38,6), coalesce(p.hours, 0)::DECIMAL(38,6),
                  (coalesce(c.hours, 0) - coalesce(p.hours, 0))::DECIMAL(38,6)
           FROM keys LEFT JOIN k c ON c.employee_id = keys.employee_id AND c.m = keys.m
                     LEFT JOIN k p ON p.employee_id = keys.employee_id AND p.m = keys.m - 1"""
    ).fetchall()
    assert_same_rows(reports.month_over_month_hours_change(spark, sf001).collect(), mom)


def test_approximations_within_bounds(spark, sf001):
    t = Timesheets(spark, sf001)
    clean = t.clean_worktimes.withColumn("emp", F.coalesce("employee_id", F.lit(0)))
    exact_workers = {
        (r["year"], r["month"]): r["present"] for r in reports.monthly_absence_counts(spark, sf001).collect()
    }
    for r in analytics.approx_distinct_workers_per_month(spark, sf001).collect():
        exact = exact_workers[(r["year"], r["month"])]
        assert abs(r["workers"] - exact) <= 0.05 * exact

    secs = clean.withColumn(
        "seconds", F.unix_timestamp(F.col("stop_ts").cast("timestamp")) - F.unix_timestamp(F.col("start_ts").cast("timestamp"))
    ).select(F.year("start_date").alias("y"), F.month("start_date").alias("m"), "seconds").toPandas()
    for r in analytics.approx_shift_length_quantiles(spark, sf001).collect():
        vals = sorted(secs[(secs.y == r["year"]) & (secs.m == r["month"])].seconds)
        for q, got in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"])):
            exact = next(v for i, v in enumerate(vals) if (i + 1) >= q * len(vals))
            assert abs(got - exact) <= max(0.05 * abs(exact), 60)


def test_heavy_hitters_within_bounds(spark, odd):
    staged = Timesheets(spark, odd).staged_worktimes.where("employee_id is not null")
    total = staged.count()
    exact = {r["employee_id"]: r["count"] / total for r in staged.groupBy("employee_id").count().collect()}
    got = {r["employee_id"]: r["share"] for r in analytics.approx_heavy_hitter_employees(spark, odd).collect()}
    for emp, share in exact.items():
        if share >= 0.01:
            assert emp in got
    for emp, share in got.items():
        assert exact[emp] >= 0.005
        assert abs(share - exact[emp]) <= 0.1 * exact[emp]


def test_sampled_estimate_scales_the_sample(spark, sf001):
    from punchclock.operators import sketches

    clean = Timesheets(spark, sf001).clean_worktimes
    full = {(r["year"], r["month"]): r for r in sketches.sampled_total_hours_estimate(clean, fraction=1.0).collect()}
    hours = {(r["year"], r["month"]): r for r in reports.monthly_hours_all_months(spark, sf001)
             .groupBy("year", "month").agg(F.sum("shifts").alias("n")).collect()}
    assert {k: v["sampled_shifts"] for k, v in full.items()} == {k: v["n"] for k, v in hours.items()}
    sampled = sketches.sampled_total_hours_estimate(clean).collect()
    assert 0 < sum(r["sampled_shifts"] for r in sampled) < clean.count()


def test_models_learn_something(spark, sf001):
    scores = analytics.absence_risk_model(spark, sf001)
    first = scores.first()
    assert first["holdout_auc"] > 0.5
    assert scores.count() == Timesheets(spark, sf001).accepted_employees.count()
    forecast = analytics.monthly_hours_forecast(spark, sf001)
    assert forecast.where("forecast_hours < 0").count() == 0
    clusters = analytics.shift_pattern_clusters(spark, sf001)
    assert clusters.select("cluster").distinct().count() > 1
