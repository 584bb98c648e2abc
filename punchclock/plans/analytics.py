"""Jobs for interval analytics, profiles, rankings, sketches and report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.operators import intervals, profiles, ranking, reports, sketches
from punchclock.plans.context import Timesheets
from punchclock.plans.reports import monthly_hours_all_months, monthly_overtime_all_months


def _t(spark: SparkSession, tables_dir: str) -> Timesheets:
    return Timesheets(spark, tables_dir)


def gaps_between_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.gaps_between_shifts(_t(spark, tables_dir).clean_worktimes_checkpointed)


def merged_work_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.merged_work_intervals(_t(spark, tables_dir).clean_worktimes_checkpointed)


def overlapping_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.overlapping_shifts(_t(spark, tables_dir).clean_worktimes_checkpointed)


def peak_staffing_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.peak_staffing_per_day(Timesheets(spark, tables_dir).clean_worktimes_checkpointed)


def consecutive_work_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.consecutive_work_days(_t(spark, tables_dir).clean_worktimes)


def hours_split_at_month_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.hours_split_at_month_boundaries(_t(spark, tables_dir).clean_worktimes)


def employee_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.employee_activity_summary(t.accepted_employees, t.clean_worktimes)


def daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.daily_headcount(_t(spark, tables_dir).clean_worktimes)


def hours_by_weekday_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hours_by_weekday_and_hour(_t(spark, tables_dir).clean_worktimes)


def shift_length_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.shift_length_outliers(_t(spark, tables_dir).clean_worktimes_checkpointed)


def repeated_shift_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_shift_entries(_t(spark, tables_dir).clean_worktimes)


def invalid_name_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.invalid_name_characters(_t(spark, tables_dir).staged_employees)


def similar_employee_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.similar_employee_names(_t(spark, tables_dir).staged_employees)


def hours_rank_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank by hours within each start month (ties share a rank, the next rank skips)."""
    monthly = monthly_hours_all_months(spark, tables_dir).select("year", "month", "employee_id", "hours")
    ranked = ranking.rank_desc(monthly, ["year", "month"], "hours", band=F.floor(F.col("hours")))
    return ranked.select("year", "month", "employee_id", "hours", "rank")


def top_overtime_per_month(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    monthly = monthly_overtime_all_months(spark, tables_dir).where(F.col("overtime") > 0)
    top = ranking.top_n_per_group(monthly, ["year", "month"], [F.desc("overtime"), F.asc("employee_id")], n)
    return top.select("year", "month", F.col("position").cast("int").alias("position"), "employee_id", "full_name", "overtime")


def approx_distinct_workers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_workers_per_month(_t(spark, tables_dir).clean_worktimes)


def approx_shift_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_shift_length_quantiles(_t(spark, tables_dir).clean_worktimes)


def approx_heavy_hitter_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_employees(_t(spark, tables_dir).staged_worktimes)


def sampled_total_hours_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sampled_total_hours_estimate(_t(spark, tables_dir).clean_worktimes)


def requested_reports_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.requested_reports_batch(t.accepted_employees, t.clean_worktimes_checkpointed, t.report_calls)


def monthly_hours_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from punchclock.operators import models

    t = _t(spark, tables_dir)
    return models.monthly_hours_forecast(t.accepted_employees, t.clean_worktimes_checkpointed)


def absence_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the absence model for each employee's next month (held-out AUC in metadata)."""
    from punchclock.operators import models

    t = _t(spark, tables_dir)
    scores, auc = models.absence_risk_model(t.accepted_employees, t.clean_worktimes_checkpointed)
    return scores.withColumn("holdout_auc", F.lit(float(auc)))


def shift_pattern_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from punchclock.operators import models

    return models.shift_pattern_clusters(_t(spark, tables_dir).clean_worktimes_checkpointed)


def rest_period_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts that start less than 11 hours after the same employee's previous shift ended."""
    return intervals.rest_period_violations(_t(spark, tables_dir).clean_worktimes_checkpointed)


def weekly_hours_over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted employees working more than 48 hours in an ISO week."""
    t = _t(spark, tables_dir)
    return reports.weekly_hours_over_limit(t.accepted_employees, t.clean_worktimes)
