"""More jobs against their DuckDB statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from punchclock.plans import analytics, loading, pipeline, reports, rules
from punchclock.plans import reference_sql as ref
from tests.helpers import assert_same_rows, duck

CASES = [
    ("shifts_with_accepted_employee", rules.shifts_with_accepted_employee, ref.SHIFTS_WITH_ACCEPTED_EMPLOYEE_SQL),
    ("orphan_shifts", rules.orphan_shifts, ref.ORPHAN_SHIFTS_SQL),
    ("null_staged_fields", rules.null_staged_fields, ref.NULL_STAGED_FIELDS_SQL),
    ("shifts_starting_in_month", rules.shifts_starting_in_month, ref.shifts_starting_in_month_sql()),
    ("error_counts_by_rule", rules.error_counts_by_rule, ref.ERROR_COUNTS_BY_RULE_SQL),
    ("staging_reconciliation", rules.staging_reconciliation, ref.STAGING_RECONCILIATION_SQL),
    ("missing_employee_ids", rules.missing_employee_ids, ref.MISSING_EMPLOYEE_IDS_SQL),
    ("rejected_shifts_by_employee", rules.rejected_shifts_by_employee, ref.REJECTED_SHIFTS_BY_EMPLOYEE_SQL),
    ("daily_headcount", analytics.daily_headcount, ref.DAILY_HEADCOUNT_SQL),
    ("hours_by_weekday_and_hour", analytics.hours_by_weekday_and_hour, ref.HOURS_BY_WEEKDAY_AND_HOUR_SQL),
    ("employee_activity_summary", analytics.employee_activity_summary, ref.EMPLOYEE_ACTIVITY_SUMMARY_SQL),
    ("repeated_shift_entries", analytics.repeated_shift_entries, ref.REPEATED_SHIFT_ENTRIES_SQL),
    ("gaps_between_shifts", analytics.gaps_between_shifts, ref.GAPS_BETWEEN_SHIFTS_SQL),
    ("overlapping_shifts", analytics.overlapping_shifts, ref.OVERLAPPING_SHIFTS_SQL),
    ("consecutive_work_days", analytics.consecutive_work_days, ref.CONSECUTIVE_WORK_DAYS_SQL),
    ("hours_rank_per_month", analytics.hours_rank_per_month, ref.HOURS_RANK_PER_MONTH_SQL),
    ("top_overtime_per_month", analytics.top_overtime_per_month, ref.TOP_OVERTIME_PER_MONTH_SQL),
    ("cumulative_hours_year_to_date", reports.cumulative_hours_year_to_date, ref.CUMULATIVE_HOURS_YEAR_TO_DATE_SQL),
    ("invalid_name_characters", analytics.invalid_name_characters, ref.INVALID_NAME_CHARACTERS_SQL),
    ("similar_employee_names", analytics.similar_employee_names, ref.SIMILAR_EMPLOYEE_NAMES_SQL),
    ("malformed_file_lines", lambda s, d: loading.malformed_file_lines(s, d), ref.MALFORMED_FILE_LINES_SQL),
    ("duplicate_load_keys", loading.duplicate_load_keys, ref.DUPLICATE_LOAD_KEYS_SQL),
    ("employee_master_upsert", lambda s, d: loading.employee_master_upsert(s, d), ref.EMPLOYEE_MASTER_UPSERT_SQL),
    ("validate_staged_data", pipeline.validate_staged_data, ref.VALIDATE_STAGED_DATA_SQL),
    ("publish_clean_shifts_by_month", pipeline.publish_clean_shifts_by_month, ref.PUBLISH_CLEAN_SHIFTS_BY_MONTH_SQL),
    ("requested_reports_batch", analytics.requested_reports_batch, ref.REQUESTED_REPORTS_BATCH_SQL),
    ("month_over_month_hours_change", reports.month_over_month_hours_change, ref.MONTH_OVER_MONTH_HOURS_CHANGE_SQL),
    ("hours_split_at_month_boundaries", analytics.hours_split_at_month_boundaries, ref.HOURS_SPLIT_AT_MONTH_BOUNDARIES_SQL),
    ("late_arriving_shifts", loading.late_arriving_shifts, ref.LATE_ARRIVING_SHIFTS_SQL),
    ("line_dedup", lambda s, d: loading.streaming_line_dedup_batch(loading.Timesheets(s, d).shift_lines), ref.STREAMING_LINE_DEDUP_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql))


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_outliers_match_reference_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got, want = (
        [(*r[:3], round(r[3], 6)) for r in rows]
        for rows in (analytics.shift_length_outliers(spark, folder).collect(), duck(folder, ref.SHIFT_LENGTH_OUTLIERS_SQL))
    )
    assert_same_rows(got, want)
