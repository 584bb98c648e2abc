"""Profiles of accepted shifts and staged names: per employee, per day, per weekday-hour,
length outliers, repeated entries, invalid name characters and look-alike names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.functions.names import DISALLOWED_CHAR, normalize_name
from punchclock.functions.timestamps import OVERTIME_THRESHOLD_SECONDS
from punchclock.operators.joins import shift_seconds


def employee_activity_summary(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    per_emp = shift_seconds(clean_shifts).groupBy("emp").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("seconds").alias("total_seconds"),
        F.count(F.when(F.col("seconds") > OVERTIME_THRESHOLD_SECONDS, 1)).alias("overtime_shifts"),
        F.min("start_ts").alias("first_start"),
        F.max("stop_ts").alias("last_stop"),
    )
    zero = F.lit(0).cast("long")
    return accepted_employees.join(per_emp, accepted_employees["employee_id"] == per_emp["emp"], "left").select(
        "employee_id",
        "full_name",
        F.coalesce("shifts", zero).alias("shifts"),
        F.coalesce("total_seconds", zero).alias("total_seconds"),
        F.coalesce("overtime_shifts", zero).alias("overtime_shifts"),
        "first_start",
        "last_stop",
    )


def daily_headcount(clean_shifts: DataFrame) -> DataFrame:
    s = shift_seconds(clean_shifts)
    return s.groupBy(F.col("start_ts").cast("date").alias("day")).agg(
        F.count_distinct("emp").alias("employees"),
        F.count(F.lit(1)).alias("shifts"),
        F.sum("seconds").alias("total_seconds"),
    )


def hours_by_weekday_and_hour(clean_shifts: DataFrame) -> DataFrame:
    s = shift_seconds(clean_shifts)
    return s.groupBy(
        (F.weekday("start_ts") + 1).alias("weekday"), F.hour("start_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("shifts"), F.sum("seconds").alias("total_seconds"))


def shift_length_outliers(clean_shifts: DataFrame, min_shifts: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Shifts more than ``z_limit`` population standard deviations from the employee mean.

    The per-employee moments are a partial aggregate; joining them back is a join against
    a table with one row per employee.
    """
    s = shift_seconds(clean_shifts)
    stats = s.groupBy("emp").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("seconds").alias("_mean"),
        F.stddev_pop("seconds").alias("_sd"),
    ).where((F.col("_n") >= min_shifts) & (F.col("_sd") > 0))
    z = (F.col("seconds") - F.col("_mean")) / F.col("_sd")
    return (
        s.join(stats, "emp")
        .where(F.abs(F.col("seconds") - F.col("_mean")) > z_limit * F.col("_sd"))
        .select("id", "employee_id", "seconds", z.alias("z"))
    )


def repeated_shift_entries(clean_shifts: DataFrame) -> DataFrame:
    grouped = clean_shifts.groupBy("employee_id", "start_ts", "stop_ts").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("entries") > 1)


def invalid_name_characters(staged_employees: DataFrame) -> DataFrame:
    """Disallowed code points and how many staged names contain each."""
    chars = F.array_distinct(
        F.regexp_extract_all(F.coalesce(F.col("full_name"), F.lit("")), F.lit("(" + DISALLOWED_CHAR + ")"), 1)
    )
    exploded = staged_employees.select(F.explode(chars).alias("character"))
    return exploded.groupBy("character").agg(F.count(F.lit(1)).alias("names")).select(
        F.ascii("character").alias("code_point"), "character", "names"
    )


def similar_employee_names(staged_employees: DataFrame) -> DataFrame:
    """Normalized names (case and spacing ignored) shared by two or more staged ids."""
    norm = staged_employees.where(F.col("full_name").isNotNull()).select(
        "employee_id", normalize_name(F.col("full_name")).alias("name")
    ).where(F.col("name") != "")
    grouped = norm.groupBy("name").agg(
        F.array_sort(F.collect_list("employee_id")).alias("ids"), F.count(F.lit(1)).alias("count")
    )
    return grouped.where(F.col("count") > 1)
