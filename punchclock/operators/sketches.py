"""Approximate aggregates with bounded memory per group.

* distinct workers per month: HyperLogLog++ (``approx_count_distinct``), 1% relative
  standard deviation;
* shift-length quantiles: Greenwald-Khanna style ``percentile_approx``;
* heavy hitters: a mergeable frequent-items sketch (``approx_top_k``);
* sampled hours: an independent Bernoulli sample of shifts, scaled back up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.operators.joins import shift_seconds


def approx_distinct_workers_per_month(clean_shifts: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = shift_seconds(clean_shifts)
    return s.groupBy(
        F.year("start_date").alias("year"), F.month("start_date").alias("month")
    ).agg(F.approx_count_distinct("emp", rsd).cast("double").alias("workers"))


def approx_shift_length_quantiles(clean_shifts: DataFrame, accuracy: int = 10000) -> DataFrame:
    s = shift_seconds(clean_shifts)
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return s.groupBy(
        F.year("start_date").alias("year"), F.month("start_date").alias("month")
    ).agg(q.alias("_q")).select(
        "year",
        "month",
        F.col("_q")[0].cast("double").alias("p50_seconds"),
        F.col("_q")[1].cast("double").alias("p90_seconds"),
    )


def approx_heavy_hitter_employees(
    staged_shifts: DataFrame, counters: int = 10_000, report_share: float = 0.0075
) -> DataFrame:
    """Ids holding a large share of shifts, from one pass of a frequent-items sketch.

    An estimate is off by at most 3.5 / ``counters`` of all shifts. Reporting estimates of
    at least ``report_share`` therefore keeps every id with 1% of them and drops every id
    below 0.5%. Shifts without an employee id are left out.
    """
    most = int(1 / report_share) + 1  # no more ids than this can reach the share
    top = F.call_function("approx_top_k", F.col("employee_id"), F.lit(most), F.lit(counters))
    found = staged_shifts.where(F.col("employee_id").isNotNull()).agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
    each = found.select(F.explode("_top").alias("_item"), "_n")
    share = (F.col("_item.count") / F.col("_n")).cast("double")
    return each.select(F.col("_item.item").alias("employee_id"), share.alias("share")).where(F.col("share") >= report_share)


def sampled_total_hours_estimate(clean_shifts: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    s = shift_seconds(clean_shifts).sample(withReplacement=False, fraction=fraction, seed=seed)
    return s.groupBy(
        F.year("start_date").alias("year"), F.month("start_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("sampled_shifts"),
        (F.sum("seconds") / F.lit(fraction) / F.lit(3600.0)).alias("hours_estimate"),
    )
