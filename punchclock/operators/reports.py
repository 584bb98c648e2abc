"""Monthly absence, hours and overtime reports, for one month or for all months at once.

A shift belongs wholly to the month of its start date. Hours are whole seconds / 3600
truncated toward zero at six decimals, computed in integer millionths of an hour: the
hours report truncates after summing the seconds, the overtime report truncates each
shift before summing. Aggregation happens per employee id first (partial, map-side) and
only the small per-employee result is joined to the names.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchclock.functions.timestamps import (
    as_hours_decimal,
    micro_hours,
    overtime_micro_hours,
    OVERTIME_THRESHOLD_SECONDS,
)
from punchclock.operators.joins import BROADCAST_LOOKUP_ROWS, shift_seconds


def month_range(month: int, year: int) -> tuple[date, date] | None:
    """First day of the month and of the next one; None for a month outside 1..12."""
    if not (1 <= month <= 12) or not (1 <= year <= 9999):
        return None
    first = date(year, month, 1)
    nxt = date(year + 1, 1, 1) if month == 12 else date(year, month + 1, 1)
    return first, nxt


def in_month(date_col: Column, month: int, year: int) -> Column:
    """Range predicate on a DATE column, so it can reach the Parquet scan."""
    rng = month_range(month, year)
    if rng is None:
        return F.lit(False)
    return (date_col >= F.lit(rng[0])) & (date_col < F.lit(rng[1]))


def shifts_in_month(clean_shifts: DataFrame, month: int, year: int) -> DataFrame:
    """Shifts starting in the month. On a table partitioned by ``start_month`` the same
    month is also stated on the partition column, so only that folder is read."""
    cond = in_month(F.col("start_date"), month, year)
    if "start_month" in clean_shifts.columns:
        rng = month_range(month, year)
        cond = cond & (F.col("start_month") == (rng[0].strftime("%Y-%m") if rng else ""))
    return clean_shifts.where(cond)


def _names(accepted_employees: DataFrame) -> DataFrame:
    return accepted_employees.select(F.col("employee_id").alias("emp"), "full_name")


def absent_employees_report(accepted_employees: DataFrame, clean_shifts: DataFrame, month: int, year: int) -> DataFrame:
    # One row per employee before the shuffle: a shared account can hold a large part of all shifts.
    present = shift_seconds(shifts_in_month(clean_shifts, month, year)).select("emp").distinct()
    return (
        _names(accepted_employees)
        .join(present, "emp", "left_anti")
        .select(F.col("emp").alias("ID"), F.col("full_name").alias("Osoba"))
    )


def work_hours_report(accepted_employees: DataFrame, clean_shifts: DataFrame, month: int, year: int) -> DataFrame:
    per_emp = (
        shift_seconds(shifts_in_month(clean_shifts, month, year))
        .groupBy("emp")
        .agg(F.sum("seconds").alias("seconds"))
    )
    return (
        per_emp.join(_names(accepted_employees), "emp")
        .select(
            F.col("emp").alias("ID"),
            F.col("full_name").alias("Osoba"),
            as_hours_decimal(micro_hours(F.col("seconds"))).alias("Godziny"),
        )
        .orderBy(F.desc("Godziny"), "ID")
    )


def overtime_report(accepted_employees: DataFrame, clean_shifts: DataFrame, month: int, year: int) -> DataFrame:
    per_emp = (
        shift_seconds(shifts_in_month(clean_shifts, month, year))
        .groupBy("emp")
        .agg(F.sum(overtime_micro_hours(F.col("seconds"))).alias("ot"))
    )
    return (
        per_emp.join(_names(accepted_employees), "emp")
        .select(
            F.col("emp").alias("ID"),
            F.col("full_name").alias("Osoba"),
            as_hours_decimal(F.col("ot")).alias("Nadgodziny"),
        )
        .orderBy(F.desc("Nadgodziny"), "ID")
    )


# ---------------------------------------------------------------- all months


def monthly_facts(clean_shifts: DataFrame, *by: str) -> DataFrame:
    """Per accepted employee, start month and columns ``by``: shifts, seconds, overtime shifts and overtime."""
    facts = shift_seconds(clean_shifts).withColumn("year", F.year("start_date")).withColumn(
        "month", F.month("start_date")
    )
    return facts.groupBy("emp", "year", "month", *by).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("seconds").alias("seconds"),
        F.count(F.when(F.col("seconds") > OVERTIME_THRESHOLD_SECONDS, 1)).alias("overtime_shifts"),
        F.sum(overtime_micro_hours(F.col("seconds"))).alias("ot_micro"),
    )


def monthly_hours_all_months(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    return (
        monthly_facts(clean_shifts)
        .join(_names(accepted_employees), "emp")
        .select(
            "year",
            "month",
            F.col("emp").alias("employee_id"),
            "full_name",
            "shifts",
            as_hours_decimal(micro_hours(F.col("seconds"))).alias("hours"),
        )
    )


def monthly_overtime_all_months(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    return (
        monthly_facts(clean_shifts)
        .join(_names(accepted_employees), "emp")
        .select(
            "year",
            "month",
            F.col("emp").alias("employee_id"),
            "full_name",
            "overtime_shifts",
            as_hours_decimal(F.col("ot_micro")).alias("overtime"),
        )
    )


def monthly_absence_counts(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    """Present and absent accepted employees for every month with work.

    The number of accepted employees is a scalar subquery evaluated once, not a join.
    """
    total = accepted_employees.select(F.count(F.lit(1))).scalar()
    present = (
        shift_seconds(clean_shifts)
        .select("emp", F.year("start_date").alias("year"), F.month("start_date").alias("month"))
        .groupBy("year", "month")
        .agg(F.count_distinct("emp").alias("present"))
    )
    return present.select("year", "month", "present", (total - F.col("present")).alias("absent"))


def cumulative_hours_year_to_date(monthly_hours: DataFrame) -> DataFrame:
    """Running yearly total per employee; each window holds at most twelve rows."""
    w = Window.partitionBy("employee_id", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly_hours.select(
        "employee_id", "year", "month", "hours", F.sum("hours").over(w).cast("decimal(38,6)").alias("ytd_hours")
    )


def month_over_month_hours_change(monthly_hours: DataFrame) -> DataFrame:
    """Hours against the previous calendar month, as a full outer join on shifted months.

    Each employee-month row also stands for "the month after" it, so months without work
    that follow a worked month get a row with hours 0.
    """
    cur = monthly_hours.select(
        "employee_id", (F.col("year") * 12 + F.col("month") - 1).alias("_m"), F.col("hours").alias("h")
    )
    prev = cur.select("employee_id", (F.col("_m") + 1).alias("_m"), F.col("h").alias("p"))
    zero = F.lit(0).cast("decimal(38,6)")
    joined = cur.join(prev, ["employee_id", "_m"], "full")
    hours = F.coalesce(F.col("h"), zero)
    previous = F.coalesce(F.col("p"), zero)
    return joined.select(
        "employee_id",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        hours.cast("decimal(38,6)").alias("hours"),
        previous.cast("decimal(38,6)").alias("previous_hours"),
        (hours - previous).cast("decimal(38,6)").alias("change"),
    )


# ---------------------------------------------------------------- report requests

# Absence requests that an employee row meets at a time, about.
REQUESTS_PER_ARRAY = 10_000


def requested_reports_batch(
    accepted_employees: DataFrame, clean_shifts: DataFrame, calls: DataFrame
) -> DataFrame:
    """Rows of every logged report request: absence, hours or overtime for its month.

    Hours and overtime requests join the all-months aggregates on (year, month); a month
    outside 1..12 or without work matches nothing. Absence requests list every accepted
    employee without a shift in the month: each employee row carries the set of months it
    worked and the (bounded, chunked) array of absence requests, and keeps the requests
    whose month is not in its set. No cross join and no per-group pairs are formed.
    """
    facts = monthly_facts(clean_shifts)
    names = _names(accepted_employees)
    per_month = facts.join(names, "emp")
    valued = []
    for report, value in (
        ("hours", as_hours_decimal(micro_hours(F.col("seconds")))),
        ("overtime", as_hours_decimal(F.col("ot_micro"))),
    ):
        req = calls.where(F.col("report") == report).select("call_id", "report", "year", "month")
        valued.append(
            req.join(per_month, ["year", "month"]).select(
                "call_id", "report", F.col("emp").alias("ID"), F.col("full_name").alias("Osoba"), value.alias("value")
            )
        )

    ym = F.col("year") * 100 + F.col("month")
    worked = facts.groupBy("emp").agg(F.collect_set(ym).alias("_worked"))
    roster = names.join(worked, "emp", "left").select(
        "emp", "full_name", F.coalesce("_worked", F.array().cast("array<int>")).alias("_worked")
    )
    absence = calls.where(F.col("report") == "absence").select(
        "call_id", F.when(F.col("month").between(1, 12), ym).alias("_ym")
    )
    absent = _absence_rows(
        roster, absence, lambda r: ~F.coalesce(F.array_contains(F.col("_worked"), r["_ym"]), F.lit(False))
    )
    return valued[0].unionByName(valued[1]).unionByName(absent)


def _absence_rows(roster: DataFrame, requests: DataFrame, absent: Callable[[Column], Column]) -> DataFrame:
    """Rows of absence requests: employees of ``roster`` for whom ``absent(request)`` holds.

    Each employee meets the requests in arrays of bounded length, so no request is paired with
    an employee who isn't in its answer.
    """
    n_requests = requests.count()
    n_arrays = max(1, -(-n_requests // REQUESTS_PER_ARRAY))
    arrays = requests.groupBy(F.pmod(F.xxhash64("call_id"), F.lit(n_arrays).cast("long")).alias("_array")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("_requests")
    )
    if n_requests <= BROADCAST_LOOKUP_ROWS:
        arrays = F.broadcast(arrays)
    every = F.sequence(F.lit(0).cast("long"), F.lit(n_arrays - 1).cast("long"))
    met = roster.withColumn("_array", F.explode(every)).join(arrays, "_array")
    return met.select("emp", "full_name", F.explode(F.filter("_requests", absent)).alias("_r")).select(
        F.col("_r.call_id").alias("call_id"),
        F.lit("absence").alias("report"),
        F.col("emp").alias("ID"),
        F.col("full_name").alias("Osoba"),
        F.lit(None).cast("decimal(38,6)").alias("value"),
    )


def reports_as_of_request(employees: DataFrame, clean_shifts: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows of every logged report request, from what had been delivered when it was made.

    ``employees`` and ``clean_shifts`` are the clean tables with ``received_at``, the arrival of
    the file that staged each row. A shift counts from when both it and its employee are there.
    Totals per employee and month are kept for every arrival that changed them, and a request
    takes the ones that held at its time.
    """
    facts = monthly_facts(clean_shifts, "received_at")
    names = employees.select(F.col("employee_id").alias("emp"), "full_name", F.col("received_at").alias("_since"))
    in_time = Window.partitionBy("emp", "year", "month").orderBy("received_at")
    so_far = facts.select(
        "emp", "year", "month", "received_at",
        F.lead("received_at").over(in_time).alias("_until"),
        *[F.sum(c).over(in_time).alias(c) for c in ("seconds", "ot_micro")],
    )
    at = F.col("requested_at")
    held = (F.col("received_at") <= at) & (F.col("_until").isNull() | (F.col("_until") > at)) & (F.col("_since") <= at)
    value = F.when(F.col("report") == "hours", micro_hours(F.col("seconds"))).otherwise(F.col("ot_micro"))
    valued = (
        calls.where(F.col("report").isin("hours", "overtime"))
        .join(so_far.join(names, "emp"), ["year", "month"])
        .where(held)
        .select("call_id", "report", F.col("emp").alias("ID"), F.col("full_name").alias("Osoba"), as_hours_decimal(value).alias("value"))
    )

    ym = F.col("year") * 100 + F.col("month")
    first = facts.groupBy("emp", ym.alias("_ym")).agg(F.min("received_at").alias("_first"))
    worked = first.groupBy("emp").agg(F.map_from_entries(F.collect_list(F.struct("_ym", "_first"))).alias("_worked"))
    absence = calls.where(F.col("report") == "absence").select(
        "call_id", F.when(F.col("month").between(1, 12), ym).alias("_ym"), "requested_at"
    )

    def absent(request: Column) -> Column:
        present = F.try_element_at(F.col("_worked"), request["_ym"]) <= request["requested_at"]
        return (F.col("_since") <= request["requested_at"]) & ~F.coalesce(present, F.lit(False))

    return valued.unionByName(_absence_rows(names.join(worked, "emp", "left"), absence, absent))


def weekly_hours_over_limit(accepted_employees: DataFrame, clean_shifts: DataFrame, limit_hours: int = 48) -> DataFrame:
    """Accepted employees whose hours in an ISO week (of the shift's start date) exceed the
    limit; a shift belongs wholly to the week it starts in."""
    facts = shift_seconds(clean_shifts).select(
        "emp",
        F.extract(F.lit("YEAROFWEEK"), F.col("start_date")).cast("int").alias("iso_year"),
        F.weekofyear("start_date").alias("iso_week"),
        "seconds",
    )
    weekly = facts.groupBy("emp", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("seconds").alias("seconds")
    ).where(F.col("seconds") > limit_hours * 3600)
    return weekly.join(_names(accepted_employees), "emp").select(
        F.col("emp").alias("employee_id"),
        "full_name",
        "iso_year",
        "iso_week",
        "shifts",
        as_hours_decimal(micro_hours(F.col("seconds"))).alias("hours"),
    )


def daily_overtime_report(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    """Overtime beyond eight hours per employee and day, over all shifts that start that day."""
    days = shift_seconds(clean_shifts).groupBy("emp", F.col("start_ts").cast("date").alias("day")).agg(
        F.sum("seconds").alias("total_seconds")
    )
    return days.join(_names(accepted_employees), "emp").select(
        F.col("emp").alias("employee_id"),
        "full_name",
        "day",
        "total_seconds",
        as_hours_decimal(overtime_micro_hours(F.col("total_seconds"))).alias("overtime"),
    )
