"""Equi-joins on employee_id between shifts and accepted employees.

None of these forces a broadcast: the planner and adaptive execution pick broadcast-hash
or sort-merge from runtime sizes, and split the partition of a hot employee id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.functions.timestamps import epoch_seconds


def shifts_with_employee(shifts: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Semi-join: shifts whose (non-null) employee_id is an accepted employee."""
    ids = accepted_employees.select("employee_id")
    return shifts.join(ids, "employee_id", "left_semi")


def orphan_shifts(shifts: DataFrame, staged_employees: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Anti-join: shifts whose employee is null or not accepted, with the reason.

    ``reason`` is 'rejected' when the id is staged but failed an employee rule, else
    'missing'. Both lookups are unique per id, so the left join keeps one row per shift.
    """
    orphans = shifts.join(accepted_employees.select("employee_id"), "employee_id", "left_anti")
    staged_ids = staged_employees.select("employee_id", F.lit(True).alias("_staged"))
    return orphans.join(staged_ids, "employee_id", "left").select(
        "id",
        "employee_id",
        F.when(F.col("_staged"), F.lit("rejected")).otherwise(F.lit("missing")).alias("reason"),
    )


def shift_seconds(clean_shifts: DataFrame) -> DataFrame:
    """Add ``emp`` (employee id, null read as 0) and whole ``seconds`` of each shift."""
    return clean_shifts.withColumn(
        "emp", F.coalesce(F.col("employee_id"), F.lit(0).cast("long"))
    ).withColumn("seconds", epoch_seconds("stop_ts") - epoch_seconds("start_ts"))


def employee_shifts(accepted_employees: DataFrame, clean_shifts: DataFrame) -> DataFrame:
    """Inner join of accepted shifts to their accepted employee, with duration."""
    emps = accepted_employees.select(F.col("employee_id").alias("emp"), "full_name")
    return shift_seconds(clean_shifts).join(emps, "emp").select(
        "id", "employee_id", "full_name", "start_ts", "stop_ts", "seconds"
    )


def hot_keys(keys: DataFrame, key: str, spread: int) -> DataFrame:
    """Keys holding more than 1/``spread`` of all rows, flagged ``_hot``.

    Fewer than ``spread`` keys can pass, so the result has a proven size bound and may
    be broadcast. Counting is a partial aggregate over the key column alone.
    """
    total = keys.select(F.count(F.lit(1))).scalar()
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") * spread > total).select(key, F.lit(True).alias("_hot"))


def salted_left_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    key_source: DataFrame,
    row_id: str,
    salt_buckets: int = 64,
) -> DataFrame:
    """Left join of a large table to a lookup table that is unique per key, with hot keys
    split across ``salt_buckets`` partitions.

    ``key_source`` holds the big side's key column (cheap to scan). Rows of a hot key get a
    salt from a hash of ``row_id``; the lookup rows of hot keys are repeated once per salt.
    Other keys keep salt 0 and join as usual.
    """
    spread = 4 * max(1, int(big.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    hot = F.broadcast(hot_keys(key_source, key, spread))
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(row_id)), F.lit(salt_buckets))).otherwise(F.lit(0).cast("long")),
    ).drop("_hot")
    salts = F.when(
        F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_lookup = lookup.join(hot, key, "left").select(
        *[c for c in lookup.columns], F.explode(salts).alias("_salt")
    )
    return salted_big.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


# Largest lookup (in rows of an id and a flag, about 16 bytes each) shipped whole to every
# executor; larger lookups take the salted shuffle join.
BROADCAST_LOOKUP_ROWS = 2_000_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a lookup of at most ``BROADCAST_LOOKUP_ROWS`` rows, so that the big side isn't shuffled."""
    return F.broadcast(lookup) if lookup.count() <= BROADCAST_LOOKUP_ROWS else lookup


def lookup_left_join(
    big: DataFrame, lookup: DataFrame, key: str, key_source: DataFrame, row_id: str
) -> DataFrame:
    """Left join to a lookup that is unique per key, safe for hot keys at any size.

    A lookup whose counted size is within ``BROADCAST_LOOKUP_ROWS`` is broadcast: the big
    side is then never shuffled, so a hot key cannot skew it. A larger lookup takes
    :func:`salted_left_join`.
    """
    if lookup.count() <= BROADCAST_LOOKUP_ROWS:
        return big.join(F.broadcast(lookup), key, "left")
    return salted_left_join(big, lookup, key, key_source, row_id)
