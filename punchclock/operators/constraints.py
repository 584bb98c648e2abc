"""Table constraints the staging database would enforce, as checks returning offenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once or are null (a primary key must be unique, non-null)."""
    dups = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(
        (F.col("occurrences") > 1) | F.col(key).isNull()
    )
    return dups


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


def null_fields(df: DataFrame, entity: str, key: str, columns: list[str]) -> DataFrame:
    """Rows with at least one null column and the names of those columns, in table order."""
    names = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    )
    return (
        df.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"), names.alias("null_columns"))
        .where(F.size("null_columns") > 0)
    )


def assert_no_rows(df: DataFrame, what: str) -> None:
    """Raise when a constraint check returns any row (reads at most one row)."""
    if df.limit(1).count() > 0:
        raise ValueError(f"constraint violated: {what}")
