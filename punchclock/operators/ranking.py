"""Ranking within groups without sending a whole group to one task.

``rank_desc`` gives each row 1 + the number of rows of its group with a strictly larger
value. Rows are first reduced to distinct (group, value) counts; values are cut into coarse
bands whose totals (a small table) give the count of rows in higher bands, and a window per
(group, band) ranks the distinct values inside a band. Only the distinct-value table is
windowed, so a popular group or value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, band: Column, rank_col: str = "rank") -> DataFrame:
    distinct = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_band", band)
    band_totals = distinct.groupBy(*group_cols, "_band").agg(F.sum("_cnt").alias("_bt"))
    higher_bands = band_totals.select(
        *group_cols,
        "_band",
        F.coalesce(
            F.sum("_bt").over(
                Window.partitionBy(*group_cols).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_above"),
    )
    in_band = Window.partitionBy(*group_cols, "_band").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_values = distinct.join(higher_bands, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        (1 + F.col("_above") + F.coalesce(F.sum("_cnt").over(in_band), F.lit(0))).cast("int").alias(rank_col),
    )
    return df.join(ranked_values, [*group_cols, value_col])


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int, position_col: str = "position") -> DataFrame:
    """First ``n`` rows per group in ``order``.

    ``row_number() <= n`` lets Spark insert a partial per-partition limit (WindowGroupLimit)
    before the shuffle, so at most ``n`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= n)
