"""Contiguous 1..N numbering of a large DataFrame in a given order, without a global window.

Rows are range-partitioned on the ordering columns and sorted inside each partition; a
row's position inside its partition comes from ``monotonically_increasing_id`` (whose low
33 bits count rows of the partition). Only one count per partition is gathered, so the
offset table is bounded by the number of partitions and is safe to broadcast. The
partitioned data is checkpointed first, so recomputing a lost task cannot reshuffle rows
between partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchclock.session import checkpoint_dir, shuffle_partitions


def number_rows(df: DataFrame, order_cols: list[str], id_col: str = "id") -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = max(1, shuffle_partitions(spark))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, F.col("_off") + F.col("_pos") + 1
    )
    return numbered.drop("_pid", "_pos", "_off")
