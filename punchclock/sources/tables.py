"""Reading input tables and publishing output tables.

Published tables are versioned: every write goes to a new ``v=<time>-<uuid>`` folder below
the table path, and readers take the newest folder whose write committed (Spark's
``_SUCCESS`` marker). Replacing a table is therefore atomic for readers, a failed write
leaves the previous version visible, and nothing is ever deleted by the engine.

Tables that belong together share one version folder, with a subfolder each. Its marker is
written last (``commit_version``), so readers see either all new tables or all earlier ones.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from punchclock import schemas


def read_parquet(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread an input over all cores when its scan yields fewer splits than cores.

    Parsing staged text is CPU-bound; a small file with few row groups would otherwise be
    parsed by that few tasks. Inputs with at least as many splits as the cluster has
    cores (any large table) are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def staged_employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "temp_employees", schemas.STAGED_EMPLOYEES)


def stored_worktimes(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "temp_worktimes", schemas.STAGED_WORKTIMES)


def staged_worktimes(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_scan(stored_worktimes(spark, folder))


def employee_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "employee_lines", schemas.DELIVERED_LINES)


def shift_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread_small_scan(read_parquet(spark, folder, "shift_lines", schemas.DELIVERED_LINES))


def report_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, "report_calls", schemas.REPORT_CALLS)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def new_version(table_path: str) -> str:
    """Path of a new version folder, later than all earlier ones; nothing is created yet."""
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    return f"{table_path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Rows of one partition value are gathered first, so that each gets a few files instead of
    one per task; adaptive execution splits the large ones. A table without rows gets a file
    that holds its schema.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
        fs, folder = _fs(df.sparkSession, path)
        if not any(s.isDirectory() for s in fs.listStatus(folder)):
            df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def commit_version(spark: SparkSession, version: str) -> None:
    """Make a folder of several tables the current version."""
    fs, marker = _fs(spark, f"{version}/_SUCCESS")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest committed version folder of a table, or None when there is none."""
    fs, jpath = _fs(spark, table_path)
    if not fs.exists(jpath):
        return None
    committed = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                committed.append(status.getPath().toString())
    return max(committed) if committed else None


def read_current(spark: SparkSession, table_path: str, *names: str) -> DataFrame | list[DataFrame]:
    """The current version of a table, or the named tables of one current version."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {table_path}")
    if names:
        return [reduce(DataFrame.unionByName, map(spark.read.parquet, table_folders(spark, version, name))) for name in names]
    return spark.read.parquet(version)


def table_folders(spark: SparkSession, version: str, name: str) -> list[str]:
    """Folders that together hold a table of a version: its own, and those it continues."""
    fs, earlier = _fs(spark, f"{version}/continued/{name}")
    rows = spark.read.schema("folder string").parquet(f"{version}/continued/{name}").collect() if fs.exists(earlier) else []
    return [f"{version}/{name}", *[r.folder for r in rows]]


def continue_table(spark: SparkSession, version: str, name: str, earlier_version: str) -> None:
    """Let a table of a new version hold the rows of an earlier version too, without copying them."""
    folders = [(f,) for f in table_folders(spark, earlier_version, name)]
    spark.createDataFrame(folders, "folder string").coalesce(1).write.parquet(f"{version}/continued/{name}")


def replace_table(df: DataFrame, table_path: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` as the table's new current version and read it back."""
    return write_table(df, new_version(table_path), partition_by)
