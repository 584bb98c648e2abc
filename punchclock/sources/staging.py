"""Staging tables that only grow, kept as parts that are bucketed by their primary key.

A version of the tables (see ``punchclock.sources.tables``) lists the parts that its staging
consists of. An append writes its own rows as one more part, and earlier parts stay where they
are. Since every part is bucketed by key, new keys are checked against staging by shuffling
the new keys alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from punchclock import schemas
from punchclock.session import shuffle_partitions
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, FileKind
from punchclock.sources.tables import current_version, exists

STAGING = {"temp_employees": EMPLOYEE_FILE, "temp_worktimes": WORKTIME_FILE}
STAGED_BY = StructField("file_name", StringType(), True)
SCHEMAS = {
    "temp_employees": StructType([*schemas.STAGED_EMPLOYEES.fields, STAGED_BY]),
    "temp_worktimes": StructType([*schemas.STAGED_WORKTIMES.fields, STAGED_BY]),
}
FILES = "kind string, file_name string, received_at timestamp_ntz, loaded boolean, rows long"
PARTS = "name string, path string, buckets int"
# Staging with more parts than that is written anew as one.
MOST_PARTS = 20


@dataclass(frozen=True)
class Part:
    """Rows staged by one run, with the file that staged each."""

    name: str
    path: str
    buckets: int

    @property
    def layout(self) -> FileKind:
        return STAGING[self.name]

    def read(self, spark: SparkSession) -> DataFrame:
        """The part with its bucketing, which Spark learns from a table entry made for the moment."""
        entry = f"punchclock_part_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[self.name])
        place = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {entry} ({columns}) USING parquet CLUSTERED BY ({self.layout.key}) "
            f"SORTED BY ({self.layout.key}) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )
        rows = spark.table(entry)
        spark.sql(f"DROP TABLE {entry}")  # an external table's files stay
        return rows


def write_part(rows: DataFrame, name: str, version: str) -> Part:
    """Write staged rows (with ``file_name``) as a part inside a new version folder."""
    spark, key = rows.sparkSession, STAGING[name].key
    part = Part(name, f"{version}/{name}", shuffle_partitions(spark))
    entry = f"punchclock_part_{uuid.uuid4().hex}"
    dealt = rows.select(*SCHEMAS[name].names).repartition(part.buckets, key)
    dealt.write.bucketBy(part.buckets, key).sortBy(key).option("path", part.path).saveAsTable(entry)
    spark.sql(f"DROP TABLE {entry}")
    return part


def write_parts_list(spark: SparkSession, parts: list[Part], version: str) -> None:
    rows = [(p.name, p.path, p.buckets) for p in parts]
    spark.createDataFrame(rows, PARTS).coalesce(1).write.parquet(f"{version}/staging_parts")


def current_parts(spark: SparkSession, root: str) -> list[Part]:
    """The parts of both staging tables in the current version; none before the first one."""
    version = current_version(spark, root)
    if version is None:
        return []
    return [Part(*row) for row in spark.read.schema(PARTS).parquet(f"{version}/staging_parts").collect()]


def union_of(spark: SparkSession, parts: list[Part], name: str) -> DataFrame:
    """All rows of one staging table, each with the file that staged it, if any did."""
    frames = [p.read(spark) for p in parts if p.name == name]
    return reduce(DataFrame.union, frames) if frames else spark.createDataFrame([], SCHEMAS[name])


def rows_staged_in(spark: SparkSession, version: str, name: str) -> DataFrame:
    """The rows that delivered files added to a staging table in one version."""
    folder = f"{version}/{name}"
    return spark.read.schema(SCHEMAS[name]).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], SCHEMAS[name])


def read_staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A staging table of the current version: 'temp_employees' or 'temp_worktimes'."""
    return union_of(spark, current_parts(spark, root), name)


def gathered(spark: SparkSession, parts: list[Part], version: str) -> list[Part]:
    """The same parts, or one part per table where they have become too many."""
    kept = []
    for name in STAGING:
        mine = [p for p in parts if p.name == name]
        if len(mine) > MOST_PARTS:
            mine = [write_part(union_of(spark, mine, name), name, f"{version}/gathered")]
        kept += mine
    return kept


def staged_by_hand(rows: DataFrame) -> DataFrame:
    """Rows that no delivered file staged, in the form that parts have."""
    return rows.withColumn("file_name", F.lit(None).cast("string"))
