"""Continuous ingestion of delivered shift files.

A Structured Streaming query reads landed line batches (the ``DELIVERED_LINES`` schema;
every landed file holds whole delivered files) and runs ``process_batch`` for each
micro-batch through ``foreachBatch``. Per batch it

1. stages the batch's delivered files all-or-nothing in arrival order, against the ids
   already staged by earlier batches;
2. judges the staged rows by the shift rules V4-V9 against the accepted employees;
3. appends staged rows, accepted shifts and violations (with their file);
4. appends the batch's totals per employee-month, with the latest contributing file, to the
   monthly hours; readers add them up, and now and then a batch writes the sums anew;
5. sets aside late shifts: a file's watermark is the latest start seen in earlier files
   (ignoring starts later than their own file's arrival) minus the allowed lateness;
   accepted shifts starting before it go to a side table and stay out of the on-time
   monthly totals.

The stream checkpoint records which landed files each batch covered; the batch ledger
makes every batch's writes visible exactly once, so stopping and restarting at any point
neither loses nor repeats a file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchclock import schemas
from punchclock.functions.timestamps import as_hours_decimal, micro_hours
from punchclock.operators import loading, validation
from punchclock.session import checkpoint_dir
from punchclock.sources.delivered import WORKTIME_FILE, file_order, read_delivered_files_stream
from punchclock.streaming.ledger import BatchLedger

LATENESS_DAYS = 35
# After so many batches of changes, the monthly tables are written as a whole.
MOST_CHANGES = 50

STAGED = T.StructType(
    schemas.STAGED_WORKTIMES.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
)
ACCEPTED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("stop_ts", T.TimestampNTZType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
VIOLATIONS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
MONTHLY = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("shifts", T.LongType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("last_file", T.StringType()),
        T.StructField("last_order", T.StructType([T.StructField("r", T.TimestampNTZType()), T.StructField("f", T.StringType())])),
    ]
)
LATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("watermark", T.TimestampNTZType()),
    ]
)
FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


@dataclass
class ShiftStream:
    """Output tables of the shift stream, all below ``root``."""

    spark: SparkSession
    root: str

    @property
    def ledger(self) -> BatchLedger:
        return BatchLedger(self.spark, self.root)

    def staging(self) -> DataFrame:
        return self.ledger.read("staging", STAGED)

    def accepted(self) -> DataFrame:
        return self.ledger.read("accepted", ACCEPTED)

    def violations(self) -> DataFrame:
        return self.ledger.read("violations", VIOLATIONS)

    def late_shifts(self) -> DataFrame:
        return self.ledger.read("late_shifts", LATE)

    def files(self) -> DataFrame:
        return self.ledger.read("files", FILES)

    def monthly_hours(self) -> DataFrame:
        return _combined(self.ledger.read_changes("monthly_hours", MONTHLY))

    def monthly_on_time(self) -> DataFrame:
        return _combined(self.ledger.read_changes("monthly_on_time", MONTHLY))


def _monthly_totals(shifts: DataFrame) -> DataFrame:
    """Totals of the employee-months that some shifts belong to."""
    totals = shifts.groupBy(
        F.coalesce("employee_id", F.lit(0).cast("long")).alias("employee_id"),
        F.year("start_ts").alias("year"),
        F.month("start_ts").alias("month"),
    ).agg(F.count(F.lit(1)).alias("shifts"), F.sum("seconds").alias("seconds"), F.max(file_order()).alias("last_order"))
    return totals.withColumn("last_file", F.col("last_order.f")).select(*MONTHLY.names)


def _combined(totals: DataFrame) -> DataFrame:
    """One row per employee-month; an earlier batch may have held the later file."""
    sums = [F.sum(c).alias(c) for c in ("shifts", "seconds")]
    whole = totals.groupBy("employee_id", "year", "month").agg(*sums, F.max("last_order").alias("last_order"))
    return whole.withColumn("last_file", F.col("last_order.f")).select(*MONTHLY.names)


def _merge_monthly(previous: DataFrame, shifts: DataFrame) -> DataFrame:
    return _combined(previous.unionByName(_monthly_totals(shifts)))


def _late_shifts(accepted: DataFrame, carried_max: datetime | None, lateness_days: int) -> tuple[DataFrame, DataFrame]:
    """Mark late shifts of a batch; also return the batch's files with their eligible max start.

    The prefix maximum runs over the batch's files ordered by arrival; the latest start
    carried from earlier batches seeds it.
    """
    per_file = accepted.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.max(F.when(F.col("start_ts") <= F.col("received_at"), F.col("start_ts"))).alias("_eligible"),
    )
    earlier = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    seed = F.lit(carried_max).cast("timestamp_ntz") if carried_max is not None else F.lit(None).cast("timestamp_ntz")
    files = per_file.withColumn("_seen", F.greatest(F.max("_eligible").over(earlier), seed)).withColumn(
        "watermark", F.col("_seen") - F.make_dt_interval(F.lit(lateness_days))
    )
    flagged = accepted.join(files.select("file_name", "watermark"), "file_name").withColumn(
        "_late", F.coalesce(F.col("start_ts") < F.col("watermark"), F.lit(False))
    )
    return flagged, files


def process_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    accepted_employees: DataFrame,
    lateness_days: int = LATENESS_DAYS,
) -> None:
    spark = batch.sparkSession
    checkpoint_dir(spark)
    ledger = BatchLedger(spark, root)
    if ledger.is_committed(batch_id):
        return
    state = ledger.last_state()
    out = ShiftStream(spark, root)
    # The micro-batch re-reads the same landed files if recomputed, so it needs no checkpoint.
    existing = out.staging().select("id")
    rows, files = loading.staged_rows(batch, WORKTIME_FILE, existing_ids=existing)
    arrivals = files.select("file_name", "received_at")
    staged = rows.join(arrivals, "file_name")

    judged = validation.annotate_worktimes(staged, accepted_employees).checkpoint(eager=True)
    accepted = judged.where(F.col("accepted")).select(
        "id",
        F.col("_emp").alias("employee_id"),
        F.col("start.ts").alias("start_ts"),
        F.col("stop.ts").alias("stop_ts"),
        (F.col("stop.sec") - F.col("start.sec")).alias("seconds"),
        "file_name",
        "received_at",
    )
    violations = judged.select("file_name", "id", F.explode("violations").alias("v")).select(
        "file_name", "id", F.col("v.rule").alias("rule"), F.col("v.message").alias("message")
    )
    carried = state.get("latest_start")
    carried_max = datetime.fromisoformat(carried) if carried else None
    flagged, file_marks = _late_shifts(accepted, carried_max, lateness_days)
    flagged = flagged.checkpoint(eager=True)
    batch_max = file_marks.select(F.max("_eligible")).first()[0]
    latest = max([d for d in (carried_max, batch_max) if d is not None], default=None)

    attempt = ledger.new_attempt(batch_id)

    def path(table: str) -> str:
        return ledger.table_path(table, attempt)

    staged.select(*[f.name for f in STAGED.fields]).write.parquet(path("staging"))
    flagged.select(*[f.name for f in ACCEPTED.fields]).write.parquet(path("accepted"))
    violations.write.parquet(path("violations"))
    files.select("file_name", "received_at", "loaded").write.parquet(path("files"))
    flagged.where("_late").select("id", "file_name", "start_ts", "watermark").write.parquet(path("late_shifts"))
    written = ["staging", "accepted", "violations", "files", "late_shifts"]
    for table, shifts in (("monthly_hours", flagged), ("monthly_on_time", flagged.where(~F.col("_late")))):
        if len(ledger.changes_to_combine(table)) < MOST_CHANGES:
            totals = _monthly_totals(shifts)
        else:
            totals, table = _merge_monthly(ledger.read_changes(table, MONTHLY), shifts), f"{table}_whole"
        totals.write.parquet(path(table))
        written.append(table)
    ledger.commit(
        batch_id,
        attempt,
        written,
        state={"latest_start": latest.isoformat() if latest else None},
    )


def run_shift_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    accepted_employees: DataFrame,
    max_files_per_trigger: int | None = None,
    source: str = "lines",
) -> ShiftStream:
    """Process every landed file not yet processed, then stop (restartable at any time).

    ``source`` is 'lines' for landed line batches (Parquet with the delivered-lines
    schema) or 'files' for the delivered CSV files themselves.
    """
    if source == "files":
        stream = read_delivered_files_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    else:
        reader = spark.readStream.schema(schemas.DELIVERED_LINES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(landing)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id, root, accepted_employees)
        )
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ShiftStream(spark, root)


# ---------------------------------------------------------------- final results


def accepted_shifts_result(out: ShiftStream) -> DataFrame:
    return out.accepted().select("id", "employee_id", "start_ts", "stop_ts", "file_name")


def monthly_hours_result(out: ShiftStream) -> DataFrame:
    return out.monthly_hours().select(
        "employee_id", "year", "month", "shifts", as_hours_decimal(micro_hours(F.col("seconds"))).alias("hours")
    )


def upserted_monthly_hours_result(out: ShiftStream) -> DataFrame:
    return out.monthly_hours().select(
        "employee_id", "year", "month", as_hours_decimal(micro_hours(F.col("seconds"))).alias("hours"), "last_file"
    )


def error_counts_result(out: ShiftStream) -> DataFrame:
    return out.violations().groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def late_shifts_result(out: ShiftStream) -> DataFrame:
    return out.late_shifts()


def staging_result(out: ShiftStream) -> DataFrame:
    return out.staging().select(*[f.name for f in schemas.STAGED_WORKTIMES.fields], "file_name")


def restated_months(accepted: DataFrame, close_day: int = 5) -> DataFrame:
    """Hours per start month known at month close (received before midnight starting day
    ``close_day`` of the next month) against the final hours."""
    month_first = F.make_date(F.year("start_ts"), F.month("start_ts"), F.lit(1))
    close = F.date_add(F.add_months(month_first, 1), close_day - 1).cast("timestamp_ntz")
    with_close = accepted.withColumn("_close_at", close).withColumn(
        "_on_time", F.when(F.col("received_at") < F.col("_close_at"), F.col("seconds")).otherwise(F.lit(0).cast("long"))
    )
    per_month = with_close.groupBy(F.year("start_ts").alias("year"), F.month("start_ts").alias("month")).agg(
        F.sum("seconds").alias("_final"), F.sum("_on_time").alias("_close")
    )
    at_close = as_hours_decimal(micro_hours(F.col("_close")))
    final = as_hours_decimal(micro_hours(F.col("_final")))
    return per_month.select("year", "month", at_close.alias("hours_at_close"), final.alias("hours_final"), (at_close != final).alias("restated"))

