"""The whole flow as employee and shift files land: staging, rules, and clean shifts.

One streaming query reads both kinds of files. Each micro-batch stages its files whole or not
at all, as the batch loads do. A shift that is sound in itself is accepted once its employee is
there too; until then it waits in a table.

All tables only grow. An employee id is staged once, so a waiting shift meets its employee in
exactly one micro-batch: that of the employee. It then enters the clean shifts once, and need
not be taken off the waiting ones. The batch ledger makes the writes of a micro-batch visible
together and once, whenever the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock import schemas
from punchclock.operators import loading, validation
from punchclock.operators.joins import lookup_left_join
from punchclock.session import checkpoint_dir
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, FileKind
from punchclock.streaming.ledger import BatchLedger

KINDS = (EMPLOYEE_FILE, WORKTIME_FILE)
SHIFTS = "id long, employee_id long, start_ts timestamp_ntz, stop_ts timestamp_ntz, received_at timestamp_ntz"
TABLES = {
    "staged_employee_ids": "employee_id long",
    "staged_worktime_ids": "id long",
    "employees": "employee_id long, full_name string, received_at timestamp_ntz",
    "waiting_shifts": SHIFTS,
    "clean_shifts": SHIFTS.replace("received_at", "accepted_at"),
}


def _staged(batch: DataFrame, layout: FileKind, ledger: BatchLedger) -> DataFrame:
    """Rows of the files that load, with the time their file arrived."""
    known = f"staged_{layout.kind}_ids"
    lines = batch.where(F.col("kind") == layout.kind).drop("kind")
    rows, files = loading.staged_rows(lines, layout, existing_ids=ledger.read(known, TABLES[known]))
    return rows.join(files.select("file_name", "received_at"), "file_name").drop("file_name").checkpoint()


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Stage and judge the files of one micro-batch, and accept all shifts that are now complete."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    ledger = BatchLedger(spark, root)
    if ledger.is_committed(batch_id):
        return
    staged_employees, staged_shifts = (_staged(batch, layout, ledger) for layout in KINDS)
    arrived = validation.validate_employees(staged_employees, "received_at")
    sound = validation.typed_worktimes(validation.sound_worktimes(staged_shifts), "received_at")
    sound = sound.select("id", "employee_id", "start_ts", "stop_ts", "received_at")

    def since(employees: DataFrame) -> DataFrame:
        return employees.select("employee_id", F.col("received_at").alias("known_at"))

    known = since(ledger.read("employees", TABLES["employees"]).unionByName(arrived))
    judged = lookup_left_join(sound, known, "employee_id", sound.select("employee_id"), "id").checkpoint()
    completed = ledger.read("waiting_shifts", TABLES["waiting_shifts"]).join(since(arrived), "employee_id")
    accepted = judged.where("known_at is not null").unionByName(completed)
    written = {
        "staged_employee_ids": staged_employees.select("employee_id"),
        "staged_worktime_ids": staged_shifts.select("id"),
        "employees": arrived,
        "waiting_shifts": judged.where("known_at is null").drop("known_at"),
        "clean_shifts": accepted.select(
            "id", "employee_id", "start_ts", "stop_ts", F.greatest("received_at", "known_at").alias("accepted_at")
        ),
    }
    attempt = ledger.new_attempt(batch_id)
    for name, rows in written.items():
        rows.write.parquet(ledger.table_path(name, attempt))
    ledger.commit(batch_id, attempt, list(written))


def run_timesheet_stream(
    spark: SparkSession, employee_landing: str, shift_landing: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all files landed since the last run, then stop; returns the clean shifts so far.

    Both folders hold landed batches of delivered lines, each with whole files. Files of one
    kind land in the order in which they arrived; how the two kinds interleave doesn't matter.
    """

    def lines(layout: FileKind, folder: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.DELIVERED_LINES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder).withColumn("kind", F.lit(layout.kind))

    both = lines(EMPLOYEE_FILE, employee_landing).unionByName(lines(WORKTIME_FILE, shift_landing))
    query = (
        both.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return clean_shifts(spark, root)


def clean_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted shifts: id, employee_id, start_ts, stop_ts and accepted_at."""
    return BatchLedger(spark, root).read("clean_shifts", TABLES["clean_shifts"])
