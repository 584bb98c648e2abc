"""Drop repeated shift records across a stream of delivered files.

A stateful streaming aggregation keeps, per shift id, the first delivery in (received_at,
file_name, line_no) order and the number of copies; ``min_by`` makes the result
independent of how files are split into micro-batches. Each micro-batch appends the
updated ids to an update log (exactly once, through the batch ledger); the current result
is the last update of every id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchclock import schemas
from punchclock.sources.delivered import WORKTIME_FILE, line_order, parse_data_lines
from punchclock.streaming.ledger import BatchLedger

UPDATES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Per id: first well-formed line in delivery order and the number of copies."""
    ok = parse_data_lines(lines, WORKTIME_FILE).where(F.col("reason").isNull())
    agg = ok.groupBy("id").agg(
        F.min_by(F.struct("file_name", "line_no"), line_order()).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("id", F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"), "copies")


def _append_updates(root: str):
    def write(updates: DataFrame, batch_id: int) -> None:
        ledger = BatchLedger(updates.sparkSession, root)
        if ledger.is_committed(batch_id):
            return
        attempt = ledger.new_attempt(batch_id)
        updates.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(ledger.table_path("updates", attempt))
        ledger.commit(batch_id, attempt, ["updates"])

    return write


def run_line_dedup(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DELIVERED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        first_deliveries(reader.parquet(landing))
        .writeStream.outputMode("update")
        .foreachBatch(_append_updates(root))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_result(spark, root)


def current_result(spark: SparkSession, root: str) -> DataFrame:
    log = BatchLedger(spark, root).read("updates", UPDATES)
    last = log.groupBy("id").agg(F.max_by(F.struct("file_name", "line_no", "copies"), "batch_id").alias("_u"))
    return last.select("id", "_u.file_name", "_u.line_no", "_u.copies")
