"""Jobs over delivered file lines: quarantine, key checks, loads and delivery analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchclock.functions.compute_once import with_computed
from punchclock.functions.timestamps import parse_instant
from punchclock.operators import loading
from punchclock.plans.context import Timesheets
from punchclock.session import checkpoint_dir, fresh_location
from punchclock.sources import tables
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, FileKind, file_order, line_order, parse_data_lines


def _kinds(t: Timesheets) -> list[tuple[FileKind, DataFrame]]:
    return [(EMPLOYEE_FILE, t.employee_lines), (WORKTIME_FILE, t.shift_lines)]


def malformed_file_lines(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Quarantine list of delivered lines that would fail a load, with the first reason."""
    t = Timesheets(spark, tables_dir)
    parts = [
        parse_data_lines(lines, layout)
        .where(F.col("reason").isNotNull())
        .select(F.lit(layout.kind).alias("kind"), "file_name", "line_no", "reason")
        for layout, lines in _kinds(t)
    ]
    bad = parts[0].unionByName(parts[1])
    return tables.replace_table(bad, dest or fresh_location(spark, "quarantine"))


def duplicate_load_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on more than one well-formed data line across the delivered files of one kind."""
    t = Timesheets(spark, tables_dir)
    parts = []
    for layout, lines in _kinds(t):
        ok = parse_data_lines(lines, layout).where(F.col("reason").isNull())
        parts.append(
            ok.groupBy(F.col(layout.key).alias("id"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_name").alias("files"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(layout.kind).alias("kind"), "id", "occurrences", "files")
        )
    return parts[0].unionByName(parts[1])


def _load(spark: SparkSession, lines: DataFrame, layout: FileKind, name: str, dest: str | None) -> DataFrame:
    rows, files = loading.staged_rows(lines, layout)
    root = dest or fresh_location(spark, name)
    tables.replace_table(files, f"{root}/file_status")
    return tables.replace_table(rows, f"{root}/staging")


def load_employee_files(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Stage delivered employee files all-or-nothing, in arrival order, into empty staging."""
    return _load(spark, Timesheets(spark, tables_dir).employee_lines, EMPLOYEE_FILE, "employee_staging", dest)


def load_worktime_files(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Stage delivered shift files all-or-nothing, in arrival order, into empty staging."""
    return _load(spark, Timesheets(spark, tables_dir).shift_lines, WORKTIME_FILE, "worktime_staging", dest)


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Timesheets(spark, tables_dir)
    parts = []
    for layout, lines in _kinds(t):
        files, _ = loading.decide_loads(lines, layout)
        parts.append(
            files.select(
                F.lit(layout.kind).alias("kind"), "file_name", "received_at", "data_lines",
                "malformed_lines", "repeated_ids", "loaded",
            )
        )
    return parts[0].unionByName(parts[1])


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose data lines repeat an earlier delivered file exactly, whatever their names.

    Each file gets an order-sensitive fingerprint without gathering its lines: the line
    count and two XOR-folded 64-bit hashes of (line number, line). Files with equal
    fingerprints are then confirmed line by line against their candidate original.
    """
    checkpoint_dir(spark)
    t = Timesheets(spark, tables_dir)
    parts = []
    for layout, lines in _kinds(t):
        data = lines.where(F.col("line_no") > 1).select(
            "file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("content")
        )
        prints = data.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("line_no", "content")).alias("h1"),
            F.bit_xor(F.xxhash64(F.lit("x"), "content", "line_no")).alias("h2"),
        )
        files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        fp = files.join(prints, "file_name", "left").select(
            "file_name", "received_at",
            F.coalesce("n", F.lit(0).cast("long")).alias("n"),
            F.coalesce("h1", F.lit(0).cast("long")).alias("h1"),
            F.coalesce("h2", F.lit(0).cast("long")).alias("h2"),
        )
        first = fp.groupBy("n", "h1", "h2").agg(F.min(file_order()).alias("_first"))
        cand = (
            fp.join(first, ["n", "h1", "h2"])
            .where(file_order() != F.col("_first"))
            .select("file_name", "received_at", F.col("_first.f").alias("original"), "n")
            .checkpoint(eager=True)
        )
        # Confirm: every line of the candidate equals the original's line of the same number.
        a = data.join(cand.select("file_name", "original"), "file_name")
        originals = cand.select(F.col("original").alias("file_name")).distinct()
        b = data.join(originals, "file_name", "left_semi").select(
            F.col("file_name").alias("original"), "line_no", F.col("content").alias("orig_content")
        )
        matched = (
            a.join(b, ["original", "line_no"])
            .where(F.col("content") == F.col("orig_content"))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("_m"))
        )
        confirmed = cand.join(matched, "file_name", "left").where(
            F.coalesce(F.col("_m"), F.lit(0)) == F.col("n")
        )
        parts.append(
            confirmed.select(F.lit(layout.kind).alias("kind"), "file_name", "received_at", "original")
        )
    return parts[0].unionByName(parts[1])


def late_arriving_shifts(spark: SparkSession, tables_dir: str, max_days: int = 28) -> DataFrame:
    """Well-formed shift lines whose parsed start is more than ``max_days`` before arrival."""
    t = Timesheets(spark, tables_dir)
    ok = parse_data_lines(t.shift_lines, WORKTIME_FILE).where(F.col("reason").isNull())
    parsed = with_computed(ok, {"_start": parse_instant("start_date", "start_time")})
    late = parsed.where(F.col("_start").isNotNull()).select(
        "file_name",
        "line_no",
        "id",
        F.col("_start.ts").alias("start_ts"),
        "received_at",
        F.date_diff(F.col("received_at").cast("date"), F.col("_start.ts").cast("date")).alias("days_late"),
    )
    return late.where(F.col("days_late") > max_days)


def employee_master_upsert(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Current employee list: per id the last well-formed line across files in arrival order.

    Merging every file into the master by id reduces to keeping, per id, the line that is
    last in (received_at, file_name, line_no) order; ``max_by`` aggregates that partially
    on each partition, so a hot id never gathers in one task.
    """
    master = latest_employees(Timesheets(spark, tables_dir).employee_lines)
    return tables.replace_table(master, dest or f"{fresh_location(spark, 'employee_master')}")


def latest_employees(employee_lines: DataFrame) -> DataFrame:
    """The last well-formed delivered line of each employee id, in order of arrival."""
    ok = parse_data_lines(employee_lines, EMPLOYEE_FILE).where(F.col("reason").isNull())
    latest = ok.groupBy("employee_id").agg(
        F.max_by(F.struct("full_name", "file_name", "line_no"), line_order()).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "employee_id",
        F.col("_last.full_name").alias("full_name"),
        F.col("_last.file_name").alias("file_name"),
        F.col("_last.line_no").alias("line_no"),
        "versions",
    )


def merged_employees(staged: DataFrame, employee_lines: DataFrame) -> DataFrame:
    """Staged employees with the names that delivered files give them, and the files' new ones."""
    delivered = latest_employees(employee_lines).select("employee_id", F.struct("full_name").alias("new"))
    name = F.when(F.col("new").isNotNull(), F.col("new.full_name")).otherwise(F.col("full_name"))
    return staged.join(delivered, "employee_id", "full").select("employee_id", name.alias("full_name"))


def employee_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name of each employee id, with the period in which it was valid.

    The staged name comes first and was always there; delivered lines follow. Of the lines of
    an id that arrived together only the last counts, so what is ordered per id is at most
    one name per arrival.
    """
    t = Timesheets(spark, tables_dir)
    ok = parse_data_lines(t.employee_lines, EMPLOYEE_FILE).where(F.col("reason").isNull())
    arrived = ok.groupBy("employee_id", F.col("received_at").alias("valid_from")).agg(F.max_by(F.struct("full_name"), line_order()).alias("name"))
    staged = t.staged_employees.select("employee_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.struct("full_name").alias("name"))
    in_time = Window.partitionBy("employee_id").orderBy(F.col("valid_from").asc_nulls_first())
    names = staged.unionByName(arrived).select("employee_id", "valid_from", "name", F.lag("name").over(in_time).alias("before"))
    # The names are held in structs, which tell "no earlier name" from an earlier null.
    changes = names.where(F.col("before").isNull() | ~F.col("name.full_name").eqNullSafe(F.col("before.full_name")))
    return changes.select(
        "employee_id",
        F.row_number().over(in_time).alias("version"),
        F.col("name.full_name").alias("full_name"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def streaming_line_dedup_batch(lines: DataFrame) -> DataFrame:
    """First delivery of each shift id over well-formed lines (the stream's final result)."""
    from punchclock.streaming.line_dedup import first_deliveries

    return first_deliveries(lines)


__all__ = [
    "malformed_file_lines",
    "duplicate_load_keys",
    "load_employee_files",
    "load_worktime_files",
    "file_load_summary",
    "redelivered_files",
    "late_arriving_shifts",
    "employee_master_upsert",
    "employee_name_history",
]
