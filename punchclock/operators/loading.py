"""All-or-nothing loading of delivered files into staging, in arrival order.

A file stages nothing when any of its data lines is malformed, when an id repeats inside
it, or when one of its ids equals an id staged by an earlier loaded file (or already in
staging). Whether a file loads can depend on a chain of earlier files, so the decision is
made in rounds over the small table of ids shared by several candidate files: in each
round a pending file fails when an earlier file sharing an id has loaded, and loads when
it is the earliest undecided file for every id it shares. The earliest pending file is
always decided, so the rounds end; in practice (re-sent files) two rounds suffice. Files
that share no id are decided without any round. Each round's state is checkpointed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchclock.session import checkpoint_dir
from punchclock.sources.delivered import FileKind, file_order, parse_data_lines


def file_checks(lines: DataFrame, layout: FileKind) -> tuple[DataFrame, DataFrame]:
    """Per-file facts and the parsed data lines.

    Lines are parsed once: all later steps of a load read the checkpointed result. Returns
    ``(files, parsed)`` where ``files`` has one row per delivered file: file_name,
    received_at, data_lines, malformed_lines, repeated_ids.
    """
    checkpoint_dir(lines.sparkSession)
    parsed = parse_data_lines(lines, layout).checkpoint()
    well_formed = F.col("reason").isNull()
    per_id = parsed.groupBy("file_name", F.when(well_formed, F.col(layout.key)).alias(layout.key), well_formed.alias("_ok")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    zero = F.lit(0).cast("long")
    per_file = per_id.groupBy("file_name").agg(
        F.sum("_n").alias("data_lines"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_n"))), zero).alias("malformed_lines"),
        F.count(F.when(F.col("_ok") & (F.col("_n") > 1), 1)).alias("repeated_ids"),
    )
    every_file = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    counts = [F.coalesce(c, zero).alias(c) for c in ("data_lines", "malformed_lines", "repeated_ids")]
    return every_file.join(per_file, "file_name", "left").select("file_name", "received_at", *counts), parsed


def decide_loads(
    lines: DataFrame, layout: FileKind, existing_ids: DataFrame | list[DataFrame] | None = None, max_rounds: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Decide which files load. Returns ``(files, parsed)``; files gains ``loaded``.

    ``existing_ids`` are the staged ids, in one or several frames. Each is checked on its own,
    so that frames bucketed by the id are not shuffled.
    """
    key = layout.key
    files, parsed = file_checks(lines, layout)
    files = files.checkpoint(eager=True)
    candidates = files.where((F.col("malformed_lines") == 0) & (F.col("repeated_ids") == 0)).select(
        "file_name", file_order().alias("ord")
    )
    ids = parsed.select("file_name", key).join(candidates, "file_name")
    blocked = None
    if existing_ids is not None and existing_ids != []:
        parts = existing_ids if isinstance(existing_ids, list) else [existing_ids]
        # Only staged ids inside the candidates' id range can collide. The range comes back
        # as two literals, so the filter reaches the staging scan and skips row groups whose
        # min/max statistics lie outside it.
        low, high = ids.agg(F.min(key), F.max(key)).first()
        blocked = reduce(DataFrame.union, [_files_with_staged_ids(ids, part, key, low, high) for part in parts]).distinct()
        ids = ids.join(blocked, "file_name", "left_anti")
    shared_ids = ids.groupBy(key).agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1).select(key)
    conflicts = ids.join(shared_ids, key, "left_semi").checkpoint(eager=True)

    # status: 1 loaded, 0 failed, null pending; only files touching a shared id are pending.
    pending_files = conflicts.select("file_name").distinct()
    status = candidates.select("file_name").join(
        pending_files.withColumn("_pending", F.lit(True)), "file_name", "left"
    ).select("file_name", F.when(F.col("_pending"), F.lit(None).cast("int")).otherwise(F.lit(1)).alias("status"))
    if blocked is not None:
        status = status.join(blocked.withColumn("_blocked", F.lit(True)), "file_name", "left").select(
            "file_name", F.when(F.col("_blocked"), F.lit(0)).otherwise(F.col("status")).alias("status")
        )
    status = status.checkpoint(eager=True)

    rounds = 0
    while status.where(F.col("status").isNull()).limit(1).count() > 0:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError("file load decision did not converge")
        c = conflicts.join(status, "file_name")
        per_id = c.groupBy(key).agg(
            F.min(F.when(F.col("status") == 1, F.col("ord"))).alias("_first_loaded"),
            F.min(F.when(F.col("status").isNull(), F.col("ord"))).alias("_first_pending"),
        )
        judged = (
            c.where(F.col("status").isNull())
            .join(per_id, key)
            .groupBy("file_name")
            .agg(
                F.max(F.coalesce(F.col("_first_loaded") < F.col("ord"), F.lit(False))).alias("_fails"),
                F.min(F.col("_first_pending") == F.col("ord")).alias("_first"),
            )
        )
        status = (
            status.join(judged, "file_name", "left")
            .select(
                "file_name",
                F.when(F.col("status").isNotNull(), F.col("status"))
                .when(F.col("_fails"), F.lit(0))
                .when(F.col("_first"), F.lit(1))
                .alias("status"),
            )
            .checkpoint(eager=True)
        )
    decided = files.join(status, "file_name", "left").select(
        "file_name",
        "received_at",
        "data_lines",
        "malformed_lines",
        "repeated_ids",
        F.coalesce(F.col("status") == 1, F.lit(False)).alias("loaded"),
    )
    return decided, parsed


def _files_with_staged_ids(ids: DataFrame, staged: DataFrame, key: str, low: int | None, high: int | None) -> DataFrame:
    """Names of the files that hold an id already staged; no file has ids outside low to high."""
    known = staged.select(F.col(staged.columns[0]).alias(key)).where(F.col(key).between(low, high))
    return ids.join(known, key, "left_semi").select("file_name")


def staged_rows(lines: DataFrame, layout: FileKind, existing_ids: DataFrame | list[DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows staged by the loaded files (with the file_name that staged them) and file facts."""
    files, parsed = decide_loads(lines, layout, existing_ids)
    loaded = files.where("loaded").select("file_name")
    rows = parsed.join(loaded, "file_name", "left_semi").select(*layout.fields, "file_name")
    return rows, files
