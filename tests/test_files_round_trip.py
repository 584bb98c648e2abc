"""Delivered lines written out as real CSV files read back to the same lines and tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from punchclock.operators import loading
from punchclock.plans import pipeline
from punchclock.sources.delivered import EMPLOYEE_FILE, lines_of_files, read_delivered_files, read_employee_files
from punchclock.sources.tables import employee_lines, shift_lines


def _write_files(lines_df, folder) -> dict[str, str]:
    """Write each delivered file byte for byte: lines joined by '\\n' (each keeps its '\\r')."""
    files: dict = {}
    for r in lines_df.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    paths = {}
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(folder, f"f{i:03d}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines))
        paths[name] = path
    return paths


@pytest.mark.parametrize("table", ["employee_lines", "shift_lines"])
def test_csv_round_trip_keeps_every_line(spark, odd, tmp_path, table):
    lines = (employee_lines if table == "employee_lines" else shift_lines)(spark, odd)
    paths = _write_files(lines, str(tmp_path))
    back = read_delivered_files(spark, str(tmp_path))
    rename = {f"file:{p}": name for name, p in paths.items()}
    got = sorted((rename[r["file_name"]], r["line_no"], r["line"]) for r in back.collect())
    want = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == want


def test_one_file_in_many_splits_gives_the_same_lines(spark, tmp_path):
    # Made-up file ends and line lengths, with and without a byte-order mark.
    texts = {
        "a": "\ufeffid;name\r\n" + "".join(f"{i};{'ż' * (i % 50)}\r\n" for i in range(3000)),
        "b": "id;name\n\n\n1;x", "c": "", "d": "\n", "e": "\ufeff", "f": "\ufeffx\n\n", "g": "x" * 9000 + "\ny",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    whole = lines_of_files(spark.read.format("binaryFile").load(str(tmp_path)))
    want = sorted((r.file_name, r.line_no, r.line, r.received_at) for r in whole.collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_delivered_files(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 8
        assert sorted(tuple(r) for r in lines.collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_employee_files_types_fields(spark, odd, tmp_path):
    _write_files(employee_lines(spark, odd), str(tmp_path))
    parsed = read_employee_files(spark, str(tmp_path))
    assert dict(parsed.dtypes)["employee_id"] == "bigint"
    assert parsed.where("reason is null").count() > 0


def test_pipeline_from_files_equals_pipeline_from_lines(spark, odd, tmp_path):
    emp_dir, wt_dir = tmp_path / "emp", tmp_path / "wt"
    emp_dir.mkdir()
    wt_dir.mkdir()
    emp_paths = _write_files(employee_lines(spark, odd), str(emp_dir))
    wt_paths = _write_files(shift_lines(spark, odd), str(wt_dir))
    # File order follows arrival; give the written files their arrival times.
    for lines, paths in ((employee_lines(spark, odd), emp_paths), (shift_lines(spark, odd), wt_paths)):
        for r in lines.groupBy("file_name").agg(F.min("received_at").alias("t")).collect():
            stamp = r["t"].timestamp()
            os.utime(paths[r["file_name"]], (stamp, stamp))
    from_files = pipeline.run_pipeline(spark, str(emp_dir), str(wt_dir), str(tmp_path / "out1"))
    from_lines = pipeline.run_pipeline_on_lines(employee_lines(spark, odd), shift_lines(spark, odd), str(tmp_path / "out2"))
    assert sorted(from_files.collect()) == sorted(from_lines.collect())
    # a rerun replaces the tables and gives the same rows
    again = pipeline.run_pipeline(spark, str(emp_dir), str(wt_dir), str(tmp_path / "out1"))
    assert sorted(again.collect()) == sorted(from_files.collect())
    assert loading.file_checks(read_delivered_files(spark, str(emp_dir)), EMPLOYEE_FILE)[0].count() == len(emp_paths)
