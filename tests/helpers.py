"""Comparison helpers: run DuckDB over the same Parquet tables and compare row multisets."""

from __future__ import annotations

import os

import duckdb

TABLES = ["temp_employees", "temp_worktimes", "employee_lines", "shift_lines", "report_calls"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalized(rows) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, expected_rows):
    got = normalized([tuple(r) for r in spark_rows])
    want = normalized(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
