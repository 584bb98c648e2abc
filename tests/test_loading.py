"""File loads against a sequential, file-by-file simulation, and line-level edge cases."""

from __future__ import annotations

from datetime import datetime

import pytest

from punchclock import schemas
from punchclock.operators import loading
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, parse_data_lines
from punchclock.sources.tables import employee_lines, shift_lines, staged_worktimes


def _simulate(lines_rows, layout, existing=frozenset()):
    """Load files one at a time in arrival order, exactly as the staging database would."""
    files: dict = {}
    for r in lines_rows:
        files.setdefault(r["file_name"], {"received_at": r["received_at"], "lines": {}})["lines"][r["line_no"]] = r
    staged = set(existing)
    loaded = {}
    for name in sorted(files, key=lambda n: (files[n]["received_at"], n)):
        data = [files[name]["lines"][k] for k in sorted(files[name]["lines"]) if k > 1]
        ids, ok = [], True
        for r in data:
            if r["reason"] is not None:
                ok = False
            ids.append(r[layout.key])
        if ok and (len(set(ids)) != len(ids) or staged.intersection(ids)):
            ok = False
        loaded[name] = ok
        if ok:
            staged.update(ids)
    return loaded


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("kind", ["employee", "worktime"])
def test_load_decisions_match_sequential_simulation(spark, request, folder_name, kind):
    folder = request.getfixturevalue(folder_name)
    lines = employee_lines(spark, folder) if kind == "employee" else shift_lines(spark, folder)
    layout = EMPLOYEE_FILE if kind == "employee" else WORKTIME_FILE
    parsed = parse_data_lines(lines, layout)
    header_rows = lines.where("line_no = 1").select("file_name", "line_no", "received_at").collect()
    rows = [r.asDict() for r in parsed.collect()] + [
        {**r.asDict(), "reason": None, layout.key: None} for r in header_rows
    ]
    expected = _simulate(rows, layout)
    files, _ = loading.decide_loads(lines, layout)
    got = {r["file_name"]: r["loaded"] for r in files.collect()}
    assert got == expected


def test_append_respects_existing_staging(spark, sf001):
    lines = shift_lines(spark, sf001)
    existing = {r["id"] for r in staged_worktimes(spark, sf001).select("id").collect()}
    parsed = parse_data_lines(lines, WORKTIME_FILE)
    header_rows = lines.where("line_no = 1").select("file_name", "line_no", "received_at").collect()
    rows = [r.asDict() for r in parsed.collect()] + [{**r.asDict(), "reason": None, "id": None} for r in header_rows]
    expected = _simulate(rows, WORKTIME_FILE, frozenset(existing))
    files, _ = loading.decide_loads(lines, WORKTIME_FILE, existing_ids=staged_worktimes(spark, sf001).select("id"))
    assert {r["file_name"]: r["loaded"] for r in files.collect()} == expected


T0 = datetime(2024, 1, 1, 8, 0, 0)
T1 = datetime(2024, 1, 2, 8, 0, 0)
T2 = datetime(2024, 1, 3, 8, 0, 0)

# Delivered employee files, made up for the test: a clean file with a byte-order mark, its
# re-send, a file with a bad id, and one whose name holds an extra ';' and quotes.
EMPLOYEE_FILE_LINES = [
    ("a.csv", 1, "﻿employee_id;full_name\r", T0),
    ("a.csv", 2, "1;Anna Lis\r", T0),
    ("a.csv", 3, "2;Jan Kos", T0),
    ("a_resend.csv", 1, "﻿employee_id;full_name\r", T1),
    ("a_resend.csv", 2, "1;Anna Lis\r", T1),
    ("a_resend.csv", 3, "2;Jan Kos", T1),
    ("b.csv", 1, "employee_id;full_name\r", T1),
    ("b.csv", 2, "2147483648;Too Big\r", T1),
    ("b.csv", 3, "5;Ola\r", T1),
    ("c.csv", 1, "employee_id;full_name\r", T2),
    ("c.csv", 2, '3;"Ewa";Nowak\r', T2),
    ("c.csv", 3, ";Nameless\r", T2),
    ("c.csv", 4, "-4;Minus", T2),
    ("d.csv", 1, "employee_id;full_name\r", T2),
    ("d.csv", 2, "\r", T2),
    ("e.csv", 1, "employee_id;full_name\r", T2),
    ("e.csv", 2, "7;" + "x" * 256 + "\r", T2),
]


def test_employee_file_edge_cases(spark):
    lines = spark.createDataFrame(EMPLOYEE_FILE_LINES, schemas.DELIVERED_LINES)
    rows, files = loading.staged_rows(lines, EMPLOYEE_FILE)
    status = {r["file_name"]: r["loaded"] for r in files.collect()}
    assert status == {"a.csv": True, "a_resend.csv": False, "b.csv": False, "c.csv": True, "d.csv": False, "e.csv": False}
    staged = {r["employee_id"]: r["full_name"] for r in rows.collect()}
    assert staged == {1: "Anna Lis", 2: "Jan Kos", 3: '"Ewa";Nowak', 0: "Nameless", -4: "Minus"}
    reasons = {
        (r["file_name"], r["line_no"]): r["reason"]
        for r in parse_data_lines(lines, EMPLOYEE_FILE).where("reason is not null").collect()
    }
    assert reasons == {("b.csv", 2): "id", ("d.csv", 2): "fields", ("e.csv", 2): "width"}
