"""Summaries of delivered files against plain Python over their lines."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from punchclock.plans import loading
from punchclock.sources.delivered import EMPLOYEE_FILE, WORKTIME_FILE, parse_data_lines
from punchclock.sources.tables import employee_lines, shift_lines

KINDS = ((EMPLOYEE_FILE, employee_lines), (WORKTIME_FILE, shift_lines))


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_load_summary_counts_lines_and_repeats(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = {}
    for layout, read in KINDS:
        files = defaultdict(list)
        for r in parse_data_lines(read(spark, path), layout).collect():
            files[r.file_name].append(r)
        staged = set()
        arrived = {r.file_name: r.received_at for r in read(spark, path).select("file_name", "received_at").distinct().collect()}
        for name in sorted(arrived, key=lambda n: (arrived[n], n)):
            ids = Counter(r[layout.key] for r in files[name] if r.reason is None)
            bad, repeated = len(files[name]) - ids.total(), sum(n > 1 for n in ids.values())
            loaded = not bad and not repeated and not staged & ids.keys()
            staged |= ids.keys() if loaded else set()
            want[layout.kind, name] = (arrived[name], len(files[name]), bad, repeated, loaded)
    got = loading.file_load_summary(spark, path).collect()
    assert {(r.kind, r.file_name): tuple(r[2:]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_redelivered_files_name_their_original(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = set()
    for layout, read in KINDS:
        lines, arrived = defaultdict(dict), {}
        for r in read(spark, path).collect():
            arrived[r.file_name] = r.received_at
            if r.line_no > 1:
                lines[r.file_name][r.line_no] = r.line.removesuffix("\r")
        first = {}
        for name in sorted(arrived, key=lambda n: (arrived[n], n)):
            original = first.setdefault(tuple(sorted(lines[name].items())), name)
            if original != name:
                want.add((layout.kind, name, arrived[name], original))
    got = loading.redelivered_files(spark, path).collect()
    assert {(r.kind, r.file_name, r.received_at, r.original) for r in got} == want and len(got) == len(want)
