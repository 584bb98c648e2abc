"""Laws of the numbered violation log and of the per-row judgement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punchclock.operators import validation
from punchclock.plans import pipeline, rules
from punchclock.plans.context import Timesheets
from punchclock.sources import tables


def test_log_numbering_and_order(spark, odd):
    log = rules.validation_error_log(spark, odd).collect()
    ids = sorted(r["id"] for r in log)
    assert ids == list(range(1, len(log) + 1))
    by_id = sorted(log, key=lambda r: r["id"])
    last_employee = max((r["id"] for r in log if r["entity"] == "employee"), default=0)
    first_worktime = min((r["id"] for r in log if r["entity"] == "worktime"), default=10**18)
    assert last_employee < first_worktime
    # one record's violations are consecutive and in rule order
    positions: dict = {}
    for r in by_id:
        positions.setdefault((r["entity"], r["record_id"]), []).append((r["id"], r["rule"]))
    for entries in positions.values():
        nums = [n for n, _ in entries]
        assert nums == list(range(nums[0], nums[0] + len(nums)))
        assert [rule for _, rule in entries] == sorted(rule for _, rule in entries)


def test_log_matches_rule_queries(spark, odd):
    log = rules.validation_error_log(spark, odd)
    counts = {r["rule"]: r["n"] for r in log.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    for code, rule in validation.RULES.items():
        assert counts.get(code, 0) == getattr(rules, rule.name)(spark, odd).count()


def test_reconciliation_laws(spark, odd):
    rows = {r["entity"]: r for r in rules.staging_reconciliation(spark, odd).collect()}
    t = Timesheets(spark, odd)
    assert rows["employee"]["staged"] == t.staged_employees.count()
    assert rows["worktime"]["accepted"] == t.clean_worktimes.count()
    for r in rows.values():
        assert r["staged"] == r["accepted"] + r["rejected"]
        assert r["violations"] >= r["rejected"]
        assert r["rejected_without_violation"] == 0


def test_validate_staged_data_publishes_the_three_tables(spark, odd, tmp_path):
    dest = str(tmp_path / "validated")
    t = Timesheets(spark, odd)
    judged, published = pipeline.validate_and_publish(t.staged_employees, t.staged_worktimes, dest)
    assert published["employees"].count() == t.accepted_employees.count()
    assert published["worktimes"].count() == t.clean_worktimes.count()
    assert judged.where("accepted").count() == t.accepted_employees.count() + t.clean_worktimes.count()
    assert published["validation_errors"].count() == judged.agg(F.sum("violations")).first()[0]
    # a rerun publishes new versions with the same rows
    _, again = pipeline.validate_and_publish(t.staged_employees, t.staged_worktimes, dest)
    assert again["worktimes"].exceptAll(published["worktimes"]).count() == 0
    assert sorted(again["employees"].collect()) == sorted(published["employees"].collect())


def test_failed_run_leaves_all_earlier_tables(spark, odd, tmp_path, monkeypatch):
    root = str(tmp_path / "etl")
    names = ["temp_employees", "temp_worktimes", "employees", "worktimes", "validation_errors"]
    t = Timesheets(spark, odd)
    pipeline.run_pipeline_on_lines(t.employee_lines, t.shift_lines, root)
    before = [df.inputFiles() for df in tables.read_current(spark, root, *names)]
    write = tables.write_table

    def fail_on_shifts(df, path, *args):
        if path.endswith("/worktimes"):
            raise OSError("no space left")
        return write(df, path, *args)

    monkeypatch.setattr(tables, "write_table", fail_on_shifts)
    with pytest.raises(OSError):
        pipeline.run_pipeline_on_lines(t.employee_lines, t.shift_lines, root)
    assert [df.inputFiles() for df in tables.read_current(spark, root, *names)] == before
