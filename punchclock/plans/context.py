"""Shared inputs of the jobs: the staged tables of one folder and their validated forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from punchclock.operators import validation
from punchclock.session import checkpoint_dir
from punchclock.sources import tables


class Timesheets:
    """Lazily built DataFrames over one folder of input tables (nothing is collected)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def staged_employees(self) -> DataFrame:
        return tables.staged_employees(self.spark, self.folder)

    @cached_property
    def staged_worktimes(self) -> DataFrame:
        return tables.staged_worktimes(self.spark, self.folder)

    @cached_property
    def stored_worktimes(self) -> DataFrame:
        """The staged shifts in the splits of their files: copying them needs no spreading."""
        return tables.stored_worktimes(self.spark, self.folder)

    @cached_property
    def accepted_employees(self) -> DataFrame:
        return validation.validate_employees(self.staged_employees)

    @cached_property
    def clean_worktimes(self) -> DataFrame:
        return validation.validate_worktimes(self.staged_worktimes, self.accepted_employees)

    @cached_property
    def clean_worktimes_checkpointed(self) -> DataFrame:
        """The accepted shifts written once to the reliable checkpoint folder.

        Operators that read the accepted shifts in several branches (a per-bucket summary
        joined back to the rows, say) use this, so validation runs once and later plans
        start from a short lineage that survives the loss of executors.
        """
        checkpoint_dir(self.spark)
        return self.clean_worktimes.checkpoint(eager=True)

    @cached_property
    def employee_lines(self) -> DataFrame:
        return tables.employee_lines(self.spark, self.folder)

    @cached_property
    def shift_lines(self) -> DataFrame:
        return tables.shift_lines(self.spark, self.folder)

    @cached_property
    def report_calls(self) -> DataFrame:
        return tables.report_calls(self.spark, self.folder)
