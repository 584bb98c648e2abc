"""The validator's nine row rules and the three table operators built on them.

A rule is data: a code, a violation condition and a message. Each staged row gets the
array of rules it breaks (in rule order) from a single projection; accepted rows are those
with an empty array. Employee rules V1-V3 apply independently. Shift rules V4-V8 apply
independently, and V9 (unknown or rejected employee) is checked only on shifts that pass
V4-V8, exactly as the validator short-circuits it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchclock.functions.compute_once import with_computed
from punchclock.functions.names import has_disallowed_char, is_empty_name
from punchclock.functions.timestamps import parse_instant, parse_misformatted_instant, starts_after, time_of_day
from punchclock.operators.joins import lookup_left_join
from punchclock.operators.numbering import number_rows
from punchclock.session import checkpoint_dir


@dataclass(frozen=True)
class Rule:
    code: str
    name: str
    template: str
    args: tuple[str, ...]

    def message(self) -> Column:
        return F.format_string(self.template, *[F.col(a) for a in self.args])


# Messages written to the violation log, with %d filled from the named columns.
EMPLOYEE_RULES = (
    Rule("V1", "employee_id_negative", "Employee ID %d is invalid", ("employee_id",)),
    Rule("V2", "employee_name_empty", "Employee (id: %d); Employee full name is empty", ("employee_id",)),
    Rule(
        "V3",
        "employee_name_charset",
        "Employee (id: %d); Employee full name contains invalid characters",
        ("employee_id",),
    ),
)
WORKTIME_RULES = (
    Rule("V4", "worktime_id_negative", "WorkTime ID %d is invalid", ("id",)),
    Rule(
        "V5",
        "worktime_employee_negative",
        "WorkTime (id: %d); Employee ID %d is invalid",
        ("id", "_emp"),
    ),
    Rule("V6", "worktime_start_invalid", "WorkTime (id: %d); Start date and time is invalid", ("id",)),
    Rule("V7", "worktime_stop_invalid", "WorkTime (id: %d); Stop date and time is invalid", ("id",)),
    Rule(
        "V8",
        "worktime_start_after_stop",
        "WorkTime (id: %d); Start date and time is after stop date and time",
        ("id",),
    ),
    Rule(
        "V9",
        "worktime_employee_unknown",
        "WorkTime (id: %d); Employee ID %d does not exist",
        ("id", "_emp"),
    ),
)
RULES = {r.code: r for r in EMPLOYEE_RULES + WORKTIME_RULES}


def _violation_array(pairs: list[tuple[Rule, Column]]) -> Column:
    """Array of (rule, message) for the rules a row breaks, in rule order.

    Built by concatenating one-element or empty arrays, which stays in generated code
    (a lambda-based filter would be interpreted row by row).
    """
    empty = F.array().cast("array<struct<rule:string,message:string>>")
    return F.concat(
        *[
            F.when(cond, F.array(F.struct(F.lit(r.code).alias("rule"), r.message().alias("message")))).otherwise(empty)
            for r, cond in pairs
        ]
    )


# ---------------------------------------------------------------- employees


def employee_conditions() -> dict[str, Column]:
    return {
        "V1": F.coalesce(F.col("employee_id") < 0, F.lit(False)),
        "V2": is_empty_name(F.col("full_name")),
        "V3": has_disallowed_char(F.col("full_name")),
    }


def annotate_employees(staged: DataFrame) -> DataFrame:
    """Staged employees plus ``violations``: array<struct<rule, message>> in rule order."""
    conds = employee_conditions()
    return staged.select(
        "employee_id",
        "full_name",
        _violation_array([(r, conds[r.code]) for r in EMPLOYEE_RULES]).alias("violations"),
    )


def validate_employees(staged: DataFrame, *also: str) -> DataFrame:
    """Accepted employees exactly as staged (no trimming or case change), and the columns ``also``."""
    conds = employee_conditions()
    ok = ~(conds["V1"] | conds["V2"] | conds["V3"])
    return staged.where(ok).select("employee_id", "full_name", *also)


def employee_rule_violations(staged: DataFrame, code: str) -> DataFrame:
    """Rows of the staged employees that break one rule, with that rule's message."""
    rule = RULES[code]
    return staged.where(employee_conditions()[code]).select(
        "employee_id", "full_name", rule.message().alias("message")
    )


# ---------------------------------------------------------------- shifts


def parse_worktimes(staged: DataFrame, parse: Callable[[str, str], Column] = parse_instant) -> DataFrame:
    """Add ``start`` and ``stop``: parsed instant structs (null when the text is invalid).

    Each row's text is parsed once (see ``punchclock.functions.compute_once``), however many
    rules read the result; start and stop are parsed in separate projections so that each
    stays small enough for whole-stage code generation.
    """
    with_start = with_computed(staged, {"start": parse("start_date", "start_time")})
    return with_computed(with_start, {"stop": parse("stop_date", "stop_time")})


def worktime_row_conditions(parsed: DataFrame) -> dict[str, Column]:
    """Conditions of V4-V8 on a frame from :func:`parse_worktimes`."""
    return {
        "V4": F.col("id") < 0,
        "V5": F.coalesce(F.col("employee_id") < 0, F.lit(False)),
        "V6": F.col("start").isNull(),
        "V7": F.col("stop").isNull(),
        "V8": starts_after(F.col("start"), F.col("stop")),
    }


def _with_employee_check(parsed: DataFrame, accepted_employees: DataFrame, staged: DataFrame) -> DataFrame:
    """Left-join the accepted employee ids, adding ``_emp`` and ``_known``.

    ``_emp`` is the shift's employee id with null read as 0, which is how the validator
    compares it. The lookup side is unique per id, so the join never repeats a shift. A
    lookup of checked small size is broadcast; a larger one is joined with hot ids (a
    shared clock-in account) salted across partitions, their counts taken from the staged
    employee id column alone.
    """
    emp = F.coalesce(F.col("employee_id"), F.lit(0).cast("long"))
    ids = accepted_employees.select(F.col("employee_id").alias("_emp"), F.lit(True).alias("_known"))
    joined = lookup_left_join(
        parsed.withColumn("_emp", emp), ids, "_emp", staged.select(emp.alias("_emp")), row_id="id"
    )
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def annotate_worktimes(staged: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Staged shifts with parsed instants, ``violations`` (V4-V9, in rule order) and
    ``accepted`` (no rule broken)."""
    checked = _with_employee_check(parse_worktimes(staged), accepted_employees, staged)
    conds = worktime_row_conditions(checked)
    row_rules = [(r, conds[r.code]) for r in WORKTIME_RULES[:5]]
    row_ok = ~(conds["V4"] | conds["V5"] | conds["V6"] | conds["V7"] | conds["V8"])
    v9 = row_ok & ~F.col("_known")
    return checked.withColumn("violations", _violation_array(row_rules + [(RULES["V9"], v9)])).withColumn(
        "accepted", row_ok & F.col("_known")
    )


def sound_worktimes(staged: DataFrame) -> DataFrame:
    """Parsed staged shifts that break none of V4-V8; their employee is not looked up."""
    parsed = parse_worktimes(staged)
    conds = worktime_row_conditions(parsed)
    return parsed.where(~(conds["V4"] | conds["V5"] | conds["V6"] | conds["V7"] | conds["V8"]))


def accepted_worktimes(
    staged: DataFrame, accepted_employees: DataFrame, parse: Callable[[str, str], Column] = parse_instant
) -> DataFrame:
    """Parsed staged shifts that break no rule (boolean checks only, no messages built)."""
    checked = _with_employee_check(parse_worktimes(staged, parse), accepted_employees, staged)
    conds = worktime_row_conditions(checked)
    ok = ~(conds["V4"] | conds["V5"] | conds["V6"] | conds["V7"] | conds["V8"]) & F.col("_known")
    return checked.where(ok)


def typed_worktimes(annotated: DataFrame, *also: str) -> DataFrame:
    """Project parsed shifts to the clean shift table's typed columns, and the columns ``also``.

    A null employee id is published as 0, the employee that the rules took it for.
    """
    return annotated.select(
        "id",
        F.coalesce("employee_id", F.lit(0).cast("long")).alias("employee_id"),
        F.col("start.ts").cast("date").alias("start_date"),
        time_of_day(F.col("start.ts")).alias("start_time"),
        F.col("stop.ts").cast("date").alias("stop_date"),
        time_of_day(F.col("stop.ts")).alias("stop_time"),
        F.col("start.ts").alias("start_ts"),
        F.col("stop.ts").alias("stop_ts"),
        *also,
    )


def repaired_worktimes(misread: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Of staged shifts with an invalid start or stop, those that break no rule in another layout, typed."""
    return typed_worktimes(accepted_worktimes(misread, accepted_employees, parse_misformatted_instant))


def validate_worktimes(staged: DataFrame, accepted_employees: DataFrame) -> DataFrame:
    """Accepted shifts (no rule broken), typed as published to the clean shift table."""
    return typed_worktimes(accepted_worktimes(staged, accepted_employees))


def worktime_rule_violations(
    staged: DataFrame, code: str, accepted_employees: DataFrame | None = None
) -> DataFrame:
    """Rows of the staged shifts that break one rule, with that rule's message.

    V9 needs the accepted employees; V4-V8 read the shift row alone.
    """
    rule = RULES[code]
    if code == "V9":
        annotated = annotate_worktimes(staged, accepted_employees)
        hit = F.exists("violations", lambda v: v["rule"] == "V9")
        return annotated.where(hit).select("id", "employee_id", rule.message().alias("message"))
    # V4 and V5 read the ids only; parsing (which no later step could prune) is skipped.
    base = staged if code in ("V4", "V5") else parse_worktimes(staged)
    base = base.withColumn("_emp", F.coalesce(F.col("employee_id"), F.lit(0).cast("long")))
    cond = {
        "V4": F.col("id") < 0,
        "V5": F.coalesce(F.col("employee_id") < 0, F.lit(False)),
    }.get(code)
    if cond is None:
        cond = worktime_row_conditions(base)[code]
    return base.where(cond).select("id", "employee_id", rule.message().alias("message"))


# ---------------------------------------------------------------- violation log


def violation_rows(annotated_employees: DataFrame, annotated_worktimes: DataFrame) -> DataFrame:
    """One row per (entity, record, rule) violation, unnumbered."""
    emp = annotated_employees.select(
        F.lit("employee").alias("entity"),
        F.lit(0).alias("_ent"),
        F.col("employee_id").alias("record_id"),
        F.explode("violations").alias("v"),
    )
    wt = annotated_worktimes.select(
        F.lit("worktime").alias("entity"),
        F.lit(1).alias("_ent"),
        F.col("id").alias("record_id"),
        F.explode("violations").alias("v"),
    )
    return emp.unionByName(wt).select(
        "entity", "_ent", "record_id", F.col("v.rule").alias("rule"), F.col("v.message").alias("message")
    )


def validation_errors(annotated_employees: DataFrame, annotated_worktimes: DataFrame) -> DataFrame:
    """The numbered violation log: employees first, each record's rules consecutive."""
    # Numbering reads its input twice; the few violations are kept, so that no shift is judged again.
    checkpoint_dir(annotated_worktimes.sparkSession)
    rows = violation_rows(annotated_employees, annotated_worktimes).checkpoint()
    numbered = number_rows(rows, ["_ent", "record_id", "rule"])
    return numbered.select("id", "entity", "record_id", "rule", "message")
