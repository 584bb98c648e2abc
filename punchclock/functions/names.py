"""Employee name expressions: the letters-and-whitespace rule and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace accepted in names: tab, line feed, vertical tab, form feed, carriage return,
# next line (U+0085) and every separator of Unicode category Z.
WHITESPACE_CLASS = r"\t-\r\x{85}\p{Z}"
# A name breaks the rule when it holds one character that is neither a letter nor whitespace.
DISALLOWED_CHAR = r"[^\p{L}" + WHITESPACE_CLASS + "]"


def has_disallowed_char(name: Column) -> Column:
    """True when the name holds a character outside letters and whitespace; null-safe."""
    return F.coalesce(name.rlike(DISALLOWED_CHAR), F.lit(False))


def is_empty_name(name: Column) -> Column:
    """True for a name with no characters; a null name counts as empty."""
    return F.coalesce(F.length(name) == 0, F.lit(True))


def normalize_name(name: Column) -> Column:
    """Lower case, runs of whitespace collapsed to one space, ends trimmed."""
    collapsed = F.regexp_replace(F.lower(name), "[" + WHITESPACE_CLASS + "]+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
