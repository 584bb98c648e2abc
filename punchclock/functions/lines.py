"""Expressions over raw delivered lines: cleaning, splitting and 32-bit id parsing.

Delivered files use ``;`` with no quote character; the last column runs to the end of
the line, so any further ``;`` belongs to it. Lines may carry a byte-order mark and a
trailing carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FIELD_CHARS = 255
INT32_TEXT = r"^-?[0-9]+\z"


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def split_fields(line: Column, n_fields: int) -> Column:
    """Split at the first ``n_fields - 1`` separators; the last field keeps the rest."""
    return F.split(line, ";", n_fields)


def id_is_well_formed(text: Column) -> Column:
    """An id field is empty, or an optional '-' and ASCII digits within the int32 range."""
    return (text == "") | (text.rlike(INT32_TEXT) & text.try_cast("int").isNotNull())


def parse_id(text: Column) -> Column:
    """Id text to BIGINT: empty text means 0; malformed text gives null."""
    return F.when(text == "", F.lit(0).cast("long")).otherwise(
        F.when(text.rlike(INT32_TEXT), text.try_cast("int").cast("long"))
    )
