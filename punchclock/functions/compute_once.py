"""Compute expensive per-row columns once, even when later filters reference them.

Catalyst pushes a filter below the projection that defines the columns it reads, by
substituting the column's expression into the predicate. For heavy text parsing that
means the parse is evaluated once per reference inside the filter (where common
subexpressions are not shared) and once more in the projection. Passing the computed
columns through a one-element ``inline`` generator keeps the parse in the projection,
which shares common subexpressions, and stops predicates at the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    projected = df.select("*", packed.alias("_computed"))
    return projected.select(*df.columns, F.inline(F.array("_computed")))
