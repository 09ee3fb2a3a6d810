"""Keeping costly per-row expressions from being evaluated twice.

Catalyst pushes a filter below the projection that defines the filtered
column, substituting the column's expression into the filter.  For cheap
columns that is a win; for a column derived from regular expressions or a
JSON parse it means the work runs once in the filter and again in the
projection.  Columns produced by a generator (``inline``) cannot be
substituted that way, so a later filter stays above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``computed`` ones, the latter emitted by
    a generator so that filters on them do not re-evaluate their expressions."""
    fields = [expr.alias(name) for name, expr in computed.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
