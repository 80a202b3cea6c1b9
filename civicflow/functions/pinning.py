"""Compute expensive columns once per row.

Catalyst pushes filters below projections by substituting column
definitions, so a filter on a column derived from parsed JSON would parse the
message again for every reference. Producing the columns through a
one-element ``inline`` (a generator) makes them ordinary input columns of
everything above: later filters and projections read them instead of
recomputing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
