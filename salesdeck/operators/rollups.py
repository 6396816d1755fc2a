"""Drill-down subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drilldown(df: DataFrame, levels: Sequence[str], measures: Sequence[Column], level: str = "nivel") -> DataFrame:
    """Detail rows plus a subtotal per prefix of ``levels`` and a grand total.

    ``level`` counts how many trailing levels were rolled up (0 for detail
    rows, ``len(levels)`` for the grand total), which tells a subtotal apart
    from a detail row whose key is NULL. Every measure is computed afresh at
    each level, so distinct counts are exact subtotals, not sums of children.
    """
    rolled = sum((F.grouping(c) for c in levels), F.lit(0))
    return df.rollup(*levels).agg(*measures, rolled.cast("int").alias(level))
