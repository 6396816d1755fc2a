"""Joins to dimension tables.

An explicit broadcast is only used for a side whose row count has been
checked against a bound at run time; anything larger is joined normally and
left to adaptive execution, which converts a join to a broadcast only after
measuring the materialised side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast explicitly. A few hundred
# thousand narrow rows stay well under the executor-memory budget of a
# broadcast hash relation.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counting ``limit(max_rows + 1)`` bounds the work of the check itself: a
    huge table stops being scanned as soon as the bound is passed.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
