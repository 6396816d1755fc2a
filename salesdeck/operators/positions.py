"""Numbering rows of a large table in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> tuple[DataFrame, DataFrame]:
    """Add ``name``, the position of each row in ``order`` from 1 without gaps; rows come in that order.

    A window over the whole table would sort it in one task. Here the rows are shuffled once, into ranges of
    ``order``, and sorted there. Each range is then numbered where it is, starting after the rows of those before it.
    The sorted ranges are held on the executors' disks; they are returned too, for the caller to ``unpersist``.
    """
    place = F.monotonically_increasing_id()  # the range in the upper bits, the place within it in the lower 33
    held = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).persist(StorageLevel.DISK_ONLY)
    rows = held.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so small whatever the size of the table.
    starts = rows.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return rows.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + within).drop("_range", "_start", "_place"), held
