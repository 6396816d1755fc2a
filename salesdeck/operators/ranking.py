"""Top-k reports.

Both helpers run on already aggregated data (one row per product, customer
or period), never on raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], position: str = "posicion") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``position`` column.

    ``orderBy().limit(n)`` plans as a per-partition top-k followed by a merge
    of at most ``n`` rows per partition, so nothing larger than ``n`` rows per
    task moves. ``order`` must be total for the result to be deterministic.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    n: int,
    group: Sequence[str],
    order: Sequence[Column],
    position: str = "posicion",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    Spark plans the ``row_number() <= n`` filter as a group limit that runs
    before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= n)


def dense_gap_rank(order: Sequence[Column]) -> Column:
    """Rank where equal values share a rank and the next rank skips (SQL ``RANK``).

    Only for small results such as one row per channel: an unpartitioned
    window moves all rows to one task.
    """
    return F.rank().over(Window.orderBy(*order)).cast("int")
