"""Picking one row per key without windows over raw facts.

A window partitioned by customer sends all of a customer's rows to one task;
when one customer holds a third of the sales that task holds a third of the
data. These helpers use aggregates instead (``min`` of a struct), which Spark
combines partially on the map side before the shuffle, so a hot key costs one
partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import col_of, nulls_last


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str],
    nulls_first: bool = False,
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row lowest by ``order``.

    ``order`` is ascending with NULLs last unless ``nulls_first``. Rows tied
    on ``order`` are resolved by the payload values themselves, so the result
    is deterministic whatever the input partitioning.
    """
    fields: list[Column] = []
    for i, c in enumerate(order):
        if nulls_first:
            fields.append(col_of(c).alias(f"_o{i}"))
        else:
            isnull, value = nulls_last(c)
            fields.extend([isnull.alias(f"_n{i}"), value.alias(f"_o{i}")])
    for i, p in enumerate(payload):
        isnull, value = nulls_last(p)
        fields.extend([isnull.alias(f"_pn{i}"), value.alias(f"_p{i}")])
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(
        *keys, *[F.col(f"_first._p{i}").alias(p) for i, p in enumerate(payload)]
    )
