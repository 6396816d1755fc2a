"""Stored sketches of the customers who bought in each month, for quick estimates over any period.

A sketch has a bounded size however many customers it stands for, and sketches of different sales merge into
that of all of them. So a refresh reads only the sales that were added, whatever month they belong to, and the
customers of a quarter or a year are estimated from its months without reading a sale.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import in_years, month_start
from salesdeck.plans import facts
from salesdeck.plans.sales import ACTIVE_YEARS
from salesdeck.sources.snapshots import Published, publish, read_published
from salesdeck.sources.tables import Sources

#: Binary logarithm of a sketch's registers; the relative standard error of estimates is about 1.04 / sqrt(2**14), 0.8 %.
PRECISION = 14


def buyer_sketches(src: Sources, years: Iterable[int] = ACTIVE_YEARS, sales: DataFrame | None = None) -> DataFrame:
    """``mes`` and the sketch ``compradores`` of its buying customers, test accounts left out.

    ``sales`` are the rows of ``ventas`` to take, all by default. They are neither grouped by customer nor
    shuffled: each task sketches what it reads, and only sketches are exchanged.
    """
    rows = (src.ventas if sales is None else sales).where(in_years("fecha_venta", years) & F.col("idcliente_full").isNotNull())
    bought = facts.outside_channels(rows, src, [facts.TEST_CHANNEL])
    return bought.groupBy(month_start("fecha_venta").alias("mes")).agg(F.hll_sketch_agg("idcliente_full", PRECISION).alias("compradores"))


def add_to_buyer_sketches(src: Sources, target: str, added: DataFrame, years: Iterable[int] = ACTIVE_YEARS) -> Published:
    """Merge sales added since the last refresh into the sketches published at ``target``; the first time, sketch all sales.

    Adding a sale again changes nothing, so a refresh that failed can be repeated. A sketch cannot forget: after sales
    were deleted or moved to another customer, publish ``buyer_sketches`` anew.
    """
    stored = read_published(src.spark, target)
    if stored is None:
        return publish(buyer_sketches(src, years), target)
    both = stored.unionByName(buyer_sketches(src, years, added))
    return publish(both.groupBy("mes").agg(F.hll_union_agg("compradores").alias("compradores")), target)


def estimated_buyers(sketches: DataFrame, period: Column | None = None) -> DataFrame:
    """Estimated distinct customers (``compradores_aprox``) per month, or per ``period``, an expression of ``mes`` with a name."""
    merged = sketches.groupBy(F.col("mes") if period is None else period).agg(F.hll_union_agg("compradores").alias("_all"))
    return merged.withColumn("compradores_aprox", F.hll_sketch_estimate("_all").cast("double")).drop("_all")
