"""Period spines and period-over-period change.

A trend that only groups existing sales has no row for an empty month, and a
``lag`` over such rows compares non-adjacent periods. Aggregates are therefore
joined onto a spine of every period in the reporting window. The spine is
generated from the window bounds, so its size is fixed by the parameters
(24 months, 105 weeks), not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.functions.expressions import change


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def period_spine(spark: SparkSession, first, last, grain: str = "month", name: str = "mes") -> DataFrame:
    """One row per period start from ``first`` to ``last`` inclusive.

    ``grain`` is ``month``, ``week`` (periods start on ``first``, which must be
    a Monday for ISO weeks), ``day`` or ``year``.
    """
    step = {"month": "INTERVAL 1 MONTH", "week": "INTERVAL 7 DAYS", "day": "INTERVAL 1 DAY", "year": "INTERVAL 1 YEAR"}[grain]
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(_date(first)), F.lit(_date(last)), F.expr(step))).alias(name)
    )


def month_spine(spark: SparkSession, first, last, name: str = "mes") -> DataFrame:
    return period_spine(spark, first, last, "month", name)


def fill_on_spine(
    spine: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    zeros: dict[str, Column],
) -> DataFrame:
    """Left-join ``values`` onto ``spine`` and replace missing measures by zeros."""
    joined = spine.join(values, on=list(on), how="left")
    for name, zero in zeros.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), zero))
    return joined


def fill_periods(values: DataFrame, by: Sequence[str], period: str, periods: Column, zeros: dict[str, Column]) -> DataFrame:
    """One row per group of ``by`` and date in the array ``periods``, with zeros where ``values`` has none.

    ``values`` holds one row per group and period, and is read only once: each
    group becomes one row with its periods in a map, which is then spread over
    all of them.
    """
    known = F.map_from_entries(F.collect_list(F.struct(period, F.struct(*zeros))))
    spread = values.groupBy(*by).agg(known.alias("_known")).select(*by, "_known", F.explode(periods).alias(period))
    found = F.col("_known")[F.col(period)]
    return spread.select(*by, period, *[F.coalesce(found[name], zero).alias(name) for name, zero in zeros.items()])


def with_previous(
    df: DataFrame,
    order: str,
    value: str,
    previous: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: ``value`` of the preceding row by ``order`` within ``partition``.

    Run on spine-complete, already aggregated rows, so the preceding row is
    always the preceding period.
    """
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn(previous, F.lag(value).over(w))


def with_growth(
    df: DataFrame,
    order: str,
    value: str,
    previous: str,
    growth: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add the previous period's value and the relative change against it."""
    return with_previous(df, order, value, previous, partition).withColumn(
        growth, change(F.col(value), F.col(previous))
    )
