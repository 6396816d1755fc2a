"""Fact tables with their sales channel, the common input of every KPI.

The channel of a sale is the channel of the customer-dimension row of its
(customer, branch); a sale with no such row is ``sin_asignar``. Test accounts
(``pruebas``) are left out by default.

Joining facts to customers is where skew bites: a few distributors and three
online accounts hold a large share of all sales. So sales are first combined
per (customer, branch, period) on the map side (``customer_totals``), and
lines are only kept or dropped by the short list of customers of a channel
(``lines``), which is broadcast once its size is checked. The channel table is one narrow row per (customer, branch); adaptive execution
broadcasts it when its measured size allows and otherwise splits skewed
partitions of the sort-merge join. ``sales`` keeps one row per sale, for the
few measures that cannot be combined early (quantiles).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import after_date, in_years
from salesdeck.operators.lookups import bounded_broadcast
from salesdeck.plans.customers import customer_channels
from salesdeck.plans.dimensions import products
from salesdeck.plans.sales import ACTIVE_YEARS, LINES_AFTER, sale_lines
from salesdeck.sources.tables import Sources

UNASSIGNED = "sin_asignar"
TEST_CHANNEL = "pruebas"
ONLINE_CHANNEL = "ecommerce"


def with_channel(
    df: DataFrame, src: Sources, customer: str, branch: str, channel: str = "canal"
) -> DataFrame:
    """Add the sales channel of each row's (customer, branch)."""
    channels = customer_channels(src).select(
        F.col("idcliente").alias("_ch_cliente"),
        F.col("idsucursal").alias("_ch_sucursal"),
        F.col("filtro_tipo_distribuidor").alias("_ch_canal"),
    )
    joined = df.join(
        channels,
        (F.col(customer) == F.col("_ch_cliente")) & (F.col(branch) == F.col("_ch_sucursal")),
        "left",
    )
    return joined.withColumn(channel, F.coalesce(F.col("_ch_canal"), F.lit(UNASSIGNED))).drop(
        "_ch_cliente", "_ch_sucursal", "_ch_canal"
    )


def _exclude(df: DataFrame, exclude: Iterable[str], channel: str = "canal") -> DataFrame:
    exclude = tuple(exclude)
    return df.where(~F.col(channel).isin(*exclude)) if exclude else df


def sales(src: Sources, years: Iterable[int] | None = ACTIVE_YEARS, exclude: Iterable[str] = (TEST_CHANNEL,)) -> DataFrame:
    """Sales rows (``ventas`` columns) dated in ``years`` with their ``canal``.

    ``years=None`` keeps every sale, any date.
    """
    rows = src.ventas if years is None else src.ventas.where(in_years("fecha_venta", years))
    return _exclude(with_channel(rows, src, "idcliente_full", "idsucursal"), exclude)


def customer_totals(
    src: Sources,
    years: Iterable[int] | None = ACTIVE_YEARS,
    by: Sequence[Column] = (),
    extra: Sequence[Column] = (),
    exclude: Iterable[str] = (TEST_CHANNEL,),
    where: Column | None = None,
) -> DataFrame:
    """Sales pre-aggregated per (customer, branch, *by), with the channel attached.

    ``ventas`` is the sum of totals and ``pedidos`` the number of sales of the
    group; ``extra`` adds further aggregates. Because the channel depends only
    on (customer, branch), sales are combined map-side before any shuffle and
    only the aggregated rows meet the channel table: a customer holding a
    third of all sales contributes one row per group, not a third of the data.
    KPIs re-aggregate these rows by their own keys.
    """
    rows = src.ventas if years is None else src.ventas.where(in_years("fecha_venta", years))
    if where is not None:
        rows = rows.where(where)
    partial = rows.groupBy("idcliente_full", "idsucursal", *by).agg(
        F.sum("total").alias("ventas"), F.count(F.lit(1)).alias("pedidos"), *extra
    )
    return _exclude(with_channel(partial, src, "idcliente_full", "idsucursal"), exclude)


def money_sum(c: str | Column = "ventas") -> Column:
    """Sum of pre-aggregated money, kept at the precision of a direct sum of totals."""
    return F.sum(c).cast("decimal(28,2)")


def _customers_of(src: Sources, channels: Iterable[str]) -> DataFrame:
    """(customer, branch) pairs of the given channels; test and online accounts are only a few."""
    pairs = customer_channels(src).where(F.col("filtro_tipo_distribuidor").isin(*channels))
    return bounded_broadcast(pairs.select(F.col("idcliente").alias("idcliente_full"), "idsucursal"))


def outside_channels(rows: DataFrame, src: Sources, channels: Iterable[str]) -> DataFrame:
    """Rows of ``ventas`` but those of the given channels, which have only a few customers; nothing is shuffled."""
    return rows.join(_customers_of(src, channels), ["idcliente_full", "idsucursal"], "left_anti")


def lines(
    src: Sources,
    after=LINES_AFTER,
    exclude: Iterable[str] = (TEST_CHANNEL,),
    only: Iterable[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Retail lines of sales dated after ``after``, of all channels but ``exclude`` or of those in ``only``.

    Rows and columns are those of the retail lines dataset except the
    product and distributor names; ``division`` is the product's division name.
    Sales are kept or dropped by the short list of the named channels' customers,
    so neither sales nor lines are shuffled by the skewed customer key. A sale
    without customer or branch belongs to no named channel. Both parameters take
    channels of the customer dimension, not ``sin_asignar``. ``where`` filters
    the lines by any of their columns.
    """
    sales_rows, keys = src.ventas.where(after_date("fecha_venta", after)), ["idcliente_full", "idsucursal"]
    if only := tuple(only):
        sales_rows = sales_rows.join(_customers_of(src, only), keys, "left_semi")
    elif exclude := tuple(exclude):
        sales_rows = sales_rows.join(_customers_of(src, exclude), keys, "left_anti")
    base = sale_lines(src, after, sales_rows)
    found = base.join(products(src).select("idcatalogo", "division"), "idcatalogo", "left")
    return found if where is None else found.where(where)
