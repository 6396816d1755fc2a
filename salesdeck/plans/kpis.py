"""Dashboard KPIs of the online-sales dashboard.

Order measures (sales, orders, average ticket, growth) use sale headers at
distributor price; product and category measures use retail lines at public
price. Each sale is one order. Every KPI aggregates first and only then
joins to a period spine or ranks, so windows and spines run on a handful of
rows whatever the data volume.

Every KPI takes an optional filter ``where``, as a dashboard sets it: order
measures filter by columns of sales (``ventas``), product and category measures
by columns of retail lines, ``division`` included. It applies before anything
is summed, so totals, shares and ranks are those of the rows that it keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions.expressions import (
    change,
    in_range,
    month_start,
    ratio,
    week_start,
)
from salesdeck.operators.periods import fill_on_spine, fill_periods, month_spine, period_spine, with_growth
from salesdeck.operators.ranking import dense_gap_rank, top_n, top_n_per_group
from salesdeck.operators.rollups import drilldown
from salesdeck.plans import facts
from salesdeck.plans.dimensions import products
from salesdeck.plans.sales import ACTIVE_YEARS, LINES_AFTER
from salesdeck.sources.tables import Sources

MONEY = "decimal(28,2)"


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def zero_count() -> Column:
    return F.lit(0).cast("long")


def _window_bounds(years) -> tuple[dt.date, dt.date]:
    years = sorted(set(years))
    return dt.date(years[0], 1, 1), dt.date(years[-1], 12, 1)


def _both(condition: Column, where: Column | None) -> Column:
    return condition if where is None else condition & where


def _sales_measures() -> list[Column]:
    """Re-aggregation of pre-aggregated customer totals into sales and orders."""
    return [facts.money_sum("ventas").alias("ventas"), F.sum("pedidos").alias("pedidos")]


def online_sales(src: Sources, years=ACTIVE_YEARS, channel: str = facts.ONLINE_CHANNEL, where: Column | None = None) -> DataFrame:
    """Total sales and orders of one channel (online by default) over ``years``."""
    t = facts.customer_totals(src, years, exclude=(), where=where).where(F.col("canal") == channel)
    return t.agg(
        F.coalesce(facts.money_sum("ventas"), zero_money()).alias("ventas_online"),
        F.coalesce(F.sum("pedidos"), zero_count()).alias("pedidos_online"),
    )


def orders_by_channel(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Orders and distinct buying customers per channel."""
    return facts.customer_totals(src, years, where=where).groupBy("canal").agg(
        F.sum("pedidos").alias("pedidos"), F.count_distinct("idcliente_full").alias("clientes")
    )


def average_ticket(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Sales divided by orders per channel."""
    return (
        facts.customer_totals(src, years, where=where)
        .groupBy("canal")
        .agg(*_sales_measures())
        .select("canal", "ventas", "pedidos", ratio("ventas", "pedidos").alias("ticket_promedio"))
    )


def monthly_sales(src: Sources, years=ACTIVE_YEARS, by: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Sales and orders per month (and ``by`` columns, such as ``canal``), only months with sales."""
    t = facts.customer_totals(src, years, where=where, by=[month_start("fecha_venta").alias("mes")])
    return t.groupBy(*by, "mes").agg(*_sales_measures())


def trend_monthly(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Monthly sales, orders and average ticket; empty months as zero."""
    first, last = _window_bounds(years)
    filled = fill_on_spine(
        month_spine(src.spark, first, last),
        monthly_sales(src, years, where=where),
        ["mes"],
        {"ventas": zero_money(), "pedidos": zero_count()},
    )
    return filled.select("mes", "ventas", "pedidos", ratio("ventas", "pedidos").alias("ticket_promedio"))


def sales_growth_monthly(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Month-over-month growth; a month after an empty month has no growth."""
    first, last = _window_bounds(years)
    filled = fill_on_spine(
        month_spine(src.spark, first, last), monthly_sales(src, years, where=where), ["mes"], {"ventas": zero_money()}
    )
    return with_growth(filled, "mes", "ventas", "ventas_anterior", "crecimiento").select(
        "mes", "ventas", "ventas_anterior", "crecimiento"
    )


def sales_growth_by_channel(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Month-over-month growth per channel, every month of the window for every channel with sales.

    Each channel's months are spread over the window with ``explode``, so sales are read once.
    """
    first, last = _window_bounds(years)
    monthly = monthly_sales(src, years, where=where, by=("canal",))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    filled = fill_periods(monthly, ["canal"], "mes", months, {"ventas": zero_money()})
    return with_growth(filled, "mes", "ventas", "ventas_anterior", "crecimiento", partition=["canal"]).select(
        "canal", "mes", "ventas", "ventas_anterior", "crecimiento"
    )


def trend_weekly(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Weekly sales and orders, weeks starting Monday; empty weeks as zero."""
    years = sorted(set(years))
    first = dt.date(years[0], 1, 1)
    last = dt.date(years[-1], 12, 31)
    first_monday = first - dt.timedelta(days=first.weekday())
    last_monday = last - dt.timedelta(days=last.weekday())
    weekly = (
        facts.customer_totals(src, years, where=where, by=[week_start("fecha_venta").alias("semana")])
        .groupBy("semana")
        .agg(*_sales_measures())
    )
    return fill_on_spine(
        period_spine(src.spark, first_monday, last_monday, "week", "semana"),
        weekly,
        ["semana"],
        {"ventas": zero_money(), "pedidos": zero_count()},
    ).select("semana", "ventas", "pedidos")


def trend_yearly(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Yearly sales, orders, average ticket and growth against the previous year."""
    yearly = (
        facts.customer_totals(src, years, where=where, by=[F.year("fecha_venta").alias("anio")]).groupBy("anio").agg(*_sales_measures())
    )
    spine = src.spark.range(1).select(F.explode(F.array(*[F.lit(y) for y in sorted(set(years))])).alias("anio"))
    filled = fill_on_spine(spine, yearly, ["anio"], {"ventas": zero_money(), "pedidos": zero_count()})
    return with_growth(filled, "anio", "ventas", "_prev", "crecimiento").select(
        F.col("anio").cast("int").alias("anio"),
        "ventas",
        "pedidos",
        ratio("ventas", "pedidos").alias("ticket_promedio"),
        "crecimiento",
    )


def sales_growth_weekly_by_channel(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Week-over-week sales growth per channel, every Monday week of the window for every channel with sales."""
    years = sorted(set(years))
    first, last = dt.date(years[0], 1, 1), dt.date(years[-1], 12, 31)
    first_monday = first - dt.timedelta(days=first.weekday())
    last_monday = last - dt.timedelta(days=last.weekday())
    weekly = (
        facts.customer_totals(src, years, where=where, by=[week_start("fecha_venta").alias("semana")])
        .groupBy("canal", "semana")
        .agg(*_sales_measures())
    )
    weeks = F.sequence(F.lit(first_monday), F.lit(last_monday), F.expr("INTERVAL 7 DAYS"))
    filled = fill_periods(weekly, ["canal"], "semana", weeks, {"ventas": zero_money(), "pedidos": zero_count()})
    return with_growth(filled, "semana", "ventas", "ventas_anterior", "crecimiento", partition=["canal"]).select(
        "canal", "semana", "ventas", "pedidos", "ventas_anterior", "crecimiento"
    )


def _product_totals(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("idcatalogo").isNotNull())
        .groupBy("idcatalogo")
        .agg(F.sum("importe_precio_publico").alias("importe"), F.sum("cantidad").alias("unidades"))
    )


def top_products(src: Sources, n: int = 10, measure: str = "unidades", after=LINES_AFTER, where: Column | None = None) -> DataFrame:
    """The ``n`` best-selling products by ``unidades`` or ``importe``; ties to the lower id."""
    totals = _product_totals(facts.lines(src, after, where=where))
    ranked = top_n(totals, n, [F.desc_nulls_last(measure), F.asc("idcatalogo")])
    named = ranked.join(products(src).select("idcatalogo", "nombre_producto"), "idcatalogo", "left")
    other = "importe" if measure == "unidades" else "unidades"
    return named.select("posicion", "idcatalogo", "nombre_producto", measure, other)


def top_products_per_division(src: Sources, n: int = 5, after=LINES_AFTER, where: Column | None = None) -> DataFrame:
    """The ``n`` best-selling products by amount within each division (NULL division included)."""
    totals = (
        facts.lines(src, after, where=where)
        .where(F.col("idcatalogo").isNotNull())
        .groupBy("division", "idcatalogo")
        .agg(F.sum("importe_precio_publico").alias("importe"), F.sum("cantidad").alias("unidades"))
    )
    ranked = top_n_per_group(totals, n, ["division"], [F.desc_nulls_last("importe"), F.asc("idcatalogo")])
    return ranked.select("division", "posicion", "idcatalogo", "importe", "unidades")


def sales_by_channel(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Sales, orders, share of total and rank per channel."""
    per_channel = facts.customer_totals(src, years, where=where).groupBy("canal").agg(*_sales_measures())
    everything = Window.partitionBy()
    return per_channel.select(
        "canal",
        "ventas",
        "pedidos",
        ratio(F.col("ventas"), F.sum("ventas").over(everything)).alias("participacion"),
        dense_gap_rank([F.desc_nulls_last("ventas")]).alias("rango"),
    )


def category_performance(src: Sources, after=LINES_AFTER, where: Column | None = None) -> DataFrame:
    """Amount, units, lines and orders per product division."""
    return facts.lines(src, after, where=where).groupBy("division").agg(
        F.sum("importe_precio_publico").alias("importe"),
        F.sum("cantidad").alias("unidades"),
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct("idventa").alias("pedidos"),
    )


def purchase_behaviour(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Per customer: orders, spend, first and last date, mean days between orders, repeat flag.

    Totals are combined per (customer, branch) first, where the channel is
    known, and then across the customer's branches.
    """
    per_customer = (
        facts.customer_totals(
            src,
            years,
            extra=[F.min(F.to_date("fecha_venta")).alias("_first"), F.max(F.to_date("fecha_venta")).alias("_last")],
            where=_both(F.col("idcliente_full").isNotNull(), where),
        )
        .groupBy(F.col("idcliente_full").alias("idcliente"))
        .agg(
            F.sum("pedidos").alias("pedidos"),
            facts.money_sum("ventas").alias("gasto"),
            F.min("_first").alias("primera_compra"),
            F.max("_last").alias("ultima_compra"),
        )
    )
    return per_customer.select(
        "idcliente",
        "pedidos",
        "gasto",
        "primera_compra",
        "ultima_compra",
        F.when(
            F.col("pedidos") > 1,
            F.datediff("ultima_compra", "primera_compra").cast("double") / (F.col("pedidos") - 1).cast("double"),
        ).alias("dias_entre_compras"),
        (F.col("pedidos") >= 2).alias("recurrente"),
    )


def compare_periods(
    src: Sources,
    current=("2026-01-01", "2026-07-01"),
    baseline=("2025-01-01", "2025-07-01"),
    where: Column | None = None,
) -> DataFrame:
    """Two half-open date ranges side by side per channel, in one pass over the sales."""
    in_cur = in_range("fecha_venta", *current)
    in_base = in_range("fecha_venta", *baseline)
    t = facts.customer_totals(
        src, years=None, by=[in_cur.alias("_cur"), in_base.alias("_base")], where=_both(in_cur | in_base, where)
    )
    per_channel = t.groupBy("canal").agg(
        F.coalesce(facts.money_sum(F.when(F.col("_cur"), F.col("ventas"))), zero_money()).alias("ventas_actual"),
        F.coalesce(facts.money_sum(F.when(F.col("_base"), F.col("ventas"))), zero_money()).alias("ventas_base"),
        F.coalesce(F.sum(F.when(F.col("_cur"), F.col("pedidos"))), zero_count()).alias("pedidos_actual"),
        F.coalesce(F.sum(F.when(F.col("_base"), F.col("pedidos"))), zero_count()).alias("pedidos_base"),
    )
    return per_channel.select(
        "canal",
        "ventas_actual",
        "ventas_base",
        "pedidos_actual",
        "pedidos_base",
        (F.col("ventas_actual") - F.col("ventas_base")).alias("diferencia"),
        change("ventas_actual", "ventas_base").alias("variacion"),
    )


def drilldown_year_month(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Sales, orders and average ticket by year and month, with year subtotals and a grand total."""
    t = facts.customer_totals(
        src, years, where=where, by=[F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes")]
    )
    rolled = drilldown(t, ["anio", "mes"], _sales_measures())
    return rolled.select(
        "anio", "mes", "nivel", "ventas", "pedidos", ratio("ventas", "pedidos").alias("ticket_promedio")
    )


def drilldown_division_product(src: Sources, after=LINES_AFTER, where: Column | None = None) -> DataFrame:
    """Retail amount, units and orders by division and product, with subtotals and a grand total."""
    rolled = drilldown(
        facts.lines(src, after, where=where),
        ["division", "idcatalogo"],
        [
            F.sum("importe_precio_publico").alias("importe"),
            F.sum("cantidad").alias("unidades"),
            F.count_distinct("idventa").alias("pedidos"),
        ],
    )
    return rolled.select("division", "idcatalogo", "nivel", "importe", "unidades", "pedidos")


def online_monthly(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Per month of the window: online sales and orders plus all channels' sales, zeros filled."""
    first, last = _window_bounds(years)
    online = F.col("canal") == facts.ONLINE_CHANNEL
    monthly = (
        facts.customer_totals(src, years, where=where, by=[month_start("fecha_venta").alias("mes")])
        .groupBy("mes")
        .agg(
            facts.money_sum(F.when(online, F.col("ventas"))).alias("ventas_online"),
            F.sum(F.when(online, F.col("pedidos"))).alias("pedidos_online"),
            facts.money_sum("ventas").alias("ventas_total"),
        )
    )
    return fill_on_spine(
        month_spine(src.spark, first, last),
        monthly,
        ["mes"],
        {"ventas_online": zero_money(), "pedidos_online": zero_count(), "ventas_total": zero_money()},
    )


def peak_periods(src: Sources, n: int = 5, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """The ``n`` months with the highest online sales; ties to the earlier month."""
    monthly = online_monthly(src, years, where=where)
    return top_n(monthly, n, [F.desc("ventas_online"), F.asc("mes")]).select(
        "posicion", "mes", "ventas_online", "pedidos_online"
    )


def ticket_variation(src: Sources, after=LINES_AFTER, first_month: str = "2025-01-01", where: Column | None = None) -> DataFrame:
    """Average retail ticket per division and month, and its change from the previous month.

    Every division present gets every month from ``first_month`` to the last
    month holding any line. The last month is taken from the aggregated
    division-month rows, which are few.
    """
    monthly = (
        facts.lines(src, after, where=where)
        .groupBy("division", month_start("fecha_venta").alias("mes"))
        .agg(F.sum("importe_precio_publico").alias("importe"), F.count_distinct("idventa").alias("pedidos"))
    )
    dated = monthly.withColumn("_last", F.max("mes").over(Window.partitionBy()))
    months = F.sequence(F.lit(dt.date.fromisoformat(first_month)), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    filled = fill_periods(dated, ["division", "_last"], "mes", months, {"importe": zero_money(), "pedidos": zero_count()})
    with_ticket = filled.withColumn("ticket_promedio", ratio("importe", "pedidos"))
    prev = F.lag("ticket_promedio").over(Window.partitionBy("division").orderBy("mes"))
    return with_ticket.select(
        "division", "mes", "importe", "pedidos", "ticket_promedio", change(F.col("ticket_promedio"), prev).alias("variacion")
    )


def product_share(src: Sources, after=LINES_AFTER, where: Column | None = None) -> DataFrame:
    """Each product's share of retail line amount.

    The total is a window sum over the per-product rows, whose number is
    bounded by the product catalogue.
    """
    per_product = (
        facts.lines(src, after, where=where)
        .where(F.col("idcatalogo").isNotNull())
        .groupBy("idcatalogo")
        .agg(F.sum("importe_precio_publico").alias("importe"))
    )
    return per_product.select(
        "idcatalogo", "importe", ratio(F.col("importe"), F.sum("importe").over(Window.partitionBy())).alias("participacion")
    )


def summary(src: Sources, year: int = 2026, where: Column | None = None) -> DataFrame:
    """Headline figures of ``year`` against the year before, in one conditional aggregation."""
    t = facts.customer_totals(src, (year - 1, year), where=where, by=[F.year("fecha_venta").alias("anio")])
    cur = F.col("anio") == year
    online = F.col("canal") == facts.ONLINE_CHANNEL
    agg = t.agg(
        facts.money_sum(F.when(cur, F.col("ventas"))).alias("ventas"),
        F.sum(F.when(cur, F.col("pedidos"))).alias("pedidos"),
        facts.money_sum(F.when(cur & online, F.col("ventas"))).alias("ventas_online"),
        facts.money_sum(F.when(F.col("anio") == year - 1, F.col("ventas"))).alias("ventas_anterior"),
    )
    filled = agg.select(
        F.coalesce("ventas", zero_money()).alias("ventas"),
        F.coalesce("pedidos", zero_count()).alias("pedidos"),
        F.coalesce("ventas_online", zero_money()).alias("ventas_online"),
        F.coalesce("ventas_anterior", zero_money()).alias("ventas_anterior"),
    )
    return filled.select(
        "ventas",
        "pedidos",
        ratio("ventas", "pedidos").alias("ticket_promedio"),
        "ventas_online",
        ratio("ventas_online", "ventas").alias("participacion_online"),
        "ventas_anterior",
        change("ventas", "ventas_anterior").alias("crecimiento"),
    )


def calendar_days(src: Sources) -> DataFrame:
    """The commercial calendar, broadcast when its size is proven small."""
    return src.dimension("calendar", lambda: src.calendario_comercial, "calendario_comercial")


def by_commercial_period(src: Sources, years=ACTIVE_YEARS, where: Column | None = None) -> DataFrame:
    """Sales and orders per commercial-calendar period over the window; empty periods as zero.

    Periods are those with at least one calendar date inside the window,
    counting only their dates inside it.
    """
    first = dt.date(min(years), 1, 1)
    last = dt.date(max(years), 12, 31)
    cal = calendar_days(src)
    periods = (
        cal.where((F.col("fecha") >= F.lit(first)) & (F.col("fecha") <= F.lit(last)))
        .groupBy("anio_comercial", "periodo")
        .agg(F.min("etiqueta_periodo").alias("etiqueta_periodo"))
    )
    per_period = (
        facts.customer_totals(src, years, where=where, by=[F.to_date("fecha_venta").alias("fecha")])
        .join(cal.select("fecha", "anio_comercial", "periodo"), "fecha", "inner")
        .groupBy("anio_comercial", "periodo")
        .agg(*_sales_measures())
    )
    return fill_on_spine(
        periods, per_period, ["anio_comercial", "periodo"], {"ventas": zero_money(), "pedidos": zero_count()}
    ).select("anio_comercial", "periodo", "etiqueta_periodo", "ventas", "pedidos")
