"""Further sales analyses built on the same facts and dimensions as the KPIs.

Rankings, cohorts, customer activity, payments and balances, product mix.
As with the KPIs, every analysis aggregates facts first (partial aggregation
before each shuffle) and only ranks, windows or fills spines on aggregated
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.functions.expressions import change, company, full_name, in_years, month_start, ratio, sale_type
from salesdeck.operators.periods import fill_on_spine, month_spine, with_growth
from salesdeck.operators.ranking import top_n, top_n_per_group
from salesdeck.plans import facts
from salesdeck.plans.customers import (
    chosen_terms,
    customer_channels,
    customer_dimension,
    first_paid_date_by_branch,
    first_purchase,
    staff_assignment,
)
from salesdeck.plans.dimensions import code_names, products
from salesdeck.plans.kpis import calendar_days, online_monthly, zero_count, zero_money
from salesdeck.plans.sales import ACTIVE_YEARS, LINES_AFTER, experience_sales, sale_lines, sales_headers
from salesdeck.plans.sketches import buyer_sketches, estimated_buyers
from salesdeck.sources.tables import Sources

WINDOW_FIRST = dt.date(2025, 1, 1)
WINDOW_LAST = dt.date(2026, 12, 1)
AS_OF = dt.date(2027, 1, 10)


def _months(src: Sources, first=WINDOW_FIRST, last=WINDOW_LAST) -> DataFrame:
    return month_spine(src.spark, first, last)


def approx_distinct_buyers_monthly(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Estimated distinct buying customers per month, from sketches (see ``sketches``) of about 0.8 % relative error."""
    return fill_on_spine(_months(src), estimated_buyers(buyer_sketches(src, years)), ["mes"], {"compradores_aprox": F.lit(0.0)})


def approx_ticket_quantiles(
    src: Sources, years=ACTIVE_YEARS, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of order totals per channel (rank error at most 1/``accuracy``)."""
    q = (
        facts.sales(src, years)
        .where(F.col("total").isNotNull())
        .groupBy("canal")
        .agg(F.percentile_approx(F.col("total").cast("double"), list(quantiles), accuracy).alias("_q"))
    )
    return q.select("canal", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def basket_size_monthly(src: Sources, after=LINES_AFTER) -> DataFrame:
    """Average retail basket per month: lines, units and amount per ticket."""
    monthly = (
        facts.lines(src, after)
        .groupBy(month_start("fecha_venta").alias("mes"))
        .agg(
            F.count_distinct("idventa_menudeo").alias("tickets"),
            F.count(F.lit(1)).alias("_lineas"),
            F.sum("cantidad").alias("_unidades"),
            F.sum("importe_precio_publico").alias("_importe"),
        )
    )
    return monthly.select(
        "mes",
        "tickets",
        ratio("_lineas", "tickets").alias("lineas_por_ticket"),
        ratio("_unidades", "tickets").alias("unidades_por_ticket"),
        ratio("_importe", "tickets").alias("importe_por_ticket"),
    )


def commercial_period_year_over_year(src: Sources, year: int = 2026) -> DataFrame:
    """Each commercial period of commercial ``year`` against the same period a year earlier.

    Commercial years come from the calendar, so a sale dated in the last days
    of December may belong to the next commercial year.
    """
    cal = calendar_days(src).where(F.col("anio_comercial").isin(year - 1, year))
    per_period = (
        facts.customer_totals(src, years=None, by=[F.to_date("fecha_venta").alias("fecha")])
        .join(cal.select("fecha", "anio_comercial", "periodo"), "fecha", "inner")
        .groupBy("periodo")
        .agg(
            facts.money_sum(F.when(F.col("anio_comercial") == year - 1, F.col("ventas"))).alias("ventas_anterior"),
            facts.money_sum(F.when(F.col("anio_comercial") == year, F.col("ventas"))).alias("ventas_actual"),
        )
    )
    spine = src.spark.range(1, 14).select(F.col("id").cast("int").alias("periodo"))
    filled = fill_on_spine(
        spine, per_period, ["periodo"], {"ventas_anterior": zero_money(), "ventas_actual": zero_money()}
    )
    return filled.select(
        "periodo", "ventas_anterior", "ventas_actual", change("ventas_actual", "ventas_anterior").alias("variacion")
    )


def customer_count_by_channel(src: Sources) -> DataFrame:
    """Customer-dimension rows per branch and channel, and how many have a first paid sale."""
    rows = customer_channels(src).join(first_paid_date_by_branch(src), ["idcliente", "idsucursal"], "left")
    return rows.groupBy("idsucursal", "filtro_tipo_distribuidor").agg(
        F.count(F.lit(1)).alias("clientes"), F.count("primer_compra_pagada").alias("con_primera_compra")
    )


def _customer_names(src: Sources) -> DataFrame:
    """``(idcliente, idsucursal, nombre_cliente, filtro_tipo_distribuidor)`` per customer-dimension row."""
    names = src.clientes_full.select(
        F.col("id").alias("idcliente"), full_name("nombre", "apellidos").alias("nombre_cliente")
    )
    return customer_channels(src).join(names, "idcliente", "inner")


def distributor_ranking(src: Sources, n: int = 10, years=ACTIVE_YEARS) -> DataFrame:
    """The ``n`` customers with the highest sales in each branch; ties to the lower customer id."""
    per_customer = (
        facts.customer_totals(src, years, where=F.col("idcliente_full").isNotNull())
        .groupBy("idsucursal", F.col("idcliente_full").alias("idcliente"))
        .agg(facts.money_sum("ventas").alias("ventas"), F.sum("pedidos").alias("pedidos"))
    )
    ranked = top_n_per_group(per_customer, n, ["idsucursal"], [F.desc_nulls_last("ventas"), F.asc("idcliente")])
    return ranked.join(_customer_names(src), ["idcliente", "idsucursal"], "left").select(
        "idsucursal",
        "posicion",
        "idcliente",
        "nombre_cliente",
        F.coalesce("filtro_tipo_distribuidor", F.lit(facts.UNASSIGNED)).alias("canal"),
        "ventas",
        "pedidos",
    )


def division_mix_by_channel(src: Sources, after=LINES_AFTER) -> DataFrame:
    """How each channel's retail amount splits across divisions."""
    # A sale has one customer and branch, so its orders still add up after the channel is attached.
    per_customer = facts.lines(src, after).groupBy("id_distribuidor", "idsucursal", "division").agg(
        F.sum("importe_precio_publico").alias("importe"), F.count_distinct("idventa").alias("pedidos")
    )
    mix = facts.with_channel(per_customer, src, "id_distribuidor", "idsucursal").groupBy("canal", "division").agg(
        facts.money_sum("importe").alias("importe"), F.sum("pedidos").alias("pedidos")
    )
    channel_total = F.sum("importe").over(Window.partitionBy("canal"))
    return mix.select("canal", "division", "importe", "pedidos", ratio(F.col("importe"), channel_total).alias("participacion"))


def experiences_vs_products_monthly(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Monthly sales and orders split into experience-type and product-type sales."""
    per_customer = (
        sales_headers(src, years)
        .groupBy("idcliente", "idsucursal", month_start("fecha_venta").alias("mes"), "tipo")
        .agg(F.sum("total_precio_distribuidor").alias("ventas"), F.count(F.lit(1)).alias("pedidos"))
    )
    monthly = (
        facts.with_channel(per_customer, src, "idcliente", "idsucursal")
        .where(F.col("canal") != facts.TEST_CHANNEL)
        .groupBy("mes", "tipo")
        .agg(facts.money_sum("ventas").alias("ventas"), F.sum("pedidos").alias("pedidos"))
    )
    spine = _months(src).select("mes", F.explode(F.array(F.lit("Experiencias"), F.lit("Productos"))).alias("tipo"))
    return fill_on_spine(spine, monthly, ["mes", "tipo"], {"ventas": zero_money(), "pedidos": zero_count()})


def first_purchase_cohort_retention(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Share of each monthly first-purchase cohort buying in each later month of the window.

    Activity is reduced to distinct (customer, month) pairs before joining the
    cohorts, so no customer contributes more than one row per month.
    """
    members = (
        first_purchase(src)
        .select("idcliente", F.trunc("primer_compra", "month").alias("cohorte"))
        .where((F.col("cohorte") >= F.lit(WINDOW_FIRST)) & (F.col("cohorte") <= F.lit(WINDOW_LAST)))
    )
    sizes = members.groupBy("cohorte").agg(F.count(F.lit(1)).alias("clientes_cohorte"))
    activity = _monthly_buyers(src, years)
    active = (
        members.join(activity, "idcliente", "inner")
        .where(F.col("mes") >= F.col("cohorte"))
        .groupBy("cohorte", F.months_between("mes", "cohorte").cast("int").alias("meses_desde"))
        .agg(F.count(F.lit(1)).alias("activos"))
    )
    spine = sizes.select(
        "cohorte",
        "clientes_cohorte",
        F.explode(F.sequence(F.lit(0), F.months_between(F.lit(WINDOW_LAST), "cohorte").cast("int"))).alias(
            "meses_desde"
        ),
    )
    filled = fill_on_spine(spine, active, ["cohorte", "meses_desde"], {"activos": zero_count()})
    return filled.select(
        "cohorte", "meses_desde", "clientes_cohorte", "activos", ratio("activos", "clientes_cohorte").alias("tasa")
    )


def fulfilment_flags_backlog(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Orders and sales per branch by fulfilment state (extracted, packed, invoiced)."""
    flags = ["extraido", "empaquetado", "timbrado"]
    return (
        facts.customer_totals(src, years, by=[F.col(c) for c in flags])
        .groupBy("idsucursal", *flags)
        .agg(F.sum("pedidos").alias("pedidos"), facts.money_sum("ventas").alias("ventas"))
    )


def inactive_customers(src: Sources, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Customer-branch rows with no sale in the ``days`` before ``as_of``, or none ever."""
    as_of_lit = F.lit(as_of)
    last = (
        src.ventas.where(F.to_date("fecha_venta") <= as_of_lit)
        .groupBy(F.col("idcliente_full").alias("idcliente"), "idsucursal")
        .agg(F.max(F.to_date("fecha_venta")).alias("ultima_compra"))
    )
    rows = (
        _customer_names(src)
        .where(F.col("filtro_tipo_distribuidor") != facts.TEST_CHANNEL)
        .join(last, ["idcliente", "idsucursal"], "left")
        .withColumn("dias_sin_compra", F.datediff(as_of_lit, "ultima_compra"))
    )
    return rows.where(F.col("ultima_compra").isNull() | (F.col("dias_sin_compra") > days)).select(
        "idcliente", "idsucursal", "nombre_cliente", "filtro_tipo_distribuidor", "ultima_compra", "dias_sin_compra"
    )


def _ticket_months(tickets: DataFrame, first_month) -> DataFrame:
    """Every month from ``first_month`` to that of the latest ticket; none if all tickets are older."""
    start, last = F.lit(first_month), F.col("_last")
    months = F.when(last >= start, F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return tickets.agg(month_start(F.max("fecha_venta")).alias("_last")).select(F.explode(months).alias("mes"))


def new_salons_monthly(src: Sources, first_month=WINDOW_FIRST) -> DataFrame:
    """Salons buying retail for the first time each month, and how many bought again in a later month."""
    tickets = src.ventas_menudeo.where(F.col("fecha_venta").isNotNull())
    per_salon = (
        tickets.where(F.col("idcliente_full").isNotNull())
        .groupBy("idcliente_full")
        .agg(month_start(F.min("fecha_venta")).alias("mes"), month_start(F.max("fecha_venta")).alias("_last"))
    )
    monthly = per_salon.groupBy("mes").agg(
        F.count(F.lit(1)).alias("salones_nuevos"),
        F.count(F.when(F.col("_last") > F.col("mes"), F.lit(1))).alias("con_recompra"),
    )
    spine = _ticket_months(tickets, first_month)
    return fill_on_spine(spine, monthly, ["mes"], {"salones_nuevos": zero_count(), "con_recompra": zero_count()})


def salon_reactivation(src: Sources, first_month=WINDOW_FIRST, idle_days: int = 90) -> DataFrame:
    """Salons per month that bought again more than ``idle_days`` days after their previous purchase date.

    Tickets are reduced to one row per salon and date first, so the window of a
    salon never holds more rows than there are days.
    """
    tickets = src.ventas_menudeo.where(F.col("fecha_venta").isNotNull())
    days = tickets.where(F.col("idcliente_full").isNotNull()).select("idcliente_full", F.to_date("fecha_venta").alias("dia")).distinct()
    previous = F.lag("dia").over(Window.partitionBy("idcliente_full").orderBy("dia"))
    monthly = (
        days.withColumn("_idle", F.datediff("dia", previous))
        .where(F.col("_idle") > idle_days)
        .groupBy(month_start("dia").alias("mes"))
        .agg(F.count_distinct("idcliente_full").alias("salones_reactivados"))
    )
    return fill_on_spine(_ticket_months(tickets, first_month), monthly, ["mes"], {"salones_reactivados": zero_count()})


def dashboard_filter_cube(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Sales, orders, customers and average ticket for every combination of the dashboard's filters.

    ``filtros`` names the filters a row applies; the other filter columns are
    NULL. Sales are combined per customer before the 32 combinations are
    formed, so single sales are neither multiplied nor joined to the customers.
    """
    filters = ["mes", "idsucursal", "canal", "tipo", "estado"]
    per_customer = (
        src.ventas.where(in_years("fecha_venta", years))
        .join(experience_sales(src).withColumnsRenamed({"idventa": "id"}).withColumn("_experience", F.lit(True)), "id", "left")
        .groupBy("idcliente_full", "idsucursal", month_start("fecha_venta").alias("mes"), sale_type("_experience").alias("tipo"))
        .agg(F.sum("total").alias("_ventas"), F.count(F.lit(1)).alias("_pedidos"))
    )
    customers = customer_dimension(src).select(
        F.col("idcliente").alias("idcliente_full"), "idsucursal", F.col("filtro_tipo_distribuidor").alias("canal"), "estado"
    )
    rows = (
        per_customer.join(customers, ["idcliente_full", "idsucursal"], "left")
        .withColumn("canal", F.coalesce("canal", F.lit(facts.UNASSIGNED)))
        .where(F.col("canal") != facts.TEST_CHANNEL)
    )
    cube = rows.cube(*filters).agg(
        F.grouping_id().alias("_left_out"),
        F.coalesce(facts.money_sum("_ventas"), zero_money()).alias("ventas"),
        F.sum("_pedidos").alias("pedidos"),
        F.count_distinct("idcliente_full").alias("clientes"),
    )
    applied = [F.when(F.col("_left_out").bitwiseAND(16 >> i) == 0, F.lit(f)) for i, f in enumerate(filters)]
    return cube.select(
        F.concat_ws(",", *applied).alias("filtros"),
        *filters,
        "ventas",
        "pedidos",
        "clientes",
        ratio("ventas", "pedidos").alias("ticket_promedio"),
    )


def _monthly_buyers(src: Sources, years) -> DataFrame:
    """Distinct (customer, month) pairs with a sale, from per-customer monthly totals."""
    return (
        facts.customer_totals(src, years, by=[month_start("fecha_venta").alias("mes")], where=F.col("idcliente_full").isNotNull())
        .select(F.col("idcliente_full").alias("idcliente"), "mes")
        .distinct()
    )


def new_vs_returning_customers(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Per month, active customers split into new, returning and without a prior first purchase."""
    activity = _monthly_buyers(src, years)
    firsts = first_purchase(src).select("idcliente", "primer_compra")
    classified = activity.join(firsts, "idcliente", "left")
    is_new = F.trunc("primer_compra", "month") == F.col("mes")
    is_returning = F.col("primer_compra") < F.col("mes")
    monthly = classified.groupBy("mes").agg(
        F.count(F.lit(1)).alias("activos"),
        F.count(F.when(is_new, F.lit(1))).alias("nuevos"),
        F.count(F.when(is_returning, F.lit(1))).alias("recurrentes"),
    )
    filled = fill_on_spine(
        _months(src), monthly, ["mes"], {"activos": zero_count(), "nuevos": zero_count(), "recurrentes": zero_count()}
    )
    return filled.select(
        "mes", "activos", "nuevos", "recurrentes", (F.col("activos") - F.col("nuevos") - F.col("recurrentes")).alias("otros")
    )


def online_channel_monthly_scorecard(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Monthly online sales, orders, average ticket, growth and share of all sales."""
    monthly = with_growth(online_monthly(src, years), "mes", "ventas_online", "_prev", "crecimiento_online")
    return monthly.select(
        "mes",
        "ventas_online",
        "pedidos_online",
        ratio("ventas_online", "pedidos_online").alias("ticket_promedio_online"),
        "crecimiento_online",
        ratio("ventas_online", "ventas_total").alias("participacion_online"),
    )


def online_top_products(src: Sources, n: int = 10, after=LINES_AFTER) -> DataFrame:
    """The ``n`` products with the highest retail amount sold through the online channel."""
    per_product = (
        facts.lines(src, after, only=(facts.ONLINE_CHANNEL,))
        .where(F.col("idcatalogo").isNotNull())
        .groupBy("idcatalogo")
        .agg(
            F.sum("importe_precio_publico").alias("importe"),
            F.sum("cantidad").alias("unidades"),
            F.count_distinct("idventa").alias("pedidos"),
        )
    )
    ranked = top_n(per_product, n, [F.desc_nulls_last("importe"), F.asc("idcatalogo")])
    return ranked.join(products(src).select("idcatalogo", "nombre_producto"), "idcatalogo", "left").select(
        "posicion", "idcatalogo", "nombre_producto", "importe", "unidades", "pedidos"
    )


AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))


def _aging_bucket(age: Column) -> Column:
    expr = None
    for upper, label in AGING_BUCKETS:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit("181+"))


def outstanding_balance_aging(src: Sources, as_of=AS_OF) -> DataFrame:
    """Outstanding balances per branch, bucketed by the age of the sale in days."""
    as_of_lit = F.lit(as_of)
    owed = facts.customer_totals(
        src,
        years=None,
        by=[F.to_date("fecha_venta").alias("fecha")],
        extra=[F.sum("adeudo").alias("_adeudo")],
        where=(F.col("adeudo") > 0) & (F.to_date("fecha_venta") <= as_of_lit),
    )
    return (
        owed.withColumn("tramo", _aging_bucket(F.datediff(as_of_lit, "fecha")))
        .groupBy("idsucursal", "tramo")
        .agg(F.sum("pedidos").alias("ventas"), facts.money_sum("_adeudo").alias("adeudo"))
    )


def payment_lag(src: Sources, years=ACTIVE_YEARS, within_days: int = 7) -> DataFrame:
    """Per month of sale: sales with an authorized payment and how long authorization took.

    The earliest authorization is joined to each sale by sale id (a unique,
    evenly spread key); lags are then summed per customer, branch and month
    before the channel is attached.
    """
    first_auth = (
        src.pagos_referenciados.where(F.col("fecha_autorizacion").isNotNull() & F.col("idventa").isNotNull())
        .groupBy("idventa")
        .agg(F.min("fecha_autorizacion").alias("_auth"))
    )
    with_auth = src.ventas.where(in_years("fecha_venta", years)).join(
        first_auth, F.col("id") == F.col("idventa"), "left"
    )
    lag_days = F.timestamp_diff("SECOND", F.col("fecha_venta"), F.col("_auth")).cast("double") / 86400.0
    monthly = (
        facts.customer_totals(
            src.replace(ventas=with_auth),
            years=None,
            by=[month_start("fecha_venta").alias("mes")],
            extra=[
                F.count("_auth").alias("_authorized"),
                F.sum(lag_days).alias("_lag_days"),
                F.count(F.when(lag_days <= within_days, F.lit(1))).alias("_within"),
            ],
        )
        .groupBy("mes")
        .agg(
            F.sum("pedidos").alias("pedidos"),
            F.sum("_authorized").alias("pedidos_autorizados"),
            (F.sum("_lag_days") / F.sum("_authorized")).alias("dias_promedio"),
            F.sum("_within").alias("en_7_dias"),
        )
    )
    return fill_on_spine(
        _months(src),
        monthly,
        ["mes"],
        {"pedidos": zero_count(), "pedidos_autorizados": zero_count(), "en_7_dias": zero_count()},
    ).select("mes", "pedidos", "pedidos_autorizados", "dias_promedio", "en_7_dias")


def promotion_performance(src: Sources, after=LINES_AFTER) -> DataFrame:
    """Lines, units, amount, orders and products per promotion; no promotion is one row."""
    return facts.lines(src, after).groupBy("idpromocion").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.sum("cantidad").alias("unidades"),
        F.sum("importe_precio_publico").alias("importe"),
        F.count_distinct("idventa").alias("pedidos"),
        F.count_distinct("idcatalogo").alias("productos"),
    )


def quota_attainment(src: Sources, year: int = 2026) -> DataFrame:
    """Sales of each customer and branch in ``year`` against the quota of its terms."""
    rows = (
        chosen_terms(src)
        .select("idcliente", "idsucursal", "cuota")
        .join(customer_channels(src), ["idcliente", "idsucursal"], "inner")
        .where(F.col("filtro_tipo_distribuidor") != facts.TEST_CHANNEL)
    )
    sold = (
        src.ventas.where(in_years("fecha_venta", [year]))
        .groupBy(F.col("idcliente_full").alias("idcliente"), "idsucursal")
        .agg(F.sum("total").alias("ventas"), F.count(F.lit(1)).alias("pedidos"))
    )
    joined = rows.join(sold, ["idcliente", "idsucursal"], "left")
    return joined.select(
        "idcliente",
        "idsucursal",
        "cuota",
        F.coalesce("ventas", zero_money()).alias("ventas"),
        F.coalesce("pedidos", zero_count()).alias("pedidos"),
        F.when(F.col("cuota") > 0, ratio(F.coalesce("ventas", zero_money()), "cuota")).alias("avance"),
    )


def retail_sales_by_salon_tier(src: Sources, after=LINES_AFTER) -> DataFrame:
    """Retail amount, tickets and salons per salon tier of the salon in the sale's branch.

    Lines are summed per ticket first, so the tier lookup joins one row per
    ticket rather than one per line.
    """
    tiers = code_names(src, "tipo_salon").select(F.col("id").alias("_tier_id"), F.col("nombre").alias("nivel"))
    salon_tier = (
        src.configuracion_clientes_full.where(F.col("idnivel").isNotNull())
        .groupBy(F.col("idcliente").alias("id_salon"), "idsucursal")
        .agg(F.min("idnivel").alias("_tier_id"))
        .join(tiers, "_tier_id", "left")
        .select("id_salon", "idsucursal", "nivel")
    )
    per_ticket = (
        facts.lines(src, after)
        .groupBy("id_salon", "idsucursal", "idventa_menudeo")
        .agg(F.sum("importe_precio_publico").alias("importe_precio_publico"))
    )
    return (
        per_ticket.join(salon_tier, ["id_salon", "idsucursal"], "left")
        .groupBy("nivel")
        .agg(
            facts.money_sum("importe_precio_publico").alias("importe"),
            F.count_distinct("idventa_menudeo").alias("tickets"),
            F.count_distinct("id_salon").alias("salones"),
        )
    )


def sales_by_company_year(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Yearly sales, orders and customers per company of the sale's branch."""
    return (
        facts.customer_totals(src, years, by=[F.year("fecha_venta").alias("anio")])
        .groupBy(company("idsucursal").alias("empresa"), "anio")
        .agg(
            facts.money_sum("ventas").alias("ventas"),
            F.sum("pedidos").alias("pedidos"),
            F.count_distinct("idcliente_full").alias("clientes"),
        )
    )


def sales_by_geography(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Sales, orders and customers by state and commercial region of the customer-dimension row."""
    states = code_names(src, "estado").select(F.col("id").alias("idestado"), F.col("nombre").alias("estado"))
    regions = code_names(src, "region").select(F.col("id").alias("idregion"), F.col("nombre").alias("regioncomercial"))
    geo = (
        customer_channels(src)
        .select("idcliente", "idsucursal")
        .join(src.clientes_full.select(F.col("id").alias("idcliente"), "idestado", "idregion"), "idcliente", "inner")
        .join(states, "idestado", "left")
        .join(regions, "idregion", "left")
        .select(F.col("idcliente").alias("_geo_cliente"), F.col("idsucursal").alias("_geo_sucursal"), "estado", "regioncomercial")
    )
    s = facts.customer_totals(src, years).join(
        geo,
        (F.col("idcliente_full") == F.col("_geo_cliente")) & (F.col("idsucursal") == F.col("_geo_sucursal")),
        "left",
    )
    return s.groupBy("estado", "regioncomercial").agg(
        facts.money_sum("ventas").alias("ventas"),
        F.sum("pedidos").alias("pedidos"),
        F.count_distinct("idcliente_full").alias("clientes"),
    )


def sales_status_breakdown(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Sales, orders and balances owed per year and status code, codes exactly as stored."""
    return (
        facts.customer_totals(
            src, years, by=[F.year("fecha_venta").alias("anio"), F.col("status")], extra=[F.sum("adeudo").alias("_adeudo")]
        )
        .groupBy("anio", "status")
        .agg(F.sum("pedidos").alias("pedidos"), facts.money_sum("ventas").alias("ventas"), facts.money_sum("_adeudo").alias("adeudo"))
    )


def salon_activity(src: Sources, after=LINES_AFTER) -> DataFrame:
    """Retail activity per salon over all retail lines."""
    return (
        sale_lines(src, after)
        .where(F.col("id_salon").isNotNull())
        .groupBy("id_salon")
        .agg(
            F.count_distinct("idventa_menudeo").alias("tickets"),
            F.count(F.lit(1)).alias("lineas"),
            F.sum("cantidad").alias("unidades"),
            F.sum("importe_precio_publico").alias("importe"),
            F.count_distinct("id_distribuidor").alias("distribuidores"),
            F.min("fecha_venta").alias("primera_fecha"),
            F.max("fecha_venta").alias("ultima_fecha"),
        )
    )


def staff_performance(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Sales, orders and customers attributed to each director, executive and coordinator.

    Each sale is expanded into at most three (role, name) rows with
    ``explode``; the per-role aggregation is partial before the shuffle, so a
    director with a third of all sales does not overload one task.
    """
    staffed = (
        customer_channels(src)
        .where(F.col("filtro_tipo_distribuidor") != facts.TEST_CHANNEL)
        .join(staff_assignment(src), ["idcliente", "idsucursal"], "left")
        .select(
            F.col("idcliente").alias("_st_cliente"),
            F.col("idsucursal").alias("_st_sucursal"),
            "director",
            "ejecutivo",
            "coordinador",
        )
    )
    per_pair = (
        src.ventas.where(in_years("fecha_venta", years))
        .groupBy("idcliente_full", "idsucursal")
        .agg(F.sum("total").alias("ventas"), F.count(F.lit(1)).alias("pedidos"))
    )
    s = per_pair.join(
        staffed,
        (F.col("idcliente_full") == F.col("_st_cliente")) & (F.col("idsucursal") == F.col("_st_sucursal")),
        "inner",
    )
    roles = F.array(
        *[F.struct(F.lit(r).alias("rol"), F.col(r).alias("nombre")) for r in ("director", "ejecutivo", "coordinador")]
    )
    credited = s.select("idcliente_full", "idsucursal", "ventas", "pedidos", F.explode(roles).alias("_r")).where(
        F.col("_r.nombre").isNotNull()
    )
    return credited.groupBy(F.col("_r.rol").alias("rol"), F.col("_r.nombre").alias("nombre")).agg(
        F.count_distinct("idcliente_full", "idsucursal").alias("clientes"),
        F.sum("pedidos").alias("pedidos"),
        facts.money_sum("ventas").alias("ventas"),
    )


def year_over_year_monthly(src: Sources, year: int = 2026) -> DataFrame:
    """Each calendar month of ``year`` against the same month of the year before."""
    prev_year = F.col("anio") == year - 1
    this_year = F.col("anio") == year
    monthly = (
        facts.customer_totals(
            src, (year - 1, year), by=[F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes")]
        )
        .groupBy("mes")
        .agg(
            facts.money_sum(F.when(prev_year, F.col("ventas"))).alias(f"ventas_{year - 1}"),
            facts.money_sum(F.when(this_year, F.col("ventas"))).alias(f"ventas_{year}"),
            F.sum(F.when(prev_year, F.col("pedidos"))).alias(f"pedidos_{year - 1}"),
            F.sum(F.when(this_year, F.col("pedidos"))).alias(f"pedidos_{year}"),
        )
    )
    spine = src.spark.range(1, 13).select(F.col("id").cast("int").alias("mes"))
    filled = fill_on_spine(
        spine,
        monthly,
        ["mes"],
        {
            f"ventas_{year - 1}": zero_money(),
            f"ventas_{year}": zero_money(),
            f"pedidos_{year - 1}": zero_count(),
            f"pedidos_{year}": zero_count(),
        },
    )
    return filled.select(
        "mes",
        f"ventas_{year - 1}",
        f"ventas_{year}",
        f"pedidos_{year - 1}",
        f"pedidos_{year}",
        change(f"ventas_{year}", f"ventas_{year - 1}").alias("variacion"),
    )


def branch_channel_monthly(src: Sources, years=ACTIVE_YEARS) -> DataFrame:
    """Monthly sales, orders and buying customers per branch and channel (test accounts left out)."""
    return (
        facts.customer_totals(src, years, by=[month_start("fecha_venta").alias("mes")])
        .groupBy("idsucursal", "canal", "mes")
        .agg(
            facts.money_sum("ventas").alias("ventas"),
            F.sum("pedidos").alias("pedidos"),
            F.count_distinct("idcliente_full").alias("clientes"),
        )
    )


def first_purchase_by_channel(src: Sources) -> DataFrame:
    """New customers per month of first purchase and channel, over the active window.

    The channel is that of the customer-dimension row of the customer in the
    branch its first purchase is reported under; test accounts are left out.
    """
    firsts = first_purchase(src).where(
        (F.col("primer_compra") >= F.lit(WINDOW_FIRST)) & (F.col("primer_compra") < F.lit(dt.date(2027, 1, 1)))
    )
    with_channel = facts.with_channel(firsts, src, "idcliente", "idsucursal")
    return (
        with_channel.where(F.col("canal") != facts.TEST_CHANNEL)
        .groupBy(F.trunc("primer_compra", "month").alias("mes"), "canal")
        .agg(F.count(F.lit(1)).alias("clientes_nuevos"))
    )


#: Ticket lines per task while pairs are made: each line meets the others of its ticket, so its bytes say little about the memory it takes.
LINES_PER_TASK = 100_000


def product_affinity_pairs(src: Sources, n: int = 100, block: int = 64, after=LINES_AFTER) -> DataFrame:
    """The ``n`` product pairs found together on the most retail tickets.

    A pair counts once per ticket holding both products, however many lines
    they have. To keep a very large ticket from loading one task with all of
    its pairs, each ticket's distinct products are split by hash into blocks
    of about ``block`` products, and pairs are generated per (ticket, lower
    block, upper block): every pair of a ticket is produced exactly once, by
    a task that sees at most two blocks. Small tickets form a single block.
    The number of tasks grows with the lines, so that the memory of each does not.
    """
    tasks = src.detalle_venta_menudeo.count() // LINES_PER_TASK + 1
    products_per_ticket = (
        facts.lines(src, after)
        .where(F.col("idcatalogo").isNotNull())
        .select("idventa_menudeo", "idcatalogo")
        .repartition(tasks, "idventa_menudeo")
        .distinct()
    )
    sizes = products_per_ticket.groupBy("idventa_menudeo").agg(F.count(F.lit(1)).alias("_m"))
    blocks = F.ceil(F.col("_m") / F.lit(block)).cast("int")
    placed = products_per_ticket.join(sizes, "idventa_menudeo", "inner").select(
        "idventa_menudeo",
        "idcatalogo",
        blocks.alias("_nb"),
        F.pmod(F.xxhash64("idcatalogo"), blocks).cast("int").alias("_blk"),
    )
    lower = placed.select(
        "idventa_menudeo",
        F.col("idcatalogo").alias("_a"),
        F.col("_blk").alias("_lo"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_hi"),
    )
    upper = placed.select(
        "idventa_menudeo",
        F.col("idcatalogo").alias("_b"),
        F.col("_blk").alias("_hi"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_lo"),
    )
    keys = ["idventa_menudeo", "_lo", "_hi"]
    pairs = lower.repartition(tasks, *keys).join(upper.repartition(tasks, *keys), keys, "inner").where(
        (F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_b"))
    )
    counted = pairs.groupBy(
        F.least("_a", "_b").alias("producto_a"), F.greatest("_a", "_b").alias("producto_b")
    ).agg(F.count(F.lit(1)).alias("tickets_juntos"))
    return top_n(counted, n, [F.desc("tickets_juntos"), F.asc("producto_a"), F.asc("producto_b")]).select(
        "posicion", "producto_a", "producto_b", "tickets_juntos"
    )


def entry_dates(src: Sources, neighbours: int = 200) -> DataFrame:
    """Each dated sale with an estimated entry date: the median sale date of its id neighbours.

    Sale ids rise with entry time and most sales are entered on their own date, so the median within a
    narrow range of ids is about when that range was entered. A few sales dated far off do not move it.
    """
    dated = src.ventas.where(F.col("fecha_venta").isNotNull()).select(
        "idsucursal", "total", F.to_date("fecha_venta").alias("fecha"), F.floor(F.col("id") / neighbours).alias("_range")
    )
    middle = F.percentile(F.unix_date("fecha"), F.lit(0.5)).over(Window.partitionBy("_range"))
    return dated.withColumn("fecha_entrada", F.date_from_unix_date(F.floor(middle).cast("int")))


def late_entry_sales(src: Sources, years=ACTIVE_YEARS, days: int = 30) -> DataFrame:
    """Sales entered more than ``days`` after their date, per branch and month of sale.

    ``ventas`` counts the late sales, ``total`` sums their totals and
    ``dias_max`` is the longest delay; months are those of the sale date in
    ``years``. A refresh rewrites these months long after they looked closed.
    """
    lags = entry_dates(src).withColumn("_delay", F.datediff("fecha_entrada", "fecha"))
    first, last = dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)
    late = lags.where((F.col("_delay") > days) & (F.col("fecha") >= F.lit(first)) & (F.col("fecha") <= F.lit(last)))
    return late.groupBy("idsucursal", F.trunc("fecha", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("ventas"), F.sum("total").alias("total"), F.max("_delay").alias("dias_max")
    )
