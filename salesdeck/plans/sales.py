"""Sales datasets: sale headers, retail lines, payments and the commercial calendar.

Two price bases live here and are never added together: header totals are
at distributor price, line amounts at public price.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import after_date, full_name, in_years, sale_type
from salesdeck.operators.ordering import sorted_desc
from salesdeck.operators.positions import numbered
from salesdeck.plans.dimensions import experience_products, products
from salesdeck.sources.tables import Sources

ACTIVE_YEARS = (2025, 2026)
LINES_AFTER = "2024-12-31"

HEADER_COLUMNS = (
    "idventa",
    "fecha_venta",
    "idcliente",
    "descuento",
    "total_precio_distribuidor",
    "adeudo",
    "extraido",
    "empaquetado",
    "timbrado",
    "ventas_directas",
    "status",
    "tipo",
    "idsucursal",
    "fecha_autorizacion",
)

LINE_COLUMNS = (
    "fecha_venta",
    "idventa",
    "idsucursal",
    "nombre_distribuidor",
    "id_distribuidor",
    "id_salon",
    "status_venta",
    "idventa_menudeo",
    "idcatalogo",
    "idpromocion",
    "idoferta",
    "nombre_producto",
    "cantidad",
    "precio_unitario_publico",
    "importe_precio_publico",
    "division",
)


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per sale id: earliest authorization, payment rows and authorized payment rows."""
    return payments.where(F.col("idventa").isNotNull()).groupBy("idventa").agg(
        F.min("fecha_autorizacion").alias("primer_pago"),
        F.count(F.lit(1)).alias("pagos"),
        F.count("fecha_autorizacion").alias("pagos_autorizados"),
    )


def first_payment_per_sale(src: Sources) -> DataFrame:
    """Every sale with its earliest payment authorization and its payment counts."""
    summary = payment_summary(src.pagos_referenciados)
    return (
        src.ventas.select(F.col("id").alias("idventa"))
        .join(summary, "idventa", "left")
        .select(
            "idventa",
            "primer_pago",
            F.coalesce("pagos", F.lit(0)).cast("long").alias("pagos"),
            F.coalesce("pagos_autorizados", F.lit(0)).cast("long").alias("pagos_autorizados"),
        )
    )


def experience_sales(src: Sources) -> DataFrame:
    """``(idventa)`` of sales with at least one line of an experience-type product.

    The lines, the largest table, are only semi-joined against the small set
    of experience products (broadcast), so a product holding a tenth of all
    lines creates no hot shuffle key.
    """
    exp_lines = src.detalle_venta_menudeo.join(experience_products(src), "idcatalogo", "left_semi")
    return (
        src.ventas_menudeo.join(exp_lines, F.col("id") == F.col("idventa_menudeo"), "left_semi")
        .where(F.col("idventa").isNotNull())
        .select("idventa")
        .distinct()
    )


def sales_headers(src: Sources, years: Iterable[int] = ACTIVE_YEARS) -> DataFrame:
    """One row per sale dated in ``years``, with type and earliest payment authorization.

    Lines and payments are reduced to one row per sale before they meet the
    sales, so repeated tickets, lines or payments never add header rows.
    """
    sales = src.ventas.where(in_years("fecha_venta", years))
    experiences = experience_sales(src).withColumn("_experience", F.lit(True))
    first_auth = (
        src.pagos_referenciados.where(F.col("fecha_autorizacion").isNotNull() & F.col("idventa").isNotNull())
        .groupBy("idventa")
        .agg(F.min("fecha_autorizacion").alias("fecha_autorizacion"))
    )
    return (
        sales.withColumnRenamed("id", "idventa")
        .join(experiences, "idventa", "left")
        .join(first_auth, "idventa", "left")
        .select(
            "idventa",
            "fecha_venta",
            F.col("idcliente_full").alias("idcliente"),
            "descuento",
            F.col("total").alias("total_precio_distribuidor"),
            "adeudo",
            "extraido",
            "empaquetado",
            "timbrado",
            "ventas_directas",
            "status",
            sale_type("_experience").alias("tipo"),
            "idsucursal",
            "fecha_autorizacion",
        )
    )


def sale_lines(src: Sources, after=LINES_AFTER, sales_rows: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Ticket lines of sales dated after ``after``, joined to their ticket and sale.

    Columns are named as in the retail lines dataset; product and distributor
    names are not resolved here, so KPIs that only need keys and measures
    skip those joins. ``sales_rows`` replaces ``ventas`` (for example sales
    already carrying their channel) and ``carry`` names its extra columns to
    keep.

    Tickets are joined to their sales first: both are far smaller than the
    lines, which are then shuffled once, by ticket id, instead of once per
    join.
    """
    base = src.ventas if sales_rows is None else sales_rows
    sales = base.where(after_date("fecha_venta", after)).select(
        F.col("id").alias("idventa"),
        F.to_date("fecha_venta").alias("fecha_venta"),
        "idsucursal",
        F.col("idcliente_full").alias("id_distribuidor"),
        F.col("status").alias("status_venta"),
        *carry,
    )
    tickets = src.ventas_menudeo.select(
        F.col("id").alias("idventa_menudeo"),
        F.col("idventa").alias("_ticket_sale"),
        F.col("idcliente_full").alias("id_salon"),
    )
    ticket_sales = tickets.join(sales, F.col("_ticket_sale") == F.col("idventa"), "inner").drop("_ticket_sale")
    return (
        src.detalle_venta_menudeo.join(ticket_sales, "idventa_menudeo", "inner")
        .withColumnRenamed("precio_unitario", "precio_unitario_publico")
        .withColumnRenamed("importe", "importe_precio_publico")
    )


def distributor_names(src: Sources) -> DataFrame:
    """``(id_distribuidor, idsucursal, nombre_distribuidor)`` for customers with terms in the branch."""
    pairs = src.configuracion_clientes_full.select(
        F.col("idcliente").alias("id_distribuidor"), "idsucursal"
    ).distinct()
    names = src.clientes_full.select(
        F.col("id").alias("id_distribuidor"), full_name("nombre", "apellidos").alias("nombre_distribuidor")
    )
    return pairs.join(names, "id_distribuidor", "inner")


def retail_lines(src: Sources, after=LINES_AFTER, sort: bool = False) -> DataFrame:
    """One row per retail ticket line whose sale is dated after ``after``.

    Identical lines stay separate rows. The distributor name is NULL unless
    the sale's customer has terms in the sale's branch. ``sort`` orders the
    lines by sale date, newest first, for an ordered export.
    """
    lines = (
        sale_lines(src, after, named_sales(src, src.ventas), carry=["nombre_distribuidor"])
        .join(products(src), "idcatalogo", "left")
        .select(*LINE_COLUMNS)
    )
    return sorted_desc(lines, "fecha_venta", ["idventa", "idventa_menudeo", "idcatalogo"]) if sort else lines


def numbered_retail_lines(src: Sources, after=LINES_AFTER) -> tuple[DataFrame, DataFrame]:
    """The retail lines with ``posicion``, their place from 1 on in an export with the latest sale first.

    The time of day of the sale counts, though the lines show only its date.
    Also returns what is held on disk for them, see ``positions.numbered``.
    """
    timed = src.ventas.withColumn("_time", F.col("fecha_venta"))
    lines = (
        sale_lines(src, after, named_sales(src, timed), carry=["nombre_distribuidor", "_time"])
        .join(products(src), "idcatalogo", "left")
        .select(*LINE_COLUMNS, "_time")
    )
    ties = ["idventa", "idventa_menudeo", "idcatalogo", "idpromocion", "idoferta"]
    ties += ["cantidad", "precio_unitario_publico", "importe_precio_publico"]
    order = [F.desc_nulls_last("_time"), *[F.asc_nulls_last(c) for c in ties]]
    rows, held = numbered(lines, order, "posicion")
    return rows.select("posicion", *LINE_COLUMNS), held


def named_sales(src: Sources, sales_rows: DataFrame) -> DataFrame:
    """Sales with the distributor name of their (customer, branch), joined per sale, not per line.

    Joining names to the few columns of each sale, before the lines meet the
    sales, keeps the skewed customer key out of the large line shuffle.
    """
    names = distributor_names(src).select(
        F.col("id_distribuidor").alias("_n_cliente"), F.col("idsucursal").alias("_n_sucursal"), "nombre_distribuidor"
    )
    return sales_rows.join(
        names,
        (F.col("idcliente_full") == F.col("_n_cliente")) & (F.col("idsucursal") == F.col("_n_sucursal")),
        "left",
    ).drop("_n_cliente", "_n_sucursal")


def retail_lines_salon_fanout(src: Sources, after=LINES_AFTER) -> DataFrame:
    """Retail lines repeated once per branch in which the line's salon has terms.

    For consumers that read lines per salon branch. A line whose salon is
    NULL, unknown or without terms appears once. The number of copies is
    attached to each ticket and joined to the lines by ticket id, an evenly
    spread key; the copies are made with ``explode``, so duplicated rows are
    never shuffled.
    """
    known = src.clientes_full.select(F.col("id").alias("id_salon"))
    branches = (
        src.configuracion_clientes_full.select(F.col("idcliente").alias("id_salon"), "idsucursal")
        .distinct()
        .join(known, "id_salon", "left_semi")
        .groupBy("id_salon")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    ticket_copies = (
        src.ventas_menudeo.select(F.col("id").alias("idventa_menudeo"), F.col("idcliente_full").alias("id_salon"))
        .join(branches, "id_salon", "inner")
        .select("idventa_menudeo", "_copies")
    )
    lines = retail_lines(src, after).join(ticket_copies, "idventa_menudeo", "left")
    copies = F.greatest(F.coalesce(F.col("_copies"), F.lit(1)), F.lit(1))
    return lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).select(*LINE_COLUMNS)


def commercial_calendar(src: Sources) -> DataFrame:
    """The commercial calendar, copied unchanged."""
    return src.calendario_comercial.select("*")
