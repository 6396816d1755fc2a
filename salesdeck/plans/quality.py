"""Data-quality checks run before publishing, and the quarantine of unusable ticket lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.lookups import bounded_broadcast
from salesdeck.sources.tables import Sources

LINE_SOURCE_COLUMNS = (
    "idventa_menudeo",
    "idcatalogo",
    "idpromocion",
    "idoferta",
    "cantidad",
    "precio_unitario",
    "importe",
)


def _as_rows(agg: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Turn one aggregated row of counts (one column per check) into one row per check."""
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("chequeo"), F.lit(table).alias("tabla"), F.col(name).cast("long").alias("filas"))
            for name, table in checks
        ]
    )
    return agg.select(F.explode(rows).alias("_r")).select("_r.*")


def _excess(name: str, table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` beyond the first of each distinct ``cols`` value (NULLs group together)."""
    per_value = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("filas")).select(
        F.lit(name).alias("chequeo"), F.lit(table).alias("tabla"), "filas"
    )


def data_quality_report(src: Sources) -> DataFrame:
    """One row per check: the number of source rows breaking a relation or rule the datasets rely on.

    Each table is read once: its rows are left-joined to the keys they must
    match (every joined side is unique on its key, so no row is repeated) and
    all of the table's checks are counted in one conditional aggregation.
    Rows with NULL keys never match, so they count as broken relations.
    """
    ticket_ids = src.ventas_menudeo.select(F.col("id").alias("_ticket_id"))
    sale_ids = src.ventas.select(F.col("id").alias("_sale_id"))
    customer_ids = src.clientes_full.select(F.col("id").alias("_customer_id"))
    product_ids = bounded_broadcast(src.catalogo.select(F.col("id").alias("_product_id")))
    terms_pairs = src.configuracion_clientes_full.select(
        F.col("idcliente").alias("_t_cliente"), F.col("idsucursal").alias("_t_sucursal")
    ).distinct()

    lines = (
        src.detalle_venta_menudeo.join(ticket_ids, F.col("idventa_menudeo") == F.col("_ticket_id"), "left")
        .join(product_ids, F.col("idcatalogo") == F.col("_product_id"), "left")
        .agg(
            F.count(F.when(F.col("_ticket_id").isNull(), 1)).alias("lineas_sin_ticket"),
            F.count(F.when(F.col("_product_id").isNull(), 1)).alias("lineas_producto_desconocido"),
        )
    )
    tickets = (
        src.ventas_menudeo.join(sale_ids, F.col("idventa") == F.col("_sale_id"), "left")
        .agg(F.count(F.when(F.col("_sale_id").isNull(), 1)).alias("tickets_sin_venta"))
    )
    payments = (
        src.pagos_referenciados.join(sale_ids, F.col("idventa") == F.col("_sale_id"), "left")
        .agg(F.count(F.when(F.col("_sale_id").isNull(), 1)).alias("pagos_sin_venta"))
    )
    known = F.col("_customer_id").isNotNull()
    sales = (
        src.ventas.join(customer_ids, F.col("idcliente_full") == F.col("_customer_id"), "left")
        .join(
            terms_pairs,
            (F.col("idcliente_full") == F.col("_t_cliente")) & (F.col("idsucursal") == F.col("_t_sucursal")),
            "left",
        )
        .agg(
            F.count(F.when(~known, 1)).alias("ventas_sin_cliente"),
            F.count(F.when(known & F.col("_t_cliente").isNull(), 1)).alias("ventas_fuera_de_sucursal"),
            F.count(F.when(F.col("fecha_venta").isNull(), 1)).alias("ventas_sin_fecha"),
            F.count(F.when(F.col("adeudo") < 0, 1)).alias("ventas_adeudo_negativo"),
        )
    )
    parts = [
        _as_rows(
            lines,
            [("lineas_sin_ticket", "detalle_venta_menudeo"), ("lineas_producto_desconocido", "detalle_venta_menudeo")],
        ),
        _excess("lineas_repetidas", "detalle_venta_menudeo", src.detalle_venta_menudeo, list(LINE_SOURCE_COLUMNS)),
        _as_rows(tickets, [("tickets_sin_venta", "ventas_menudeo")]),
        _as_rows(payments, [("pagos_sin_venta", "pagos_referenciados")]),
        _as_rows(
            sales,
            [
                ("ventas_sin_cliente", "ventas"),
                ("ventas_fuera_de_sucursal", "ventas"),
                ("ventas_sin_fecha", "ventas"),
                ("ventas_adeudo_negativo", "ventas"),
            ],
        ),
        _excess(
            "terminos_repetidos", "configuracion_clientes_full", src.configuracion_clientes_full, ["idcliente", "idsucursal"]
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def classify_lines(src: Sources) -> DataFrame:
    """Every ticket line with ``motivo``: the first check it fails, NULL for a clean line.

    Checks in order: ticket missing, ticket's sale missing, product missing,
    quantity NULL, amount NULL. Each lookup side is unique on its key, so the
    left joins keep the line multiset intact.
    """
    tickets = src.ventas_menudeo.select(
        F.col("id").alias("_ticket_id"), F.col("idventa").alias("_ticket_sale")
    )
    sales = src.ventas.select(F.col("id").alias("_sale_id"))
    products = bounded_broadcast(src.catalogo.select(F.col("id").alias("_product_id")))
    joined = (
        src.detalle_venta_menudeo.join(tickets, F.col("idventa_menudeo") == F.col("_ticket_id"), "left")
        .join(sales, F.col("_ticket_sale") == F.col("_sale_id"), "left")
        .join(products, F.col("idcatalogo") == F.col("_product_id"), "left")
    )
    motivo = (
        F.when(F.col("_ticket_id").isNull(), F.lit("sin_ticket"))
        .when(F.col("_sale_id").isNull(), F.lit("sin_venta"))
        .when(F.col("_product_id").isNull(), F.lit("sin_producto"))
        .when(F.col("cantidad").isNull(), F.lit("cantidad_nula"))
        .when(F.col("importe").isNull(), F.lit("importe_nulo"))
    )
    return joined.select(*LINE_SOURCE_COLUMNS, motivo.alias("motivo"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Ticket lines that cannot be tied to a sale or product, with the reason."""
    return classified.where(F.col("motivo").isNotNull())


def clean(classified: DataFrame) -> DataFrame:
    """Ticket lines passing every check, with the source columns only."""
    return classified.where(F.col("motivo").isNull()).select(*LINE_SOURCE_COLUMNS)
