"""Customer datasets: terms, staff, channels, first purchases and the customer dimension.

The analysis key of a customer is (customer, branch): a customer has one
terms row per branch it is set up in, and its business code, channel and
staff are read per branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import SALON_TYPE, company, full_name, text_differs
from salesdeck.operators.ordering import sorted_desc
from salesdeck.operators.selection import first_by
from salesdeck.plans.dimensions import channel_labels, code_names, staff
from salesdeck.sources.tables import Sources

DEFAULT_CHANNEL = "distribuidor"
TERMS_ORDER = (
    "cuota_inicial",
    "cuota",
    "descuento_pct",
    "idtipo",
    "idnivel",
    "iddirector",
    "idejecutivo",
    "idcoordinador",
)


def channel_classification(src: Sources) -> DataFrame:
    """One label per (branch, business code): the lowest-priority rule's, lower-cased."""
    return channel_labels(src).select(
        "idsucursal", "idprosalon", "etiqueta", F.col("reglas").cast("long").alias("reglas")
    )


def qualifying_terms(src: Sources) -> DataFrame:
    """Terms rows of known customers whose type exists and is not a salon.

    The type comparison ignores case and accents, so ``salon``, ``Salón`` and
    ``SALON`` all drop; a NULL or unknown type drops too, as ``<>`` on NULL
    is not true.
    """
    types = code_names(src, "tipo_cliente").select(F.col("id").alias("_tipo_id"), F.col("nombre").alias("tipo"))
    customers = src.clientes_full.select(F.col("id").alias("_cliente_id"))
    return (
        src.configuracion_clientes_full.join(customers, F.col("idcliente") == F.col("_cliente_id"), "left_semi")
        .join(types, F.col("idtipo") == F.col("_tipo_id"), "inner")
        .where(text_differs("tipo", SALON_TYPE))
        .drop("_tipo_id")
    )


def customer_channels(src: Sources) -> DataFrame:
    """``(idcliente, idsucursal, filtro_tipo_distribuidor)`` for every customer-dimension row.

    This is the narrow slice of the customer dimension that every channel KPI
    needs; it avoids building the contact and geography columns.
    """
    pairs = qualifying_terms(src).select("idcliente", "idsucursal").distinct()
    codes = src.clientes_full.select(F.col("id").alias("idcliente"), "idprosalon")
    labels = channel_labels(src).select("idsucursal", "idprosalon", "etiqueta")
    return (
        pairs.join(codes, "idcliente", "inner")
        .join(labels, ["idsucursal", "idprosalon"], "left")
        .select(
            "idcliente",
            "idsucursal",
            F.coalesce("etiqueta", F.lit(DEFAULT_CHANNEL)).alias("filtro_tipo_distribuidor"),
        )
    )


def _staff_by_pair(terms: DataFrame, src: Sources, role: str, id_col: str) -> DataFrame:
    people = staff(src, role)
    named = terms.select("idcliente", "idsucursal", F.col(id_col).alias("staff_id")).where(
        F.col("staff_id").isNotNull()
    )
    return (
        named.join(people, "staff_id", "inner")
        .groupBy("idcliente", "idsucursal")
        .agg(F.min(F.struct("staff_id", "staff_name")).alias("_s"))
        .select("idcliente", "idsucursal", F.col("_s.staff_name").alias(role))
    )


def staff_assignment(src: Sources) -> DataFrame:
    """Director, account executive and coordinator names per customer and branch.

    Executive and coordinator come from the terms rows of the branch itself.
    A director may be named on the customer's terms in any branch, and counts
    for the branch the director belongs to. Each role takes its lowest staff id.
    """
    terms = src.configuracion_clientes_full
    pairs = terms.select("idcliente", "idsucursal").distinct()
    directors = (
        terms.select("idcliente", F.col("iddirector").alias("staff_id"))
        .where(F.col("staff_id").isNotNull())
        .distinct()
        .join(staff(src, "director"), "staff_id", "inner")
        .groupBy("idcliente", F.col("staff_branch").alias("idsucursal"))
        .agg(F.min(F.struct("staff_id", "staff_name")).alias("_s"))
        .select("idcliente", "idsucursal", F.col("_s.staff_name").alias("director"))
    )
    return (
        pairs.join(directors, ["idcliente", "idsucursal"], "left")
        .join(_staff_by_pair(terms, src, "ejecutivo", "idejecutivo"), ["idcliente", "idsucursal"], "left")
        .join(_staff_by_pair(terms, src, "coordinador", "idcoordinador"), ["idcliente", "idsucursal"], "left")
        .select("idcliente", "idsucursal", "director", "ejecutivo", "coordinador")
    )


def first_paid_date_by_branch(src: Sources) -> DataFrame:
    """Date of each customer's first fully paid sale (balance exactly 0) per branch."""
    return (
        src.ventas.where(
            F.col("idcliente_full").isNotNull() & (F.col("adeudo") == 0) & F.col("fecha_venta").isNotNull()
        )
        .groupBy(F.col("idcliente_full").alias("idcliente"), "idsucursal")
        .agg(F.min(F.to_date("fecha_venta")).alias("primer_compra_pagada"))
    )


def first_retail_purchase_date(src: Sources) -> DataFrame:
    """Date of each salon's first retail ticket, paid or not; NULL when no ticket is dated."""
    return (
        src.ventas_menudeo.where(F.col("idcliente_full").isNotNull())
        .groupBy(F.col("idcliente_full").alias("idcliente"))
        .agg(F.min(F.to_date("fecha_venta")).alias("primer_compra"))
    )


def _customer_attributes(src: Sources, region_by_municipality_as: str, with_region_by_id: bool) -> DataFrame:
    """Contact, address and geography of every customer, with code lists resolved."""
    c = src.clientes_full

    def names(domain: str, alias: str) -> DataFrame:
        return code_names(src, domain).select(F.col("id").alias(f"_{alias}_id"), F.col("nombre").alias(alias))

    out = (
        c.join(names("pais", "pais"), F.col("idpais") == F.col("_pais_id"), "left")
        .join(names("municipio", "municipio"), F.col("idmunicipio") == F.col("_municipio_id"), "left")
        .join(names("estado", "estado"), F.col("idestado") == F.col("_estado_id"), "left")
        .join(names("zona_ps", "zona_ps"), F.col("idzonaps") == F.col("_zona_ps_id"), "left")
        .join(
            names("region", region_by_municipality_as),
            F.col("idmunicipio") == F.col(f"_{region_by_municipality_as}_id"),
            "left",
        )
    )
    if with_region_by_id:
        out = out.join(names("region", "regioncomercial"), F.col("idregion") == F.col("_regioncomercial_id"), "left")
    return out.withColumn("nombre_cliente", full_name("nombre", "apellidos")).withColumnRenamed("id", "idcliente")


def chosen_terms(src: Sources) -> DataFrame:
    """One qualifying terms row per (customer, branch): type name, quotas and discount.

    Of several qualifying rows of one pair, the lowest by quota, discount,
    type, tier and staff ids (NULLs last) wins.
    """
    return first_by(
        qualifying_terms(src),
        ["idcliente", "idsucursal"],
        TERMS_ORDER,
        ["tipo", "cuota_inicial", "cuota", "descuento_pct"],
    )


def customer_dimension(src: Sources, sort: bool = False) -> DataFrame:
    """One row per non-salon customer and branch, as the dashboard's customer table.

    ``sort`` orders the rows by business code, highest first.
    """
    chosen = chosen_terms(src)
    attrs = _customer_attributes(src, "regioncomercial_municipio", with_region_by_id=True)
    labels = channel_labels(src).select("idsucursal", "idprosalon", "etiqueta")
    first_paid = first_paid_date_by_branch(src)
    result = (
        chosen.join(attrs, "idcliente", "inner")
        .join(staff_assignment(src), ["idcliente", "idsucursal"], "left")
        .join(first_paid, ["idcliente", "idsucursal"], "left")
        .join(labels, ["idsucursal", "idprosalon"], "left")
        .select(
            "idcliente",
            "tipo",
            "nombre_cliente",
            "telefono",
            "email",
            "pais",
            "municipio",
            "estado",
            "regioncomercial_municipio",
            "regioncomercial",
            "colonia",
            "calle_numero",
            "cp",
            "zona_ps",
            F.col("zona").alias("zona_cliente"),
            F.col("status").alias("status_cliente"),
            "director",
            "ejecutivo",
            "coordinador",
            "cuota_inicial",
            "fecha_ingreso",
            "cuota",
            F.col("descuento_pct").alias("descuento"),
            F.col("primer_compra_pagada").alias("fecha_pago_primer_compra"),
            "idsucursal",
            company("idsucursal").alias("empresa"),
            "idprosalon",
            F.coalesce("etiqueta", F.lit(DEFAULT_CHANNEL)).alias("filtro_tipo_distribuidor"),
        )
    )
    return sorted_desc(result, "idprosalon", ["idcliente", "idsucursal"]) if sort else result


def _staff_by_customer(src: Sources, role: str, id_col: str) -> DataFrame:
    return (
        src.configuracion_clientes_full.select("idcliente", F.col(id_col).alias("staff_id"))
        .where(F.col("staff_id").isNotNull())
        .distinct()
        .join(staff(src, role), "staff_id", "inner")
        .groupBy("idcliente")
        .agg(F.min(F.struct("staff_id", "staff_name")).alias("_s"))
        .select("idcliente", F.col("_s.staff_name").alias(role))
    )


def customer_profile(src: Sources) -> DataFrame:
    """One row per non-salon customer across branches, with the first retail purchase date.

    The qualifying terms row of the lowest branch supplies branch, type and
    terms; each staff role takes the lowest staff id named on any of the
    customer's terms rows. The commercial region is looked up by municipality.
    """
    chosen = first_by(
        qualifying_terms(src),
        ["idcliente"],
        ("idsucursal", *TERMS_ORDER),
        ["idsucursal", "tipo", "cuota_inicial", "cuota", "descuento_pct"],
    )
    attrs = _customer_attributes(src, "regioncomercial", with_region_by_id=False)
    return (
        chosen.join(attrs, "idcliente", "inner")
        .join(_staff_by_customer(src, "director", "iddirector"), "idcliente", "left")
        .join(_staff_by_customer(src, "ejecutivo", "idejecutivo"), "idcliente", "left")
        .join(_staff_by_customer(src, "coordinador", "idcoordinador"), "idcliente", "left")
        .join(first_retail_purchase_date(src), "idcliente", "left")
        .select(
            "idcliente",
            "tipo",
            "nombre_cliente",
            "telefono",
            "email",
            "pais",
            "municipio",
            "estado",
            "regioncomercial",
            "colonia",
            "calle_numero",
            "cp",
            "idprosalon",
            "zona_ps",
            F.col("zona").alias("zona_cliente"),
            F.col("status").alias("status_cliente"),
            "director",
            "ejecutivo",
            "coordinador",
            "cuota_inicial",
            "fecha_ingreso",
            "status",
            "cuota",
            F.col("descuento_pct").alias("descuento"),
            "primer_compra",
            F.lit(None).cast("string").alias("nivel"),
            "idsucursal",
        )
    )


def first_purchase(src: Sources, require_paid: bool = False, sort: bool = False) -> DataFrame:
    """Each non-salon customer's first purchase: the sale, its date and its first payment date.

    T is the customer's earliest sale time among fully paid sales. The chosen
    sale is the lowest id among the customer's sales at T, paid or not, unless
    ``require_paid``, in which case only paid sales at T compete. ``sort``
    orders the rows by first payment date, latest first.

    Two aggregations, no join back: sales are first reduced per (customer,
    instant) to the lowest id and the lowest paid id, then per customer to
    the earliest instant holding a paid sale. Both combine partially before
    their shuffle, so a customer with a third of all sales costs one partial
    row per task.
    """
    paid = F.col("adeudo") == 0
    per_instant = (
        src.ventas.where(F.col("idcliente_full").isNotNull() & F.col("fecha_venta").isNotNull())
        .groupBy("idcliente_full", "fecha_venta")
        .agg(
            F.min("id").alias("_any_id"),
            F.min(F.when(paid, F.col("id"))).alias("_paid_id"),
        )
        .where(F.col("_paid_id").isNotNull())
    )
    pick = "_paid_id" if require_paid else "_any_id"
    chosen = (
        per_instant.groupBy("idcliente_full")
        .agg(F.min(F.struct("fecha_venta", F.col(pick).alias("idventa"))).alias("_first"))
        .select("idcliente_full", "_first.fecha_venta", "_first.idventa")
    )
    branch = qualifying_terms(src).groupBy("idcliente").agg(F.min("idsucursal").alias("idsucursal"))
    customers = src.clientes_full.select(
        F.col("id").alias("idcliente"), full_name("nombre", "apellidos").alias("nombre_cliente")
    )
    payments = (
        src.pagos_referenciados.where(F.col("fecha_autorizacion").isNotNull())
        .join(chosen.select("idventa"), "idventa", "left_semi")
        .groupBy("idventa")
        .agg(F.min(F.to_date("fecha_autorizacion")).alias("fecha_pago"))
    )
    result = (
        chosen.withColumnRenamed("idcliente_full", "idcliente")
        .join(branch, "idcliente", "inner")
        .join(customers, "idcliente", "inner")
        .join(payments, "idventa", "left")
        .select(
            "nombre_cliente",
            "idventa",
            "idcliente",
            F.to_date("fecha_venta").alias("primer_compra"),
            "fecha_pago",
            "idsucursal",
        )
    )
    return sorted_desc(result, "fecha_pago", ["idcliente"]) if sort else result
