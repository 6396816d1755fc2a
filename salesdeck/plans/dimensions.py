"""Small lookups derived from the fixed-size source tables.

Each is reduced to one row per key before any join, so a lookup never
multiplies fact rows, and is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import EXPERIENCE_DIVISIONS, full_name, text_in
from salesdeck.sources.tables import Sources


def code_names(src: Sources, domain: str) -> DataFrame:
    """``(id, nombre)`` of one code list of ``catalogos_aux`` (copies collapsed)."""
    return src.dimension(
        f"aux:{domain}",
        lambda: src.catalogos_aux.where(F.col("dominio") == domain).select("id", "nombre").distinct(),
        "catalogos_aux",
    )


def staff(src: Sources, role: str) -> DataFrame:
    """``(staff_id, staff_name, staff_branch)`` of the staff with ``role``."""
    return src.dimension(
        f"staff:{role}",
        lambda: src.personal.where(F.col("rol") == role).select(
            F.col("id").alias("staff_id"),
            full_name("nombre", "apellidos").alias("staff_name"),
            F.col("idsucursal").alias("staff_branch"),
        ),
        "personal",
    )


def products(src: Sources) -> DataFrame:
    """``(idcatalogo, nombre_producto, division)`` with the division name, NULL when missing."""

    def build() -> DataFrame:
        divisions = src.divisiones.select(F.col("id").alias("_division_id"), F.col("division").alias("division_name"))
        return (
            src.catalogo.join(divisions, F.col("division") == F.col("_division_id"), "left")
            .select(
                F.col("id").alias("idcatalogo"),
                F.col("producto").alias("nombre_producto"),
                F.col("division_name").alias("division"),
            )
        )

    return src.dimension("products", build, "catalogo")


def experience_products(src: Sources) -> DataFrame:
    """``(idcatalogo)`` of products whose division marks an experience-type sale."""

    def build() -> DataFrame:
        divisions = src.divisiones.where(text_in("division", EXPERIENCE_DIVISIONS)).select(
            F.col("id").alias("_division_id")
        )
        return src.catalogo.join(divisions, F.col("division") == F.col("_division_id"), "left_semi").select(
            F.col("id").alias("idcatalogo")
        )

    return src.dimension("experience_products", build, "catalogo")


def channel_labels(src: Sources) -> DataFrame:
    """Channel rules resolved to one label per (branch, business code).

    The rule with the lowest priority number wins; labels are lower-cased so
    spelling variants of one channel merge, and a tie at the winning priority
    goes to the alphabetically first label. ``reglas`` counts the rule rows.
    """

    def build() -> DataFrame:
        rules = src.reglas_canal
        return rules.groupBy("idsucursal", "idprosalon").agg(
            F.min(F.struct("prioridad", F.lower("etiqueta").alias("etiqueta"))).alias("_win"),
            F.count(F.lit(1)).alias("reglas"),
        ).select("idsucursal", "idprosalon", F.col("_win.etiqueta").alias("etiqueta"), "reglas")

    return src.dimension("channel_labels", build, "reglas_canal")
