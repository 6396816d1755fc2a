"""Bringing published datasets up to date by recomputing only what changed sources affect.

Two copies of the sources are compared: the one that a published dataset was built from and the current one. Every
changed row is traced to the keys (sales or customers) whose rows it can alter. The dataset is then built with its usual
function, over the parts of the sources that belong to those keys, and replaces their rows in the published table; all
other rows are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.plans import customers, sales
from salesdeck.plans.dimensions import channel_labels, experience_products, products
from salesdeck.plans.merge import merge_into
from salesdeck.plans.reconciliation import changed_sales, count_differences, differing_rows
from salesdeck.plans.refresh import stage_sources
from salesdeck.session import remove_run_folder, run_folder
from salesdeck.sources.snapshots import publish, published_base, read_published
from salesdeck.sources.tables import Sources


def _differing(earlier: Sources, current: Sources, table: str, *columns: str) -> DataFrame:
    """Rows of a source table that changed in any of the columns (default: all), as they were and as they are."""
    return differing_rows(*(s[table].select(*columns or s[table].columns) for s in (earlier, current)))


def _all_of(keys: Iterable[DataFrame], name: str) -> DataFrame:
    """The distinct keys of several one-column tables, without nulls."""
    return reduce(DataFrame.union, keys).toDF(name).where(F.col(name).isNotNull()).distinct()


def _sales_with_products(src: Sources, changed: DataFrame) -> list[DataFrame]:
    """Sales that have a line of the given products; lines are only read if there are any."""
    if changed.isEmpty():
        return []
    lines = src.detalle_venta_menudeo.join(changed.select("idcatalogo").distinct(), "idcatalogo", "left_semi")
    return [src.ventas_menudeo.join(lines, F.col("id") == F.col("idventa_menudeo"), "left_semi").select("idventa")]


def sales_with_changed_headers(earlier: Sources, current: Sources, changed: DataFrame | None = None) -> DataFrame:
    """``idventa`` of sales whose own row, tickets, lines or payments changed, or a product's being an experience."""
    kinds = differing_rows(experience_products(earlier), experience_products(current))
    return _all_of([changed or changed_sales(earlier, current), *_sales_with_products(current, kinds)], "idventa")


def sales_with_changed_lines(earlier: Sources, current: Sources, changed: DataFrame | None = None) -> DataFrame:
    """``idventa`` of sales whose retail lines can have changed, the names of products and distributors included."""
    found = [changed or changed_sales(earlier, current), *_sales_with_products(current, differing_rows(products(earlier), products(current)))]
    names = differing_rows(sales.distributor_names(earlier), sales.distributor_names(current))
    if not names.isEmpty():
        same = (F.col("idcliente_full") == F.col("id_distribuidor")) & current.ventas["idsucursal"].eqNullSafe(names["idsucursal"])
        found.append(current.ventas.join(names, same, "left_semi").select("id"))
    return _all_of(found, "idventa")


def customers_with_changed_first_purchase(earlier: Sources, current: Sources, changed: DataFrame | None = None) -> DataFrame:
    """``idcliente`` of customers with a changed sale or payment, name or terms."""
    changed = changed or changed_sales(earlier, current)
    buyers = [s.ventas.join(changed, F.col("id") == F.col("idventa"), "left_semi").select("idcliente_full") for s in (earlier, current)]
    terms = differing_rows(*(customers.qualifying_terms(s).select("idcliente", "idsucursal") for s in (earlier, current)))
    names = _differing(earlier, current, "clientes_full", "id", "nombre", "apellidos")
    return _all_of([*buyers, terms.select("idcliente"), names.select("id")], "idcliente")


def customers_with_changed_attributes(earlier: Sources, current: Sources, changed: DataFrame | None = None) -> DataFrame:
    """``idcliente`` of customers whose own row, terms or sales changed, or a code, staff member or rule that applies to them."""
    found = [
        _differing(earlier, current, "clientes_full").select("id"),
        _differing(earlier, current, "configuracion_clientes_full").select("idcliente"),
        _differing(earlier, current, "ventas", "id", "idcliente_full", "idsucursal", "adeudo", "fecha_venta").select("idcliente_full"),
    ]
    people, terms = current.clientes_full, current.configuracion_clientes_full
    codes = _differing(earlier, current, "catalogos_aux").select(F.col("dominio").alias("_domain"), F.col("id").alias("_code")).distinct()
    if not codes.isEmpty():
        uses = {"municipio": "idmunicipio", "estado": "idestado", "pais": "idpais", "zona_ps": "idzonaps"}
        pairs = [*uses.items(), ("region", "idregion"), ("region", "idmunicipio")]
        used = F.explode(F.array(*(F.struct(F.lit(d).alias("domain"), F.col(c).alias("code")) for d, c in pairs)))
        by_code = people.select("id", used.alias("_u"))
        found.append(by_code.join(codes, (F.col("_u.domain") == F.col("_domain")) & (F.col("_u.code") == F.col("_code")), "left_semi").select("id"))
        types = codes.where(F.col("_domain") == "tipo_cliente")
        found.append(terms.join(types, F.col("idtipo") == F.col("_code"), "left_semi").select("idcliente"))
    staff = _differing(earlier, current, "personal").select(F.col("id").alias("_staff")).distinct()
    if not staff.isEmpty():
        named = terms.select("idcliente", F.explode(F.array("iddirector", "idejecutivo", "idcoordinador")).alias("_named"))
        found.append(named.join(staff, F.col("_named") == F.col("_staff"), "left_semi").select("idcliente"))
    rules = differing_rows(*(channel_labels(s).select("idsucursal", "idprosalon", "etiqueta") for s in (earlier, current)))
    if not rules.isEmpty():
        coded = terms.select("idcliente", "idsucursal").join(people.select(F.col("id").alias("idcliente"), "idprosalon"), "idcliente")
        found.append(coded.join(rules, ["idsucursal", "idprosalon"], "left_semi").select("idcliente"))
    return _all_of(found, "idcliente")


def _only_sales(src: Sources, keys: DataFrame) -> Sources:
    """The sources with the given sales alone, and what belongs to them."""
    tickets = src.ventas_menudeo.join(keys, "idventa", "left_semi")
    lines = src.detalle_venta_menudeo.join(tickets.select(F.col("id").alias("idventa_menudeo")), "idventa_menudeo", "left_semi")
    return src.replace(
        ventas=src.ventas.join(keys, F.col("id") == F.col("idventa"), "left_semi"),
        ventas_menudeo=tickets.select(*src.ventas_menudeo.columns),
        detalle_venta_menudeo=lines.select(*src.detalle_venta_menudeo.columns),
        pagos_referenciados=src.pagos_referenciados.join(keys, "idventa", "left_semi"),
    )


def _only_customers(src: Sources, keys: DataFrame) -> Sources:
    """The sources with the given customers alone, their terms and their sales."""
    return src.replace(
        ventas=src.ventas.join(keys, F.col("idcliente_full") == F.col("idcliente"), "left_semi"),
        clientes_full=src.clientes_full.join(keys, F.col("id") == F.col("idcliente"), "left_semi"),
        configuracion_clientes_full=src.configuracion_clientes_full.join(keys, "idcliente", "left_semi"),
    )


@dataclass(frozen=True)
class Maintained:
    """How a dataset is built, from which tables, and how changes reach it: the keys they affect (of two copies of the sources and, if known, their changed sales), and the sources of some keys."""

    build: Callable[[Sources], DataFrame]
    tables: tuple[str, ...]
    keys: tuple[str, ...]
    affected: Callable[..., DataFrame]
    only: Callable[[Sources, DataFrame], Sources]


SALES = ("ventas", "ventas_menudeo", "detalle_venta_menudeo", "pagos_referenciados", "catalogo", "divisiones")
CUSTOMERS = ("clientes_full", "configuracion_clientes_full", "catalogos_aux")
DATASETS = {
    "sales_headers": Maintained(sales.sales_headers, SALES, ("idventa",), sales_with_changed_headers, _only_sales),
    "retail_lines": Maintained(sales.retail_lines, (*SALES, *CUSTOMERS), ("idventa",), sales_with_changed_lines, _only_sales),
    "first_purchase": Maintained(customers.first_purchase, (*SALES, *CUSTOMERS), ("idcliente",), customers_with_changed_first_purchase, _only_customers),
    "customer_dimension": Maintained(
        customers.customer_dimension, ("ventas", *CUSTOMERS, "personal", "reglas_canal"), ("idcliente", "idsucursal"), customers_with_changed_attributes, _only_customers
    ),
}


@dataclass(frozen=True)
class Change:
    """Rows of a dataset before and after an update, how many went and came, and how many keys were recomputed."""

    tabla: str
    filas_antes: int
    filas_ahora: int
    retiradas: int
    agregadas: int
    recalculadas: int


def update_published(name: str, earlier: Sources, current: Sources, target: str, base: str | None = None, changed: DataFrame | None = None) -> Change:
    """Bring the dataset ``name``, published at ``target`` from ``earlier``, to what ``current`` gives.

    Only rows of affected keys are built. If none of them differs from the published ones, the table stays as it is.
    ``base`` is put on record as the copy of the sources behind a new version. A stopped update changes nothing.
    ``changed`` holds the result of ``changed_sales``, for callers that update several datasets.
    """
    spark, spec, folder = current.spark, DATASETS[name], run_folder(current.spark, "update")
    published = read_published(spark, target)
    try:
        spec.affected(earlier, current, changed).write.parquet(f"{folder}/keys")
        keys = spark.read.parquet(f"{folder}/keys")
        rebuilt = spec.build(spec.only(current, keys))
        rebuilt.write.parquet(f"{folder}/rows")
        rebuilt = spark.read.schema(rebuilt.schema).parquet(f"{folder}/rows")
        gone, new = count_differences(published.join(keys, keys.columns, "left_semi").select(*rebuilt.columns), rebuilt)
        before = published.count()
        if gone or new:
            kept = published.join(keys, keys.columns, "left_anti").select(*rebuilt.columns)
            publish(kept.unionByName(rebuilt), target, name=name, base=base)
        return Change(name, before, before - gone + new, gone, new, keys.count())
    finally:
        remove_run_folder(spark, folder)


def merge_published(spark: SparkSession, name: str, src: Sources, target: str) -> DataFrame:
    """Keep a published dataset current, from run to run, and return its rows.

    Every run copies the source tables once. If the published version names the copy that it was built from, only keys
    affected by the changes since are recomputed; else the whole dataset is built and compared. The copy is kept if a new
    version is based on it. Copies of earlier versions are left to the retention of the shared folder.
    """
    spec, stage, kept = DATASETS[name], run_folder(spark, "merge_sources"), False
    try:
        _, staged = stage_sources(src, stage, spec.tables)
        base = published_base(spark, target)
        if base is None:
            merge_into(spec.build(staged), target, spec.keys, name=name, base=stage)
        else:
            update_published(name, Sources.parquet(spark, base, spec.tables, suffix=""), staged, target, base=stage)
        kept = published_base(spark, target) == stage
    finally:
        if not kept:
            remove_run_folder(spark, stage)
    return read_published(spark, target)
