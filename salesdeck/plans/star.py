"""The star schema behind the dashboard: two fact tables, and dimensions that hold every key the facts use exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.plans.customers import customer_dimension
from salesdeck.plans.dimensions import products
from salesdeck.plans.facts import UNASSIGNED
from salesdeck.plans.sales import commercial_calendar, retail_lines, sales_headers
from salesdeck.session import remove_run_folder
from salesdeck.sources.snapshots import Published, commit, prepare
from salesdeck.sources.tables import Sources

#: Each dimension's key, and the columns of the facts that refer to it.
KEYS = {
    "dim_cliente": (("idcliente", "idsucursal"), {"hechos_ventas": ("idcliente", "idsucursal"), "hechos_menudeo": ("id_distribuidor", "idsucursal")}),
    "dim_producto": (("idcatalogo",), {"hechos_menudeo": ("idcatalogo",)}),
    "dim_fecha": (("fecha",), {"hechos_ventas": ("fecha_venta",), "hechos_menudeo": ("fecha_venta",)}),
}


class BrokenModel(ValueError):
    """A dimension repeats a key, or lacks one that the facts use."""


def _used_keys(facts: dict[str, DataFrame], dimension: DataFrame, name: str) -> DataFrame:
    """The distinct keys of a dimension that facts refer to, nulls included, in the dimension's own types."""
    key, references = KEYS[name]
    used = [facts[f].select(*(F.col(c).cast(dimension.schema[k].dataType).alias(k) for c, k in zip(columns, key))) for f, columns in references.items()]
    return reduce(DataFrame.union, (u.distinct() for u in used)).distinct()


def _missing(used: DataFrame, dimension: DataFrame, key: Sequence[str]) -> DataFrame:
    """Used keys that a dimension lacks; a null is a key like any other."""
    held = dimension.select(*(F.col(k).alias(f"_{k}") for k in key))
    same = reduce(lambda x, y: x & y, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key))
    return used.join(held, same, "left_anti")


def completed(dimension: DataFrame, used: DataFrame, key: Sequence[str], **defaults) -> DataFrame:
    """A dimension with a further row for each used key that it lacks; other columns are null or have the given defaults."""
    added = _missing(used, dimension, key).withColumns({c: F.lit(v) for c, v in defaults.items()})
    return dimension.unionByName(added, allowMissingColumns=True)


def check_keys(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> None:
    """Raise ``BrokenModel`` unless every fact row matches exactly one row of each dimension."""
    for name, dimension in dimensions.items():
        key = KEYS[name][0]
        if not dimension.groupBy(*key).count().where("count > 1").isEmpty():
            raise BrokenModel(f"{name} repeats a key")
        if not _missing(_used_keys(facts, dimension, name), dimension, key).isEmpty():
            raise BrokenModel(f"{name} lacks a key that the facts use")


def publish_star(src: Sources, root: str, dimensions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the five tables from one copy of the sources, check their keys, and only then replace the published ones.

    All five are written first, as versions that readers don't see. If a check fails, they are removed and nothing is
    published. Returns for each table its rows, and how many of them were added for keys that its source lacks.
    ``dimensions`` replaces the rows of some dimensions.
    """
    spark, written = src.spark, {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = prepare(df, f"{root}/{name}", name=name)
        return spark.read.schema(df.schema).parquet(written[name].path)

    try:
        facts = {"hechos_ventas": write("hechos_ventas", sales_headers(src)), "hechos_menudeo": write("hechos_menudeo", retail_lines(src))}
        own = {"dim_cliente": customer_dimension(src), "dim_producto": products(src), "dim_fecha": commercial_calendar(src)} | (dimensions or {})
        full, added = {}, {}
        for name, dimension in own.items():
            defaults = {"filtro_tipo_distribuidor": UNASSIGNED} if name == "dim_cliente" else {}
            whole = completed(dimension, _used_keys(facts, dimension, name), KEYS[name][0], **defaults)
            full[name] = write(name, whole)
            added[name] = written[name].filas - dimension.count()
        check_keys(facts, full)
    except BaseException:
        for table in written.values():
            remove_run_folder(spark, table.path)
        raise
    done: list[Published] = [commit(spark, table) for table in written.values()]
    return spark.createDataFrame([(t.tabla, t.filas, added.get(t.tabla, 0)) for t in done], "tabla string, filas long, agregadas long")
