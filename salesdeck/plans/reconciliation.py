"""Comparing sales with their payments, and one refresh with the next.

Each comparison reads both sides once and combines them by sale; what moved
between months or branches is told apart from what was added or corrected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.expressions import month_start
from salesdeck.sources.tables import Sources


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(28,2)")


def payment_reconciliation(src: Sources) -> DataFrame:
    """What each sale says was paid (``cobrado``) against its authorized payments (``autorizado``).

    A payment row recorded repeatedly counts once. Payments without a known
    sale have their own rows (``existe`` false), a null sale id included.
    """
    authorized = F.col("fecha_autorizacion").isNotNull()
    payments = (
        src.pagos_referenciados.distinct()
        .groupBy(F.col("idventa").alias("_sale"))
        .agg(F.count(F.when(authorized, 1)).alias("_count"), F.sum(F.when(authorized, F.col("monto"))).alias("_amount"))
    )
    sales = src.ventas.select("id", (F.col("total") - F.col("adeudo")).cast("decimal(28,2)").alias("cobrado"))
    both = sales.join(payments, F.col("id") == F.col("_sale"), "full")
    return both.select(
        F.coalesce("id", "_sale").alias("idventa"),
        F.col("id").isNotNull().alias("existe"),
        "cobrado",
        F.coalesce("_count", F.lit(0)).cast("long").alias("pagos"),
        _money(F.col("_amount")).alias("autorizado"),
    ).withColumn("diferencia", (F.col("autorizado") - F.col("cobrado")).cast("decimal(28,2)"))


def sales_restatement(earlier: Sources, current: Sources) -> DataFrame:
    """How the sales of each month and branch changed from an earlier refresh to the current one.

    ``ventas_antes + agregadas - eliminadas + movidas + corregidas`` is
    ``ventas_ahora`` in every row. Missing months and branches are cells too.
    """

    def side(src: Sources, name: str) -> DataFrame:
        cell = F.struct(month_start("fecha_venta").alias("mes"), "idsucursal")
        return src.ventas.select("id", cell.alias(f"{name}_cell"), _money(F.col("total")).alias(name))

    both = side(earlier, "was").join(side(current, "now"), "id", "full")
    was, now = F.col("was"), F.col("now")
    gone, new = now.isNull(), was.isNull()
    stayed = ~gone & ~new & F.col("was_cell").eqNullSafe(F.col("now_cell"))
    moved = ~gone & ~new & ~stayed

    def entry(cell: str, **measures: Column) -> Column:
        names = ("ventas_antes", "ventas_ahora", "agregadas", "eliminadas", "movidas", "corregidas")
        return F.struct(F.col(cell).alias("cell"), *[_money(measures.get(n, F.lit(None))).alias(n) for n in names])

    left = entry(
        "was_cell",
        ventas_antes=was,
        eliminadas=F.when(gone, was),
        movidas=F.when(moved, -was),
        corregidas=F.when(stayed, now - was),
    )
    right = entry("now_cell", ventas_ahora=now, agregadas=F.when(new, now), movidas=F.when(moved, now))
    entries = both.select(F.explode(F.array_compact(F.array(F.when(~new, left), F.when(~gone, right)))).alias("e")).select("e.*")
    measures = [c for c in entries.columns if c != "cell"]
    return entries.groupBy("cell.mes", "cell.idsucursal").agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in measures])


HASHES = ("_h1", "_h2")


def _hashes(rows: DataFrame, *tag: str) -> list[Column]:
    """Two independent hashes of each row. Hashing skips nulls, so their places are hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in rows.columns])
    return [F.xxhash64(F.lit(h), *map(F.lit, tag), nulls, *rows.columns).alias(h) for h in HASHES]


def _contents(src: Sources) -> DataFrame:
    """Sums of hashes over the rows that make up each sale: the sale itself, its tickets, their lines, its payments.

    Equal sums of both hashes mean equal rows, equally often. Lines are summed per ticket before they
    meet the sales, so no line is shuffled whole.
    """

    def summed(table: str, key: str) -> DataFrame:
        rows = src[table]
        short = [F.shiftright(h, 24).alias(n) for h, n in zip(_hashes(rows, table), HASHES)]  # sums of millions of rows stay in range
        return rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_sale"), *short)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_sale").agg(*[F.sum(h).alias(h) for h in HASHES])

    tickets = src.ventas_menudeo.select(F.col("id").alias("_ticket"), F.col("idventa").alias("_of")).distinct()
    lines = total(summed("detalle_venta_menudeo", "idventa_menudeo")).join(tickets, F.col("_sale") == F.col("_ticket"))
    lines = lines.where("_of is not null").select(F.col("_of").alias("_sale"), *HASHES)
    return reduce(DataFrame.unionAll, [summed("ventas", "id"), summed("ventas_menudeo", "idventa"), summed("pagos_referenciados", "idventa"), lines])


def differing_rows(was: DataFrame, now: DataFrame) -> DataFrame:
    """Rows that two tables of the same columns do not hold equally often; ``_n`` is by how many more ``now`` has."""
    rows = was.withColumn("_n", F.lit(-1)).unionByName(now.withColumn("_n", F.lit(1)))
    return rows.groupBy(*was.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def count_differences(was: DataFrame, now: DataFrame) -> tuple[int, int]:
    """How many rows ``was`` holds more often than ``now``, and how many ``now`` holds more often.

    Rows are compared by two hashes of all their columns, 128 bits in all, and only these are shuffled.
    """
    both = was.withColumn("_n", F.lit(-1)).unionByName(now.withColumn("_n", F.lit(1)))
    rows = both.select(*_hashes(was), "_n")
    found = rows.groupBy(*HASHES).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    gone, new = found.agg(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.sum(F.greatest("_n", F.lit(0)))).first()
    return gone or 0, new or 0


def row_sums(rows: DataFrame) -> DataFrame:
    """One row that stands for all rows of a table, in any order: their count, and sums of both halves of two hashes of each."""
    halves = [part.alias(f"{h}{k}") for h in HASHES for k, part in enumerate((F.shiftright(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF)))]
    hashed = rows.select(*_hashes(rows)).select(*halves)
    return hashed.agg(F.count(F.lit(1)).alias("filas"), *[F.sum(c).alias(c) for c in hashed.columns])


def changed_sales(earlier: Sources, current: Sources) -> DataFrame:
    """``idventa`` of sales whose own row, tickets, lines or payments differ between two snapshots.

    Equal rows are counted in both snapshots, so a row held twice instead of
    once is a change, while the order of rows is not.
    """

    was = _contents(earlier).select("_sale", *[(-F.col(h)).alias(h) for h in HASHES])
    sums = was.unionAll(_contents(current)).groupBy(F.col("_sale").alias("idventa")).agg(*[F.sum(h).alias(h) for h in HASHES])
    changed = sums.where(" or ".join(f"{h} <> 0" for h in HASHES)).select("idventa")
    known = earlier.ventas.select("id").union(current.ventas.select("id"))
    return changed.join(known, F.col("idventa") == F.col("id"), "left_semi")
