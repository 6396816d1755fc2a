"""KPI filters, and a refresh of tables read some other way and published in another format. All rows are made up."""

from __future__ import annotations

import pytest
from builders import DIVISIONS, TYPES, money, sources, ts
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.plans import kpis
from salesdeck.plans.refresh import DATASETS, read_target
from salesdeck.session import job_folder
from salesdeck.sources.tables import Sources


@pytest.fixture(scope="module")
def src(data_root, spark):
    return Sources.parquet(spark, f"{data_root}/sf0.001")


def test_sales_kpi_of_one_branch(spark):
    def sale(i, branch, total, day):
        return {"id": i, "idcliente_full": 1, "idsucursal": branch, "total": money(total), "fecha_venta": ts(day)}

    rows = [sale(1, 1, 10, "2025-01-05"), sale(2, 1, 20, "2025-02-05"), sale(3, 2, 40, "2025-02-06"), sale(4, None, 80, "2025-02-07")]
    made = sources(spark, ventas=rows, catalogos_aux=TYPES, divisiones=DIVISIONS)
    found = kpis.drilldown_year_month(made, where=F.col("idsucursal") == 1).collect()
    assert {(r.anio, r.mes): (r.ventas, r.pedidos) for r in found} == {
        (2025, 1): (money(10), 1),
        (2025, 2): (money(20), 1),
        (2025, None): (money(30), 2),
        (None, None): (money(30), 2),
    }


def test_line_kpi_of_one_division(src):
    every = kpis.drilldown_division_product(src).where("division is not null").collect()
    division = min(r.division for r in every)
    found = kpis.drilldown_division_product(src, where=F.col("division") == division).collect()
    rows = {tuple(r) for r in found if r.division is not None}
    assert rows == {tuple(r) for r in every if r.division == division}
    (total,) = [r for r in found if r.division is None]
    (subtotal,) = [r for r in found if r.division is not None and abs(r.nivel - total.nivel) == 1]
    assert (total.importe, total.unidades, total.pedidos) == (subtotal.importe, subtotal.unidades, subtotal.pedidos)


FILTERED = [
    f for name, f in vars(kpis).items() if getattr(f, "__module__", "") == kpis.__name__ and "where" in f.__annotations__ and not name.startswith("_")
]


@pytest.mark.parametrize("kpi", FILTERED, ids=lambda f: f.__name__)
def test_a_filter_that_keeps_every_row_changes_nothing(src, kpi):
    plain, filtered = kpi(src), kpi(src, where=F.col("idsucursal").isNotNull() | F.col("idsucursal").isNull())
    assert filtered.schema == plain.schema
    assert filtered.exceptAll(plain).isEmpty() and plain.exceptAll(filtered).isEmpty()


def test_refresh_of_given_tables_in_another_format(spark, src):
    audit = {r.tabla: r.filas for r in jobs.refresh_all(spark, src, "orc", {"compression": "zlib"}).collect()}
    assert set(audit) == set(DATASETS)
    for name, rows in audit.items():
        assert read_target(spark, job_folder(spark, "published_orc"), name, "orc").count() == rows
