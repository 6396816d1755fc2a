"""Updates recompute only what changed sources affect, and leave what a full build gives. All rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import DIVISIONS, TYPES, money, sources, ts

import comparing
from salesdeck import jobs
from salesdeck.plans import incremental
from salesdeck.plans.reconciliation import differing_rows
from salesdeck.session import job_folder
from salesdeck.sources.snapshots import publish, published_base, read_published

SALES = [{"id": i, "fecha_venta": ts(f"2025-0{i}-01T10:00:00"), "idcliente_full": 10 + i % 2, "idsucursal": 1, "adeudo": money(0)} for i in range(1, 7)]
TABLES = {
    "ventas": SALES,
    "ventas_menudeo": [{"id": 100 + i, "idventa": i} for i in range(1, 7)],
    "detalle_venta_menudeo": [{"idventa_menudeo": 100 + i, "idcatalogo": i % 3, "cantidad": 1} for i in range(1, 7)],
    "pagos_referenciados": [{"idventa": i, "fecha_autorizacion": ts("2025-08-01T00:00:00")} for i in range(1, 7)],
    "catalogo": [{"id": i, "producto": f"P{i}", "division": 3} for i in range(3)],
    "divisiones": DIVISIONS,
    "catalogos_aux": [*TYPES, {"dominio": "municipio", "id": 7, "nombre": "Norte"}, {"dominio": "municipio", "id": 8, "nombre": "Sur"}],
    "clientes_full": [{"id": 10, "nombre": "A", "apellidos": "B", "idprosalon": 1, "idmunicipio": 7}, {"id": 11, "nombre": "C", "apellidos": "D", "idprosalon": 2, "idmunicipio": 8}],
    "configuracion_clientes_full": [{"idcliente": 10, "idsucursal": 1, "idtipo": 1, "iddirector": 50}, {"idcliente": 11, "idsucursal": 1, "idtipo": 1, "iddirector": 51}],
    "personal": [{"id": 50, "rol": "director", "nombre": "E", "apellidos": "F", "idsucursal": 1}, {"id": 51, "rol": "director", "nombre": "G", "apellidos": "H", "idsucursal": 1}],
    "reglas_canal": [{"prioridad": 1, "idsucursal": 1, "idprosalon": 2, "etiqueta": "ecommerce"}],
}


def _with(table: str, place: int, **values) -> dict:
    """The tables with one row changed."""
    rows = [dict(r) for r in TABLES[table]]
    rows[place].update(values)
    return {**TABLES, table: rows}


CASES = [
    ("sales_headers", _with("pagos_referenciados", 2, fecha_autorizacion=ts("2025-07-01T00:00:00")), {3}),
    ("sales_headers", _with("catalogo", 1, division=1), {1, 4}),
    ("sales_headers", {**TABLES, "ventas": SALES[1:]}, {1}),
    ("retail_lines", _with("catalogo", 2, producto="new name"), {2, 5}),
    ("retail_lines", _with("clientes_full", 0, nombre="Z"), {2, 4, 6}),
    ("retail_lines", _with("ventas_menudeo", 0, idventa=2), {1, 2}),
    ("first_purchase", _with("ventas", 0, adeudo=money(5)), {11}),
    ("customer_dimension", _with("reglas_canal", 0, etiqueta="pruebas"), {11}),
    ("customer_dimension", _with("personal", 0, nombre="Z"), {10}),
    ("customer_dimension", _with("catalogos_aux", 5, nombre="Sureste"), {11}),
    ("customer_dimension", _with("configuracion_clientes_full", 0, idtipo=2), {10}),
]


@pytest.mark.parametrize("name, tables, keys", CASES, ids=[f"{c[0]}-{i}" for i, c in enumerate(CASES)])
def test_only_affected_keys_are_recomputed(spark, name, tables, keys):
    earlier, current = sources(spark, **TABLES), sources(spark, **tables)
    spec, target = incremental.DATASETS[name], os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)
    assert {r[0] for r in spec.affected(earlier, current).collect()} == keys
    publish(spec.build(earlier), target)
    done = incremental.update_published(name, earlier, current, target)
    assert done.recalculadas == len(keys) and done.retiradas > 0
    assert done.filas_antes - done.retiradas + done.agregadas == done.filas_ahora == spec.build(current).count()
    assert differing_rows(spec.build(current), read_published(spark, target)).isEmpty()
    again = incremental.update_published(name, earlier, current, target)
    assert (again.retiradas, again.agregadas) == (0, 0)


def test_merges_go_on_from_the_copy_behind_the_published_version(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "headers")
    folder = job_folder(spark, "merge_sources")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    incremental.merge_published(spark, "sales_headers", sources(spark, **TABLES), target)
    first = published_base(spark, target)
    incremental.merge_published(spark, "sales_headers", sources(spark, **TABLES), target)
    assert published_base(spark, target) == first
    changed = sources(spark, **_with("pagos_referenciados", 2, fecha_autorizacion=ts("2025-07-01T00:00:00")))
    rows = incremental.merge_published(spark, "sales_headers", changed, target)
    assert differing_rows(incremental.DATASETS["sales_headers"].build(changed), rows).isEmpty()
    # The second run found nothing new and removed its copy of the sources.
    assert set(os.listdir(folder)) - before == {os.path.basename(first), os.path.basename(published_base(spark, target))} and first != published_base(spark, target)


def test_refresh_from_the_earlier_tables_gives_today_s_datasets(spark, data_root):
    source_dir = os.path.join(data_root, "odd")
    report = {r.tabla: r for r in jobs.incremental_refresh(spark, source_dir).collect()}
    for name, spec in incremental.DATASETS.items():
        rows = read_published(spark, f"{job_folder(spark, 'incremental')}/{name}")
        only_published, only_built = comparing.diff(comparing.spark_rows(rows), comparing.spark_rows(spec.build(jobs._src(spark, source_dir))))
        assert not only_published and not only_built
        done = report[name]
        assert done.filas_antes - done.retiradas + done.agregadas == done.filas_ahora == rows.count()
