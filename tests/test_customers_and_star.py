"""Duplicate customers, exact scores and the star schema, on made-up rows."""

from __future__ import annotations

import os
import random

import pytest
from builders import DIVISIONS, TYPES, day, money, sources, ts
from pyspark.sql import functions as F

from salesdeck.operators.components import linked_groups
from salesdeck.operators.order_statistics import smallest_at
from salesdeck.plans import registrations, segments, star
from salesdeck.session import job_folder, run_folder
from salesdeck.sources.snapshots import read_published


def test_long_chains_and_a_telephone_that_very_many_share(spark):
    chain = [{"id": 1000 - i, "nombre": "A", "telefono": f"+52 55 0000 {1000 + i // 2}", "email": f" C{(i + 1) // 2}@x.example "} for i in range(300)]
    shared = [{"id": 5000 + i, "nombre": "B", "telefono": "(55) 1234-5678" if i % 2 else "+52 5512345678"} for i in range(400)]
    alone = [{"id": 1, "nombre": "C", "telefono": "12345", "email": "no address"}, {"id": 2, "nombre": "C", "telefono": "12345", "email": "no address"}, {"id": 3, "nombre": "D"}]
    src = sources(spark, clientes_full=chain + shared + alone)
    got = {(r.idgrupo, r.clientes): 0 for r in registrations.duplicate_customers(src).collect()}
    assert set(got) == {(701, 300), (5000, 400)}
    assert registrations.customer_master(src, registrations.master_ids(src)).count() == 2 + 3


def test_groups_match_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    group = {i: i for pair in links for i in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = {i: g for i, g in group.items() if any(a != b and i in (a, b) for a, b in links)}
    assert {r.id: r.grupo for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()} == want
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_master_record_takes_the_latest_contact_data_and_adds_up_history(spark):
    people = [
        {"id": 4, "nombre": "Old", "telefono": "5512345678", "email": "a@x.example", "fecha_ingreso": day("2020-01-01")},
        {"id": 5, "nombre": "New", "apellidos": None, "telefono": "55 1234 5678", "email": "none", "fecha_ingreso": day("2024-01-01")},
        {"id": 6, "nombre": "Undated", "apellidos": "X", "telefono": "+52 5512345678"},
    ]
    sold = [{"id": 1, "idcliente_full": 4, "total": money(5), "fecha_venta": ts("2024-05-01T10:00:00")}, {"id": 2, "idcliente_full": 6}, {"id": 3, "idcliente_full": 99}]
    src = sources(spark, clientes_full=people, ventas=sold, ventas_menudeo=[{"id": 1, "idcliente_full": 5}])
    row = registrations.customer_master(src, registrations.master_ids(src)).collect()
    assert [tuple(r) for r in row] == [(4, 3, "New", None, "55 1234 5678", "a@x.example", 2, money(5), day("2024-05-01"), day("2024-05-01"), 1)]


def test_order_statistics_with_ties(spark):
    rng = random.Random(1)
    values = [rng.choice([1, 1, 1, rng.randrange(-50, 50)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    places = [1, 600, 1200, 1800, 2400, 3000]
    assert smallest_at(df, "v", places) == [sorted(values)[p - 1] for p in places]


def test_equal_purchases_score_alike(spark):
    sold = [{"id": i, "idcliente_full": c, "total": money(t), "fecha_venta": ts(f"2025-01-{d:02}T10:00:00")} for i, (c, t, d) in enumerate([(1, 10, 1), (2, 10, 1), (3, 10, 1), (4, 20, 2), (5, None, 3)])]
    got = {r.idcliente: (r.recencia, r.frecuencia, r.monto) for r in segments.rfm_segments(sources(spark, ventas=sold)).collect()}
    assert got == {1: (1, 1, 2), 2: (1, 1, 2), 3: (1, 1, 2), 4: (4, 1, 5), 5: (5, 1, 1)}
    assert segments.rfm_segments(sources(spark)).count() == 0


@pytest.fixture
def shop(spark):
    return sources(
        spark,
        ventas=[{"id": i, "idcliente_full": c, "idsucursal": b, "fecha_venta": ts("2025-03-01T09:00:00"), "total": money(1)} for i, (c, b) in enumerate([(1, 1), (1, 2), (None, 1), (None, None), (1, 1)])],
        ventas_menudeo=[{"id": 9, "idventa": 0}],
        detalle_venta_menudeo=[{"idventa_menudeo": 9, "idcatalogo": p} for p in (1, 2, None, None)],
        catalogo=[{"id": 1, "producto": "P", "division": 3}],
        divisiones=DIVISIONS,
        catalogos_aux=TYPES,
        clientes_full=[{"id": 1, "nombre": "A"}],
        configuracion_clientes_full=[{"idcliente": 1, "idsucursal": 1, "idtipo": 1}],
    )


def test_every_fact_row_matches_one_row_of_each_dimension(spark, shop):
    root = run_folder(spark, "star_test")
    report = {r.tabla: (r.filas, r.agregadas) for r in star.publish_star(shop, root).collect()}
    assert report == {"hechos_ventas": (5, 0), "hechos_menudeo": (4, 0), "dim_cliente": (4, 3), "dim_producto": (3, 2), "dim_fecha": (1, 1)}
    tables = {t: read_published(spark, f"{root}/{t}") for t in report}
    for name, (key, references) in star.KEYS.items():
        for fact, columns in references.items():
            keys = tables[name].select(*(F.col(k).alias(f"_{k}") for k in key))
            rows = tables[fact].withColumn("fecha_venta", F.to_date("fecha_venta"))
            same = [F.col(c).eqNullSafe(F.col(f"_{k}")) for c, k in zip(columns, key)]
            assert rows.join(keys, same, "inner").count() == rows.count()
    added = tables["dim_cliente"].where("tipo is null").collect()
    assert {r.filtro_tipo_distribuidor for r in added} == {"sin_asignar"} and (None, None) in {(r.idcliente, r.idsucursal) for r in added}


def test_a_failed_check_publishes_nothing(spark, shop):
    root = run_folder(spark, "star_test")
    twice = star.products(shop).union(star.products(shop))
    with pytest.raises(star.BrokenModel, match="dim_producto repeats a key"):
        star.publish_star(shop, root, {"dim_producto": twice})
    assert all(read_published(spark, f"{root}/{t}") is None for t in ("hechos_ventas", "dim_cliente", "dim_producto"))
    assert not any("part-" in f for _, _, files in os.walk(root) for f in files)
    assert os.path.isdir(job_folder(spark, "star_test"))
