"""Hand-sized cases for the datasets and KPIs, worked out by hand from their definitions."""

from __future__ import annotations

import datetime as dt

from builders import DIVISIONS, TYPES, day, money, sources, ts

from salesdeck.plans import customers, kpis, sales
from salesdeck.plans.facts import UNASSIGNED


def _customer(cid, nombre="Ana", apellidos="Ruiz", prosalon=None):
    return {"id": cid, "nombre": nombre, "apellidos": apellidos, "idprosalon": prosalon}


def _terms(cid, branch, tipo=1, **extra):
    return {"idcliente": cid, "idsucursal": branch, "idtipo": tipo, **extra}


def test_year_window_boundaries(spark):
    rows = [
        {"id": 1, "fecha_venta": ts("2024-12-31T23:59:59")},
        {"id": 2, "fecha_venta": ts("2025-01-01T00:00:00")},
        {"id": 3, "fecha_venta": ts("2026-12-31T23:59:59")},
        {"id": 4, "fecha_venta": ts("2027-01-01T00:00:00")},
        {"id": 5, "fecha_venta": None},
    ]
    tickets = [{"id": 10 + r["id"], "idventa": r["id"]} for r in rows]
    lines = [{"idventa_menudeo": 10 + r["id"], "idcatalogo": 7, "cantidad": 1, "importe": money(1)} for r in rows]
    src = sources(spark, ventas=rows, ventas_menudeo=tickets, detalle_venta_menudeo=lines)
    assert sorted(r.idventa for r in sales.sales_headers(src).collect()) == [2, 3]
    assert sorted(r.idventa for r in sales.retail_lines(src).collect()) == [2, 3, 4]


def test_sale_type_from_any_line_ignoring_case(spark):
    catalog = [{"id": 1, "division": 3}, {"id": 2, "division": 2}, {"id": 3, "division": 1}]
    src = sources(
        spark,
        ventas=[{"id": 1, "fecha_venta": ts("2025-03-01T10:00:00")}, {"id": 2, "fecha_venta": ts("2025-03-01T10:00:00")}],
        ventas_menudeo=[{"id": 11, "idventa": 1}],
        detalle_venta_menudeo=[{"idventa_menudeo": 11, "idcatalogo": 1}, {"idventa_menudeo": 11, "idcatalogo": 2}],
        catalogo=catalog,
        divisiones=DIVISIONS,
    )
    types = {r.idventa: r.tipo for r in sales.sales_headers(src).collect()}
    assert types == {1: "Experiencias", 2: "Productos"}


def test_missing_ticket_sale_or_product_and_repeated_lines(spark):
    src = sources(
        spark,
        ventas=[{"id": 1, "fecha_venta": ts("2025-05-05T08:00:00"), "idcliente_full": 9, "idsucursal": 2}],
        ventas_menudeo=[{"id": 11, "idventa": 1}, {"id": 12, "idventa": 99}],
        detalle_venta_menudeo=[
            {"idventa_menudeo": 11, "idcatalogo": 1, "importe": money(5)},
            {"idventa_menudeo": 11, "idcatalogo": 1, "importe": money(5)},
            {"idventa_menudeo": 11, "idcatalogo": 404, "importe": money(3)},
            {"idventa_menudeo": 12, "idcatalogo": 1, "importe": money(8)},
            {"idventa_menudeo": 77, "idcatalogo": 1, "importe": money(8)},
        ],
        catalogo=[{"id": 1, "producto": "Tinte", "division": 3}],
        divisiones=DIVISIONS,
        clientes_full=[_customer(9)],
        configuracion_clientes_full=[_terms(9, 1)],
    )
    rows = sales.retail_lines(src).collect()
    assert len(rows) == 3
    unknown = [r for r in rows if r.idcatalogo == 404][0]
    assert unknown.nombre_producto is None and unknown.division is None
    # The customer has terms in branch 1 only, the sale is in branch 2.
    assert {r.nombre_distribuidor for r in rows} == {None}


def test_salon_fanout_repeats_per_branch(spark):
    src = sources(
        spark,
        ventas=[{"id": 1, "fecha_venta": ts("2025-05-05T08:00:00")}],
        ventas_menudeo=[{"id": 11, "idventa": 1, "idcliente_full": 5}, {"id": 12, "idventa": 1, "idcliente_full": None}],
        detalle_venta_menudeo=[{"idventa_menudeo": 11, "importe": money(100)}, {"idventa_menudeo": 12, "importe": money(1)}],
        clientes_full=[_customer(5)],
        configuracion_clientes_full=[_terms(5, 1), _terms(5, 2), _terms(5, 2, cuota=money(3))],
    )
    assert sales.retail_lines(src).count() == 2
    fanout = sales.retail_lines_salon_fanout(src).collect()
    assert sorted(r.importe_precio_publico for r in fanout) == [money(1), money(100), money(100)]


def test_full_name_is_null_when_a_part_is_null(spark):
    src = sources(
        spark,
        clientes_full=[_customer(1, apellidos=None), _customer(2)],
        configuracion_clientes_full=[_terms(1, 1), _terms(2, 1)],
        catalogos_aux=TYPES,
    )
    names = {r.idcliente: r.nombre_cliente for r in customers.customer_dimension(src).collect()}
    assert names == {1: None, 2: "Ana Ruiz"}


def test_first_purchase_ties_and_unpaid_same_instant(spark):
    feb = ts("2025-02-01T09:00:00")
    src = sources(
        spark,
        ventas=[
            {"id": 5, "idcliente_full": 1, "fecha_venta": ts("2025-01-01T09:00:00"), "adeudo": money(10)},
            {"id": 9, "idcliente_full": 1, "fecha_venta": feb, "adeudo": money(0)},
            {"id": 7, "idcliente_full": 1, "fecha_venta": feb, "adeudo": money(0)},
            {"id": 3, "idcliente_full": 2, "fecha_venta": feb, "adeudo": money(4)},
            {"id": 4, "idcliente_full": 2, "fecha_venta": feb, "adeudo": money(0)},
            {"id": 20, "idcliente_full": 3, "fecha_venta": feb, "adeudo": money(10)},
            {"id": 21, "idcliente_full": 3, "fecha_venta": feb, "adeudo": money(-5)},
            {"id": 22, "idcliente_full": 3, "fecha_venta": feb, "adeudo": None},
        ],
        pagos_referenciados=[
            {"idventa": 7, "fecha_autorizacion": ts("2025-03-05T00:00:00")},
            {"idventa": 7, "fecha_autorizacion": ts("2025-03-02T12:00:00")},
            {"idventa": 7, "fecha_autorizacion": None},
        ],
        clientes_full=[_customer(1), _customer(2), _customer(3)],
        configuracion_clientes_full=[_terms(1, 2), _terms(1, 1), _terms(2, 1), _terms(3, 1)],
        catalogos_aux=TYPES,
    )
    first = {r.idcliente: r for r in customers.first_purchase(src).collect()}
    assert set(first) == {1, 2}
    assert (first[1].idventa, first[1].primer_compra, first[1].fecha_pago, first[1].idsucursal) == (
        7,
        day("2025-02-01"),
        day("2025-03-02"),
        1,
    )
    assert first[2].idventa == 3 and first[2].fecha_pago is None
    paid_only = {r.idcliente: r.idventa for r in customers.first_purchase(src, require_paid=True).collect()}
    assert paid_only == {1: 7, 2: 4}
    dim = {(r.idcliente, r.idsucursal): r.fecha_pago_primer_compra for r in customers.customer_dimension(src).collect()}
    assert dim[(3, 1)] is None


def test_salon_types_and_unknown_types_are_excluded(spark):
    src = sources(
        spark,
        clientes_full=[_customer(i) for i in range(1, 6)],
        configuracion_clientes_full=[_terms(1, 1, 2), _terms(2, 1, 3), _terms(3, 1, None), _terms(4, 1, 99), _terms(5, 1, 1)],
        catalogos_aux=TYPES,
    )
    assert [r.idcliente for r in customers.customer_dimension(src).collect()] == [5]
    assert [r.idcliente for r in customers.customer_profile(src).collect()] == [5]


def test_director_counts_for_the_directors_own_branch(spark):
    src = sources(
        spark,
        configuracion_clientes_full=[_terms(1, 1, iddirector=50), _terms(1, 2)],
        personal=[{"id": 50, "rol": "director", "nombre": "Dir", "apellidos": "Uno", "idsucursal": 2}],
    )
    got = {r.idsucursal: r.director for r in customers.staff_assignment(src).collect()}
    assert got == {1: None, 2: "Dir Uno"}


def test_branch_three_and_channel_rules(spark):
    src = sources(
        spark,
        clientes_full=[_customer(1, prosalon=100), _customer(2, prosalon=None), _customer(3, prosalon=100)],
        configuracion_clientes_full=[_terms(1, 1), _terms(2, 1), _terms(3, 3)],
        catalogos_aux=TYPES,
        reglas_canal=[
            {"prioridad": 2, "idsucursal": 1, "idprosalon": 100, "etiqueta": "Ventas_directas"},
            {"prioridad": 1, "idsucursal": 1, "idprosalon": 100, "etiqueta": "pruebas"},
        ],
    )
    rows = {r.idcliente: (r.empresa, r.filtro_tipo_distribuidor) for r in customers.customer_dimension(src).collect()}
    assert rows == {1: ("AVN", "pruebas"), 2: ("AVN", "distribuidor"), 3: (None, "distribuidor")}
    labels = customers.channel_classification(src).collect()
    assert [(r.etiqueta, r.reglas) for r in labels] == [("pruebas", 2)]


def test_growth_after_an_empty_month(spark):
    src = sources(
        spark,
        ventas=[
            {"id": 1, "fecha_venta": ts("2025-01-10T10:00:00"), "total": money(100)},
            {"id": 2, "fecha_venta": ts("2025-03-10T10:00:00"), "total": money(50)},
        ],
    )
    rows = {r.mes: r for r in kpis.sales_growth_monthly(src).collect()}
    assert len(rows) == 24
    assert rows[dt.date(2025, 2, 1)].crecimiento == -1.0
    assert rows[dt.date(2025, 3, 1)].crecimiento is None
    assert rows[dt.date(2025, 1, 1)].ventas_anterior is None


def test_average_ticket_counts_orders_not_lines(spark):
    src = sources(
        spark,
        ventas=[
            {"id": 1, "fecha_venta": ts("2025-01-10T10:00:00"), "total": money(90)},
            {"id": 2, "fecha_venta": ts("2025-01-11T10:00:00"), "total": money(10)},
        ],
        ventas_menudeo=[{"id": 11, "idventa": 1}, {"id": 12, "idventa": 2}],
        detalle_venta_menudeo=[{"idventa_menudeo": 11}] * 3 + [{"idventa_menudeo": 12}],
    )
    (row,) = kpis.average_ticket(src).collect()
    assert (row.canal, row.pedidos, row.ticket_promedio) == (UNASSIGNED, 2, 50.0)
    (cat,) = kpis.category_performance(src).collect()
    assert (cat.lineas, cat.pedidos) == (4, 2)


def test_drilldown_tells_null_keys_from_subtotals(spark):
    catalog = [{"id": 1, "division": 3}]
    src = sources(
        spark,
        ventas=[{"id": 1, "fecha_venta": ts("2025-05-05T08:00:00")}],
        ventas_menudeo=[{"id": 11, "idventa": 1}],
        detalle_venta_menudeo=[
            {"idventa_menudeo": 11, "idcatalogo": 1, "importe": money(5), "cantidad": 1},
            {"idventa_menudeo": 11, "idcatalogo": None, "importe": money(2), "cantidad": 2},
        ],
        catalogo=catalog,
        divisiones=DIVISIONS,
    )
    rows = {(r.division, r.idcatalogo, r.nivel): (r.importe, r.pedidos) for r in kpis.drilldown_division_product(src).collect()}
    assert rows == {
        ("Color", 1, 0): (money(5), 1),
        (None, None, 0): (money(2), 1),
        ("Color", None, 1): (money(5), 1),
        (None, None, 1): (money(2), 1),
        (None, None, 2): (money(7), 1),
    }


def test_affinity_pairs_exact_when_tickets_split_into_blocks(spark):
    from itertools import combinations

    from salesdeck.plans import analytics

    tickets = {11: [1, 2, 3, 4, 5, 6, 7], 12: [1, 2, 2, 3], 13: [5, 6], 14: [7], 15: [2, 3, 9, None]}
    lines = [{"idventa_menudeo": t, "idcatalogo": p} for t, ps in tickets.items() for p in ps]
    src = sources(
        spark,
        ventas=[{"id": 1, "fecha_venta": ts("2025-05-05T08:00:00")}],
        ventas_menudeo=[{"id": t, "idventa": 1} for t in tickets],
        detalle_venta_menudeo=lines,
    )
    expected = {}
    for ps in tickets.values():
        for a, b in combinations(sorted({p for p in ps if p is not None}), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    for block in (2, 3, 1000):
        got = {(r.producto_a, r.producto_b): r.tickets_juntos for r in analytics.product_affinity_pairs(src, 1000, block).collect()}
        assert got == expected
    top = analytics.product_affinity_pairs(src, 2, 2).collect()
    assert [(r.posicion, r.producto_a, r.producto_b, r.tickets_juntos) for r in top] == [(1, 2, 3, 3), (2, 1, 2, 2)]


def test_tasks_that_pair_products_grow_in_number_with_the_lines(spark, monkeypatch):
    from salesdeck.plans import analytics

    monkeypatch.setattr(analytics, "LINES_PER_TASK", 2)
    lines = [{"idventa_menudeo": 11, "idcatalogo": p} for p in range(12)]
    src = sources(spark, ventas=[{"id": 1, "fecha_venta": ts("2025-01-01T10:00:00")}], ventas_menudeo=[{"id": 11, "idventa": 1}], detalle_venta_menudeo=lines)
    found = analytics.product_affinity_pairs(src)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [idventa_menudeo") >= 2 and ", 7" in plan
    assert found.count() == 66


def test_sorted_export_orders_newest_first_with_ties_resolved(spark):
    src = sources(
        spark,
        ventas=[
            {"id": 1, "fecha_venta": ts("2025-01-01T10:00:00")},
            {"id": 2, "fecha_venta": ts("2025-03-01T10:00:00")},
        ],
        ventas_menudeo=[{"id": 11, "idventa": 1}, {"id": 12, "idventa": 2}],
        detalle_venta_menudeo=[{"idventa_menudeo": 11, "idcatalogo": 5}, {"idventa_menudeo": 12, "idcatalogo": 4}, {"idventa_menudeo": 12, "idcatalogo": 3}],
    )
    rows = sales.retail_lines(src, sort=True).collect()
    assert [(r.idventa, r.idcatalogo) for r in rows] == [(2, 3), (2, 4), (1, 5)]


def test_sources_conform_names_types_and_the_discount_column(spark):
    from salesdeck.sources.tables import Sources

    # Column names as an operational database might return them, made up for the test.
    raw = spark.createDataFrame(
        [(7, 1, "10.5", "1", "2", 1, 1, 3, 4, 5)],
        "IdCliente long, IdSucursal long, Cuota_Inicial string, Cuota string, `Descuento_%` string, "
        "IdTipo int, IdNivel int, IdDirector long, IdEjecutivo long, IdCoordinador long",
    )
    terms = Sources.of({"configuracion_clientes_full": raw}).configuracion_clientes_full
    assert terms.columns[:5] == ["idcliente", "idsucursal", "cuota_inicial", "cuota", "descuento_pct"]
    row = terms.first()
    assert (row.idsucursal, row.cuota_inicial, row.descuento_pct) == (1, money("10.5"), money(2))
    assert dict(terms.dtypes)["idsucursal"] == "int"
