"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import pytest
from builders import DIVISIONS, TYPES, money, sources, ts

from salesdeck.plans import analytics


def _sale(i, customer, branch, total, day="2025-03-01"):
    return {"id": i, "idcliente_full": customer, "idsucursal": branch, "total": money(total), "fecha_venta": ts(day)}


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 1 buys online, customer 2 is a test account, customers 3 and 4 are not in the customer dimension."""
    lines = [(1, 10, 30), (1, 20, 10), (2, 20, 60), (3, 10, 500), (4, 10, 7), (5, 99, 0)]
    return sources(
        spark,
        ventas=[
            _sale(1, 1, 1, 40),
            _sale(2, 1, 1, 60),
            _sale(3, 2, 1, 500),
            _sale(4, 3, 1, 100),
            _sale(5, 4, None, 5),
            _sale(6, None, 1, 900),
            _sale(7, 3, 1, 900, "2024-12-31"),
        ],
        ventas_menudeo=[{"id": i, "idventa": i} for i in range(1, 8)],
        detalle_venta_menudeo=[{"idventa_menudeo": t, "idcatalogo": p, "cantidad": 1, "importe": money(m)} for t, p, m in lines],
        catalogo=[{"id": 10, "division": 1}, {"id": 20, "division": 3}],
        clientes_full=[{"id": i, "nombre": n, "apellidos": "Made Up", "idprosalon": 70 + i} for i, n in ((1, "Ana"), (2, "Test"))],
        configuracion_clientes_full=[{"idcliente": i, "idsucursal": 1, "idtipo": 1} for i in (1, 2)],
        reglas_canal=[
            {"prioridad": 1, "idsucursal": 1, "idprosalon": 71, "etiqueta": "ecommerce"},
            {"prioridad": 2, "idsucursal": 1, "idprosalon": 72, "etiqueta": "pruebas"},
        ],
        catalogos_aux=TYPES,
        divisiones=DIVISIONS,
    )


def test_distributor_ranking(shop):
    found = {tuple(r) for r in analytics.distributor_ranking(shop).collect()}
    assert found == {
        (1, 1, 1, "Ana Made Up", "ecommerce", money(100), 2),  # a tie goes to the lower customer id
        (1, 2, 3, None, "sin_asignar", money(100), 1),
        (None, 1, 4, None, "sin_asignar", money(5), 1),
    }


def test_division_mix_by_channel(shop):
    found = {tuple(r) for r in analytics.division_mix_by_channel(shop).collect()}
    assert found == {
        ("ecommerce", "Experiencias", money(30), 1, 0.3),
        ("ecommerce", "Color", money(70), 2, 0.7),
        ("sin_asignar", "Experiencias", money(7), 1, 1.0),
        ("sin_asignar", None, money(0), 1, 0.0),
    }
