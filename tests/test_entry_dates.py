"""Late entries are told from their id neighbours, whatever single dates say."""

from __future__ import annotations

import datetime as dt
import os

from builders import money, sources

from salesdeck.plans import analytics
from salesdeck.sources.tables import Sources


def test_one_early_id_dated_far_ahead_marks_nothing_after_it(spark):
    start = dt.datetime(2025, 1, 1, 10)
    rows = [{"id": i, "fecha_venta": start + dt.timedelta(hours=i), "idsucursal": 1, "total": money(1)} for i in range(1000)]
    rows[3]["fecha_venta"] = dt.datetime(2026, 12, 1)
    rows[700]["fecha_venta"] = dt.datetime(2024, 12, 30) + dt.timedelta(days=2)  # about a month before its neighbours
    rows[900]["fecha_venta"] = None
    late = analytics.late_entry_sales(sources(spark, ventas=rows), days=25).collect()
    assert [(r.idsucursal, r.mes, r.ventas) for r in late] == [(1, dt.date(2025, 1, 1), 1)]


def test_few_sales_are_late(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        src = Sources.parquet(spark, os.path.join(data_root, folder))
        late = analytics.late_entry_sales(src, years=range(2000, 2100)).groupBy().sum("ventas").first()[0]
        assert 0.01 < late / src.ventas.where("fecha_venta is not null").count() < 0.04
