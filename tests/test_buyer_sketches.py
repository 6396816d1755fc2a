"""Stored sketches of buying customers, merged as sales are added. All sales are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from builders import sources, ts
from pyspark.sql import functions as F

from salesdeck.plans.sketches import add_to_buyer_sketches, estimated_buyers
from salesdeck.sources.snapshots import read_published


def sold(month: str, customers) -> list[dict]:
    return [{"id": c, "fecha_venta": ts(f"{month}-05T10:00:00"), "idcliente_full": c, "idsucursal": 1} for c in customers]


def test_added_sales_are_merged_without_reading_the_others(spark):
    target = os.path.join(tempfile.mkdtemp(), "buyers")
    before = sold("2025-01", range(20_000)) + sold("2025-02", range(10_000, 30_000)) + sold("2025-02", [None]) + sold("2019-01", [1])
    everything = sources(spark, ventas=before)
    add_to_buyer_sketches(everything, target, everything.ventas)

    later = sources(spark, ventas=sold("2025-01", range(15_000, 25_000)) + sold("2025-03", [7, 7, 8]))  # holds no earlier sale
    for _ in range(2):  # a repeated refresh changes nothing
        add_to_buyer_sketches(later, target, later.ventas)
        sketches = read_published(spark, target)
        months = {str(r.mes): r.compradores_aprox for r in estimated_buyers(sketches).collect()}
        assert months.keys() == {"2025-01-01", "2025-02-01", "2025-03-01"} and months["2025-03-01"] == 2
        assert abs(months["2025-01-01"] - 25_000) < 0.04 * 25_000 and abs(months["2025-02-01"] - 20_000) < 0.04 * 20_000
        year = estimated_buyers(sketches, F.year("mes").alias("anio")).collect()
        assert [r.anio for r in year] == [2025] and abs(year[0].compradores_aprox - 30_000) < 0.04 * 30_000
