"""Hand-worked cases for comparing refreshes, numbering exports and reading large tables once."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from builders import money, sources, ts
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.operators.positions import numbered
from salesdeck.plans import analytics, kpis, reconciliation
from salesdeck.session import job_folder
from salesdeck.sources.snapshots import current_version


def test_salon_is_reactivated_after_more_than_ninety_days(spark):
    dates = {1: ["2025-01-01", "2025-04-01"], 2: ["2025-01-01", "2025-04-02", "2025-04-02"], 3: ["2025-04-30"]}  # 90 days, 91 days, first purchase
    tickets = [{"id": i, "idcliente_full": s, "fecha_venta": ts(f"{d}T23:00:00")} for s, ds in dates.items() for i, d in enumerate(ds)]
    found = analytics.salon_reactivation(sources(spark, ventas_menudeo=tickets)).collect()
    assert [(r.mes.month, r.salones_reactivados) for r in sorted(found)] == [(1, 0), (2, 0), (3, 0), (4, 1)]


def test_restatement_tells_moves_from_corrections(spark):
    def sale(i, day, total, branch=1):
        return {"id": i, "fecha_venta": ts(f"{day}T10:00:00"), "idsucursal": branch, "total": money(total)}

    was = sources(spark, ventas=[sale(1, "2025-01-05", 10), sale(2, "2025-01-06", 20), sale(3, "2025-01-07", 40)])
    now = sources(spark, ventas=[sale(1, "2025-01-09", 11), sale(2, "2025-02-06", 25), sale(4, "2025-02-07", 80)])
    rows = {r.mes.month: tuple(map(float, r[2:])) for r in reconciliation.sales_restatement(was, now).collect()}
    assert rows == {1: (70, 11, 0, 40, -20, 1), 2: (0, 105, 80, 0, 25, 0)}


def test_line_held_twice_is_a_change(spark):
    line = {"idventa_menudeo": 10, "idcatalogo": 1, "importe": money(5)}
    base = {"ventas": [{"id": 1}, {"id": 2}], "ventas_menudeo": [{"id": 10, "idventa": 1}, {"id": 20, "idventa": 2}]}
    once = sources(spark, **base, detalle_venta_menudeo=[line])
    twice = sources(spark, **base, detalle_venta_menudeo=[line, line])
    assert [r.idventa for r in reconciliation.changed_sales(once, twice).collect()] == [1]
    assert reconciliation.changed_sales(twice, twice).count() == 0


def test_sorted_export_files_are_in_order(spark, data_root):
    jobs.retail_lines_sorted_export(spark, os.path.join(data_root, "sf0.001"))
    version = current_version(spark, f"{job_folder(spark, 'published')}/retail_lines_sorted_export")
    files = sorted(Path(version.removeprefix("file:")).glob("part-*.parquet"))
    places = [r.posicion for f in files for r in spark.read.parquet(str(f)).coalesce(1).select("posicion").collect()]
    assert places == list(range(1, len(places) + 1)) and places


def test_numbering_shuffles_rows_once(spark):
    rows, held = numbered(spark.range(1000).selectExpr("id", "id % 7 as k"), [F.desc("k"), F.asc("id")], "place")
    assert [r.place for r in rows.collect()] == list(range(1, 1001))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") <= 1 and "Sort [place" not in plan
    assert held.storageLevel.useDisk
    held.unpersist()


@pytest.mark.parametrize("report, table", [
    (kpis.ticket_variation, "importe"),
    (kpis.sales_growth_by_channel, "total"),
    (kpis.sales_growth_weekly_by_channel, "total"),
])
def test_growth_reports_read_their_facts_once(spark, data_root, report, table):
    src = jobs.Sources.parquet(spark, os.path.join(data_root, "sf0.001"))
    plan = report(src)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line and f"{table}#" in line]
    assert len(scans) == 1


def test_differences_are_counted_without_shuffling_whole_rows(spark):
    """Rows that differ only in where their nulls are, or in how often they occur, are different."""
    was = spark.createDataFrame([(1, None, "a"), (2, 2, None), (3, 3, "c"), (3, 3, "c")], "a long, b long, c string")
    now = spark.createDataFrame([(None, 1, "a"), (2, 2, None), (3, 3, "c")], "a long, b long, c string")
    assert reconciliation.count_differences(was, now) == (2, 1)
    assert reconciliation.count_differences(was, was) == (0, 0)


def test_a_line_that_moves_to_another_sale_changes_both(spark):
    sold = {"ventas": [{"id": 1}, {"id": 2}, {"id": 3}], "detalle_venta_menudeo": [{"idventa_menudeo": t, "cantidad": 1} for t in (11, 12, 13)]}
    tickets = [{"id": 11, "idventa": 1}, {"id": 12, "idventa": 2}, {"id": 13, "idventa": 3}]
    was = sources(spark, **sold, ventas_menudeo=tickets)
    sold["detalle_venta_menudeo"][0] = {"idventa_menudeo": 12, "cantidad": 1}
    changed = reconciliation.changed_sales(was, sources(spark, **sold, ventas_menudeo=tickets))
    assert sorted(r.idventa for r in changed.collect()) == [1, 2]
    assert "cantidad" not in "".join(x for x in changed._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x)


def test_sums_stand_for_the_rows_of_a_table(spark):
    def sums(rows):
        return reconciliation.row_sums(spark.createDataFrame(rows, "a long, b string, c long").repartition(3))

    rows = [(1, "x", None), (1, "x", None), (2, None, 5), (None, "x", 1)]
    same = sums(rows)
    assert same.first() == sums(rows[::-1]).first() and same.first().filas == 4
    assert same.first() != sums([rows[0], *rows[2:], rows[2]]).first()
    assert same.first() != sums([*rows[:3], (1, "x", 1)]).first()
    assert sums([(1, "x", None)]).first() != sums([(None, "x", 1)]).first()
    assert "hashpartitioning" not in same._jdf.queryExecution().toString()  # rows stay where they are
