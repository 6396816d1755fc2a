"""Invariants over the sf0.01 tables, accuracy of the approximate KPIs, and plan shape."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest
from pyspark.sql import functions as F

import comparing
from salesdeck import jobs
from salesdeck.plans import customers, facts, kpis, sales
from salesdeck.sources.tables import Sources


@pytest.fixture(scope="module")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name,keys",
    [
        ("sales_headers", ["idventa"]),
        ("first_purchase", ["idcliente"]),
        ("customer_dimension", ["idcliente", "idsucursal"]),
        ("customer_profile", ["idcliente"]),
        ("staff_assignment", ["idcliente", "idsucursal"]),
        ("channel_classification", ["idsucursal", "idprosalon"]),
    ],
)
def test_unique_on_key(spark, sf, name, keys):
    df = getattr(jobs, name)(spark, sf)
    assert df.count() == df.select(*keys).distinct().count()


def test_enrichment_keeps_rows_and_sums(spark, sf):
    src = Sources.parquet(spark, sf)
    plain = src.ventas.where(F.year("fecha_venta").isin(2025, 2026))
    with_channel = facts.sales(src, exclude=())
    assert plain.count() == with_channel.count()
    assert plain.agg(F.sum("total")).first()[0] == with_channel.agg(F.sum("total")).first()[0]


def test_shares_add_up_and_subtotals_match(spark, sf):
    shares = jobs.kpi_sales_by_channel(spark, sf).agg(F.sum("participacion")).first()[0]
    assert math.isclose(shares, 1.0, rel_tol=1e-9)
    products = jobs.kpi_product_share(spark, sf).agg(F.sum("participacion")).first()[0]
    assert math.isclose(products, 1.0, rel_tol=1e-9)
    drill = jobs.kpi_drilldown_year_month(spark, sf)
    total = drill.where("nivel = 2").first()
    detail = drill.where("nivel = 0").agg(F.sum("ventas"), F.sum("pedidos")).first()
    assert (total.ventas, total.pedidos) == (detail[0], detail[1])


def test_results_survive_repartitioning(spark, sf):
    src = Sources.parquet(spark, sf)
    shuffled = src.replace(
        ventas=src.ventas.repartition(7), detalle_venta_menudeo=src.detalle_venta_menudeo.repartition(5, "idcatalogo")
    )
    a = comparing.spark_rows(kpis.category_performance(src))
    b = comparing.spark_rows(kpis.category_performance(shuffled))
    assert comparing.normalise(a) == comparing.normalise(b)


def test_approx_distinct_buyers_within_five_percent(spark, sf):
    approx = {r.mes: r.compradores_aprox for r in jobs.approx_distinct_buyers_monthly(spark, sf).collect()}
    src = Sources.parquet(spark, sf)
    exact = {
        r.mes: r.n
        for r in facts.sales(src)
        .where(F.col("idcliente_full").isNotNull())
        .groupBy(F.trunc(F.to_date("fecha_venta"), "month").alias("mes"))
        .agg(F.count_distinct("idcliente_full").alias("n"))
        .collect()
    }
    assert len(approx) == 24
    for month, estimate in approx.items():
        n = exact.get(month, 0)
        assert (estimate == 0) if n == 0 else abs(estimate - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf):
    src = Sources.parquet(spark, sf)
    values = {}
    for r in facts.sales(src).where(F.col("total").isNotNull()).select("canal", F.col("total").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_ticket_quantiles(spark, sf).collect():
        data = sorted(values[row.canal])
        n = len(data)

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            return data[max(0, math.ceil(q * n) - 1)]

        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert exact(q - 0.01) <= got <= exact(q + 0.01)


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_date_filters_reach_the_scan_and_no_python_or_cartesian(spark, sf):
    src = Sources.parquet(spark, sf)
    plan = _plan(sales.sales_headers(src))
    assert "PushedFilters: [" in plan and "fecha_venta" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    built = {
        "kpi_trend_monthly": jobs.kpi_trend_monthly(spark, sf),
        "retail_lines": sales.retail_lines(src),
        "customer_dimension": customers.customer_dimension(src),
        "kpi_drilldown_division_product": jobs.kpi_drilldown_division_product(spark, sf),
    }
    for name, df in built.items():
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)


def test_money_totals_keep_their_declared_precision(spark, sf):
    for name, column in (
        ("retail_sales_by_salon_tier", "importe"),
        ("kpi_trend_monthly", "ventas"),
        ("kpi_period_comparison", "diferencia"),
        ("staff_performance", "ventas"),
        ("outstanding_balance_aging", "adeudo"),
    ):
        dtype = dict(getattr(jobs, name)(spark, sf).dtypes)[column]
        assert dtype == ("decimal(29,2)" if column == "diferencia" else "decimal(28,2)"), (name, dtype)


def _plan_without_broadcasts(spark, df) -> list[str]:
    """The simple plan of ``df`` as planned when no side is small enough to broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        return _plan(df, mode="simple").splitlines()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sales_are_aggregated_before_the_channel_join(spark, sf):
    lines = _plan_without_broadcasts(spark, jobs.kpi_trend_monthly(spark, sf))
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line and "idcliente_full" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_sum(total" in line)
    assert partial > join, "sales must be partially aggregated below (before) the channel join"


@pytest.mark.parametrize("name", ["kpi_category_performance", "online_top_products", "division_mix_by_channel"])
def test_single_sales_are_not_shuffled_by_customer(spark, sf, name):
    """Test and online accounts are a short list: it is broadcast, whatever the automatic threshold."""
    lines = _plan_without_broadcasts(spark, getattr(jobs, name)(spark, sf))
    line_join = next(i for i, line in enumerate(lines) if "SortMergeJoin [idventa_menudeo" in line)
    below = [line for line in lines[line_join:] if "idcliente_full" in line and "Join" in line]
    assert any("BroadcastHashJoin" in line and ("LeftAnti" in line or "LeftSemi" in line) for line in below)
    assert not any("SortMergeJoin [idcliente_full" in line for line in below)


def test_sales_without_customer_or_branch_stay_in(spark, sf):
    src = Sources.parquet(spark, sf)
    unknown = F.col("id_distribuidor").isNull() | F.col("idsucursal").isNull()
    assert facts.lines(src).where(unknown).count() == facts.lines(src, exclude=()).where(unknown).count() > 0
