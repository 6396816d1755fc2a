"""Ready-to-run jobs: each reads the source tables below ``source_dir`` and returns one result.

Every function here takes ``(spark, source_dir)``, where ``source_dir`` holds
one ``<table>.parquet`` per source table, and applies the business defaults
(active years 2025-2026, retail lines after 2024-12-31, test accounts left out
of KPIs). The composable functions they call take a ``Sources`` bundle and
parameters, for callers that read their sources some other way.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from salesdeck.plans import analytics, customers, incremental, kpis, quality, reconciliation, refresh, registrations, sales, segments, star
from salesdeck.session import job_folder, remove_run_folder, run_folder
from salesdeck.sources.snapshots import publish, read_published
from salesdeck.sources.tables import Sources
from salesdeck.streaming import datasets as streaming


log = logging.getLogger(__name__)


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.parquet(spark, source_dir)


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Replace the published table ``name`` with ``df``, log rows and finish time, and return the published rows."""
    target = f"{job_folder(spark, 'published')}/{name}"
    record = publish(df, target, name=name)
    log.info("published %s: %d rows at %s", record.tabla, record.filas, record.terminado)
    return read_published(spark, target)


# Published datasets and their building blocks. The five datasets replace their
# published table, as the scheduled refresh does.


def sales_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, sales.sales_headers(_src(spark, source_dir)), "sales_headers")


def retail_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, sales.retail_lines(_src(spark, source_dir)), "retail_lines")


def retail_lines_sorted_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the lines so that the files, read in the order of their names, give them by position."""
    lines, held = sales.numbered_retail_lines(_src(spark, source_dir))
    try:
        return _published(spark, lines, "retail_lines_sorted_export")
    finally:
        held.unpersist()


def retail_lines_salon_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.retail_lines_salon_fanout(_src(spark, source_dir))


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, customers.first_purchase(_src(spark, source_dir)), "first_purchase")


def first_purchase_paid_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_purchase(_src(spark, source_dir), require_paid=True)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, customers.customer_dimension(_src(spark, source_dir)), "customer_dimension")


def commercial_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, sales.commercial_calendar(_src(spark, source_dir)), "commercial_calendar")


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_profile(_src(spark, source_dir))


def channel_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.channel_classification(_src(spark, source_dir))


def staff_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.staff_assignment(_src(spark, source_dir))


def first_paid_date_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_paid_date_by_branch(_src(spark, source_dir))


def first_retail_purchase_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_retail_purchase_date(_src(spark, source_dir))


def first_payment_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.first_payment_per_sale(_src(spark, source_dir))


# Dashboard KPIs.


def kpi_online_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.online_sales(_src(spark, source_dir))


def kpi_orders_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.orders_by_channel(_src(spark, source_dir))


def kpi_average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.average_ticket(_src(spark, source_dir))


def kpi_sales_growth_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_growth_monthly(_src(spark, source_dir))


def kpi_sales_growth_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_growth_by_channel(_src(spark, source_dir))


def kpi_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products(_src(spark, source_dir), 10, "unidades")


def kpi_top_products_by_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products(_src(spark, source_dir), 10, "importe")


def kpi_top_products_per_division(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products_per_division(_src(spark, source_dir), 5)


def kpi_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_by_channel(_src(spark, source_dir))


def kpi_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.trend_weekly(_src(spark, source_dir))


def kpi_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.trend_monthly(_src(spark, source_dir))


def kpi_trend_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.trend_yearly(_src(spark, source_dir))


def kpi_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.category_performance(_src(spark, source_dir))


def kpi_purchase_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.purchase_behaviour(_src(spark, source_dir))


def kpi_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.compare_periods(_src(spark, source_dir))


def kpi_drilldown_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.drilldown_year_month(_src(spark, source_dir))


def kpi_drilldown_division_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.drilldown_division_product(_src(spark, source_dir))


def kpi_peak_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.peak_periods(_src(spark, source_dir), 5)


def kpi_ticket_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ticket_variation(_src(spark, source_dir))


def kpi_product_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.product_share(_src(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.summary(_src(spark, source_dir), 2026)


def kpi_commercial_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.by_commercial_period(_src(spark, source_dir))


def kpi_sales_growth_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.sales_growth_weekly_by_channel(_src(spark, source_dir))


# Further analyses.


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_buyers_monthly(_src(spark, source_dir))


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(_src(spark, source_dir))


def basket_size_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_monthly(_src(spark, source_dir))


def commercial_period_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.commercial_period_year_over_year(_src(spark, source_dir))


def customer_count_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_count_by_channel(_src(spark, source_dir))


def distributor_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.distributor_ranking(_src(spark, source_dir))


def division_mix_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.division_mix_by_channel(_src(spark, source_dir))


def experiences_vs_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.experiences_vs_products_monthly(_src(spark, source_dir))


def first_purchase_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.first_purchase_cohort_retention(_src(spark, source_dir))


def fulfilment_flags_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fulfilment_flags_backlog(_src(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.inactive_customers(_src(spark, source_dir))


def new_salons_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_salons_monthly(_src(spark, source_dir))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_vs_returning_customers(_src(spark, source_dir))


def online_channel_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.online_channel_monthly_scorecard(_src(spark, source_dir))


def online_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.online_top_products(_src(spark, source_dir))


def outstanding_balance_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.outstanding_balance_aging(_src(spark, source_dir))


def payment_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_lag(_src(spark, source_dir))


def promotion_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.promotion_performance(_src(spark, source_dir))


def quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.quota_attainment(_src(spark, source_dir))


def retail_sales_by_salon_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.retail_sales_by_salon_tier(_src(spark, source_dir))


def sales_by_company_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_company_year(_src(spark, source_dir))


def sales_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_geography(_src(spark, source_dir))


def sales_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_status_breakdown(_src(spark, source_dir))


def salon_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.salon_activity(_src(spark, source_dir))


def staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.staff_performance(_src(spark, source_dir))


def year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.year_over_year_monthly(_src(spark, source_dir))


def branch_channel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.branch_channel_monthly(_src(spark, source_dir))


def first_purchase_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.first_purchase_by_channel(_src(spark, source_dir))


def product_affinity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_affinity_pairs(_src(spark, source_dir), 100)


def salon_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.salon_reactivation(_src(spark, source_dir))


def dashboard_filter_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.dashboard_filter_cube(_src(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.payment_reconciliation(_src(spark, source_dir))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.rfm_segments(_src(spark, source_dir))


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return registrations.duplicate_customers(_src(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the master id of every customer too, so that other tables can be joined to the master records."""
    src = _src(spark, source_dir)
    masters = _published(spark, registrations.master_ids(src), "customer_master_ids")
    return _published(spark, registrations.customer_master(src, masters), "customer_master")


# Comparisons with the previous refresh, whose tables are stored as ``<table>_anterior``.


def _earlier(spark: SparkSession, source_dir: str, *tables: str) -> Sources:
    return Sources.parquet(spark, source_dir, tables, suffix="_anterior.parquet")


def sales_restatement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.sales_restatement(_earlier(spark, source_dir, "ventas"), _src(spark, source_dir))


def changed_sales_since_last_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ["ventas", "ventas_menudeo", "detalle_venta_menudeo", "pagos_referenciados"]
    return reconciliation.changed_sales(_earlier(spark, source_dir, *tables), _src(spark, source_dir))


def late_entry_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_entry_sales(_src(spark, source_dir))


# Refresh, staging and data quality. These jobs write below the cluster's
# shared checkpoint folder (``spark.checkpoint.dir``).


def stage_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    report, _ = refresh.stage_sources(_src(spark, source_dir), run_folder(spark, "staged"))
    return report


def refresh_all(
    spark: SparkSession, source: str | Sources, format: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """``source`` is a folder, or a bundle read some other way, such as ``jdbc_sources``.

    Datasets in another format than Parquet are published to ``published_<format>``,
    beside those that the other jobs read and merge into.
    """
    staged = run_folder(spark, "staged")
    try:
        return refresh.refresh_all(
            source if isinstance(source, Sources) else _src(spark, source),
            job_folder(spark, "published" if format == "parquet" else f"published_{format}"),
            staged,
            quality_target=f"{job_folder(spark, 'quality')}/data_quality_report",
            format=format,
            options=options,
        )
    finally:
        remove_run_folder(spark, staged)


def semantic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the sources once, as the tables of the model have to describe the same moment."""
    folder = run_folder(spark, "model_sources")
    try:
        _, staged = refresh.stage_sources(_src(spark, source_dir), folder)
        return star.publish_star(staged, job_folder(spark, "semantic_model"))
    finally:
        remove_run_folder(spark, folder)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    target = f"{job_folder(spark, 'quality')}/data_quality_report"
    publish(quality.data_quality_report(_src(spark, source_dir)), target)
    return read_published(spark, target)


def quarantine_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines are classified once, so that clean and quarantined ones always add up to the source."""
    root, staged = job_folder(spark, "quality"), run_folder(spark, "classified")
    found = quality.classify_lines(_src(spark, source_dir))
    try:
        found.write.parquet(staged)
        classified = spark.read.schema(found.schema).parquet(staged)
        publish(quality.clean(classified), f"{root}/clean_lines")
        publish(quality.quarantined(classified), f"{root}/quarantined_lines")
    finally:
        remove_run_folder(spark, staged)
    return read_published(spark, f"{root}/quarantined_lines")


# Streaming: each job streams what has been added to the given tables since its
# last run (availableNow), then returns the maintained result. Checkpoints and
# outputs live below the shared checkpoint folder, one per job and source folder.


def _stream_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where a streaming job keeps its progress for one source folder, from run to run."""
    return f"{job_folder(spark, job)}/{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _streams(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    base = source_dir.rstrip("/")
    return streaming.read_streams(spark, {n: f"{base}/{n}.parquet*" for n in names})


def streaming_first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    streams = _streams(spark, source_dir, ["ventas", "pagos_referenciados"])
    out = _stream_folder(spark, "streaming_first_payment", source_dir)
    streaming.first_payment_stream(streams["ventas"], streams["pagos_referenciados"], out).awaitTermination()
    return streaming.first_payment_result(spark, out)


def streaming_online_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    streams = _streams(spark, source_dir, ["ventas"])
    out = _stream_folder(spark, "streaming_online_sales_daily", source_dir)
    streaming.online_sales_daily_stream(streams["ventas"], _src(spark, source_dir), out).awaitTermination()
    return streaming.online_sales_daily_result(spark, out)


def streaming_sales_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["ventas", "ventas_menudeo", "detalle_venta_menudeo", "pagos_referenciados"]
    out = _stream_folder(spark, "streaming_sales_headers", source_dir)
    for query in streaming.sales_headers_streams(_streams(spark, source_dir, names), _src(spark, source_dir), out):
        query.awaitTermination()
    return streaming.sales_headers_result(spark, out)


def streaming_retail_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    streams = _streams(spark, source_dir, ["ventas", "ventas_menudeo", "detalle_venta_menudeo"])
    out = _stream_folder(spark, "streaming_retail_lines", source_dir)
    streaming.retail_lines_stream(streams, _src(spark, source_dir), out).awaitTermination()
    return streaming.retail_lines_result(spark, out)


# Incremental maintenance of published datasets.


def sales_headers_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.merge_published(spark, "sales_headers", _src(spark, source_dir), f"{job_folder(spark, 'published')}/sales_headers")


def customer_dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.merge_published(spark, "customer_dimension", _src(spark, source_dir), f"{job_folder(spark, 'published')}/customer_dimension")


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes four datasets from the tables of the earlier refresh, then brings them up to date with the current ones."""
    current = _src(spark, source_dir)
    changing = ["ventas", "ventas_menudeo", "detalle_venta_menudeo", "pagos_referenciados"]
    earlier = current.replace(**{t: _earlier(spark, source_dir, t)[t] for t in changing})
    root, folder = job_folder(spark, "incremental"), run_folder(spark, "changed_sales")
    reconciliation.changed_sales(earlier, current).write.parquet(folder)
    changed = spark.read.schema("idventa long").parquet(folder)

    def bring_up_to_date(name: str) -> tuple:
        publish(incremental.DATASETS[name].build(earlier), f"{root}/{name}", name=name)
        done = incremental.update_published(name, earlier, current, f"{root}/{name}", changed=changed)
        log.info("%s: %d keys recomputed", name, done.recalculadas)
        return (done.tabla, done.filas_antes, done.filas_ahora, done.retiradas, done.agregadas)

    try:
        with ThreadPoolExecutor(max_workers=refresh.DEFAULT_PARALLELISM) as pool:
            rows = list(pool.map(bring_up_to_date, incremental.DATASETS))
    finally:
        remove_run_folder(spark, folder)
    return spark.createDataFrame(rows, "tabla string, filas_antes long, filas_ahora long, retiradas long, agregadas long")
