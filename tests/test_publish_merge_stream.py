"""Publishing, merging and streaming keep published results whole and exact across reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import DIVISIONS, TYPES, day, money, sources, ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

import comparing
from salesdeck import jobs
from salesdeck.plans import customers, merge, sales
from salesdeck.session import job_folder
from salesdeck.sources import snapshots
from salesdeck.sources.schemas import SOURCE_SCHEMAS
from salesdeck.sources.snapshots import publish, read_published
from salesdeck.sources.tables import Sources
from salesdeck.streaming import datasets as streaming
from salesdeck.streaming.sinks import KeyedChangeLog


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_failed_publish_keeps_previous_snapshot(spark):
    target = os.path.join(_scratch(), "table")
    assert publish(spark.range(5), target).filas == 5
    assert publish(spark.range(2), target).filas == 2
    failing = spark.range(3).withColumn("id", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception):
        publish(failing, target)
    assert sorted(r.id for r in read_published(spark, target).collect()) == [0, 1]


def test_dataset_jobs_replace_their_table_and_record_it(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    rows = jobs.commercial_calendar(spark, source_dir)
    target = f"{job_folder(spark, 'published')}/commercial_calendar"
    log = spark.read.json(f"{target}/_commits").orderBy(F.desc("version")).first()
    assert log.filas == rows.count() == sales.commercial_calendar(Sources.parquet(spark, source_dir)).count() > 0
    assert log.terminado and comparing.spark_rows(rows) == comparing.spark_rows(read_published(spark, target))


def test_table_formats_are_read_in_place(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "TABLE_FORMATS", frozenset({"orc"}))
    target = os.path.join(_scratch(), "table")
    assert read_published(spark, target, format="orc") is None
    publish(spark.range(3), target, format="orc")
    assert read_published(spark, target, format="orc").count() == 3


def test_streaming_jobs_go_on_where_they_stopped(spark, data_root):
    """The second run finds nothing new: it adds no batch and returns the same rows."""
    source_dir = os.path.join(data_root, "sf0.001")
    first = comparing.spark_rows(jobs.streaming_first_payment(spark, source_dir))
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(job_folder(spark, "streaming_first_payment")) for f in names if "/commits" in d}
    before = files()
    assert before and comparing.spark_rows(jobs.streaming_first_payment(spark, source_dir)) == first
    assert files() == before


def test_refresh_leaves_no_staged_copy(spark, data_root):
    copies = lambda: set(os.listdir(job_folder(spark, "staged"))) if os.path.isdir(job_folder(spark, "staged")) else set()
    before = copies()
    assert jobs.refresh_all(spark, os.path.join(data_root, "sf0.001")).count() == 5
    assert copies() == before


def _sales_src(spark, sales_rows, payments):
    return sources(
        spark,
        ventas=sales_rows,
        pagos_referenciados=payments,
        catalogo=[{"id": 1, "division": 1}],
        divisiones=DIVISIONS,
        catalogos_aux=TYPES,
    )


def test_merge_inserts_updates_and_deletes(spark):
    target = os.path.join(_scratch(), "headers")
    base = [
        {"id": 1, "fecha_venta": ts("2025-01-01T10:00:00"), "total": money(10)},
        {"id": 2, "fecha_venta": ts("2025-01-02T10:00:00"), "total": money(20)},
        {"id": 3, "fecha_venta": ts("2025-01-03T10:00:00"), "total": money(30)},
    ]
    first = _sales_src(spark, base, [])
    assert merge.merge_into(sales.sales_headers(first), target, ["idventa"]).inserted == 3
    # Sale 2 gets a late payment, sale 3 vanishes, sale 4 is new.
    changed = _sales_src(
        spark,
        base[:2] + [{"id": 4, "fecha_venta": ts("2026-01-04T10:00:00"), "total": money(40)}],
        [{"idventa": 2, "fecha_autorizacion": ts("2025-02-01T00:00:00")}],
    )
    counts = merge.merge_into(sales.sales_headers(changed), target, ["idventa"])
    assert (counts.inserted, counts.updated, counts.deleted) == (1, 1, 1)
    expected = comparing.spark_rows(sales.sales_headers(changed))
    only_a, only_b = comparing.diff(comparing.spark_rows(read_published(spark, target)), expected)
    assert not only_a and not only_b
    again = merge.merge_into(sales.sales_headers(changed), target, ["idventa"])
    assert not again.changed


def _write(spark, landing: str, name: str, rows: list[dict], part: str) -> None:
    schema = SOURCE_SCHEMAS[name]
    df = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    df.coalesce(1).write.parquet(os.path.join(landing, name, part))


def test_first_payment_stream_handles_order_repeats_and_restart(spark):
    root = _scratch()
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    sales_1 = [{"id": 1, "fecha_venta": ts("2025-01-01T10:00:00")}]
    pays_1 = [
        {"idventa": 2, "fecha_autorizacion": ts("2025-01-05T00:00:00")},
        {"idventa": 1, "fecha_autorizacion": None},
    ]
    sales_2 = [{"id": 2, "fecha_venta": ts("2025-01-02T10:00:00")}, {"id": 3, "fecha_venta": None}]
    pays_2 = [
        {"idventa": 2, "fecha_autorizacion": ts("2025-01-03T00:00:00")},
        {"idventa": 2, "fecha_autorizacion": ts("2025-01-03T00:00:00")},
        {"idventa": 99, "fecha_autorizacion": ts("2025-01-03T00:00:00")},
    ]
    _write(spark, landing, "ventas", sales_1, "a")
    _write(spark, landing, "pagos_referenciados", pays_1, "a")

    def run():
        streams = streaming.read_streams(
            spark, {n: os.path.join(landing, n) for n in ("ventas", "pagos_referenciados")}, max_files_per_trigger=1
        )
        streaming.first_payment_stream(streams["ventas"], streams["pagos_referenciados"], out).awaitTermination()

    run()
    _write(spark, landing, "ventas", sales_2, "b")
    _write(spark, landing, "pagos_referenciados", pays_2, "b")
    run()
    run()
    got = comparing.spark_rows(streaming.first_payment_result(spark, out))
    batch = sources(spark, ventas=sales_1 + sales_2, pagos_referenciados=pays_1 + pays_2)
    only_a, only_b = comparing.diff(got, comparing.spark_rows(sales.first_payment_per_sale(batch)))
    assert not only_a and not only_b
    assert {r[0]: r[2] for r in got} == {1: 1, 2: 3, 3: 0}


def test_retail_lines_stream_holds_lines_until_ticket_and_sale(spark):
    root = _scratch()
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    static = sources(spark, catalogo=[{"id": 1, "producto": "Tinte", "division": 3}], divisiones=DIVISIONS)
    lines = [{"idventa_menudeo": 11, "idcatalogo": 1, "importe": money(5)}] * 2
    tickets = [{"id": 11, "idventa": 1, "idcliente_full": 5}]
    sale = [{"id": 1, "fecha_venta": ts("2025-06-01T10:00:00"), "idsucursal": 1}]
    names = ("ventas", "ventas_menudeo", "detalle_venta_menudeo")

    def run():
        streams = streaming.read_streams(spark, {n: os.path.join(landing, n) for n in names})
        streaming.retail_lines_stream(streams, static, out).awaitTermination()

    for name in names:
        _write(spark, landing, name, [], "empty")
    _write(spark, landing, "detalle_venta_menudeo", lines, "a")
    run()
    assert streaming.retail_lines_result(spark, out).count() == 0
    _write(spark, landing, "ventas_menudeo", tickets, "a")
    run()
    _write(spark, landing, "ventas", sale, "a")
    run()
    rows = streaming.retail_lines_result(spark, out).collect()
    assert [(r.idventa, r.nombre_producto, r.id_salon) for r in rows] == [(1, "Tinte", 5)] * 2


def test_retail_lines_stream_releases_lines_and_replaces_a_repeated_batch(spark):
    """Matched lines and those of sales too old to count wait no longer; a batch that runs twice counts once."""
    root = _scratch()
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    static = sources(spark, catalogo=[{"id": 1, "producto": "Tinte", "division": 3}], divisiones=DIVISIONS)
    sold = [{"id": 1, "fecha_venta": ts("2025-06-01T10:00:00")}, {"id": 2, "fecha_venta": ts("2023-06-01T10:00:00")}]
    _write(spark, landing, "ventas", sold, "a")
    _write(spark, landing, "ventas_menudeo", [{"id": 11, "idventa": 1}, {"id": 12, "idventa": 2}], "a")
    _write(spark, landing, "detalle_venta_menudeo", [{"idventa_menudeo": t, "idcatalogo": 1} for t in (11, 12, 13)], "a")
    streams = streaming.read_streams(spark, {n: os.path.join(landing, n) for n in ("ventas", "ventas_menudeo", "detalle_venta_menudeo")})
    query = streaming.retail_lines_stream(streams, static, out)
    query.awaitTermination()
    assert not any(p["stateOperators"] for p in query.recentProgress)
    waiting = spark.read.parquet(f"{out}/retail_lines/lines").where("not completa")
    assert [r.idventa_menudeo for r in waiting.collect()] == [13]
    for name in ("0", ".0.crc"):  # as if the run had stopped before it noted the batch
        os.remove(f"{out}/retail_lines/checkpoint/commits/{name}")
    streaming.retail_lines_stream(streams, static, out).awaitTermination()
    assert [r.idventa_menudeo for r in streaming.retail_lines_result(spark, out).collect()] == [11]


def test_customer_dimension_merge_removes_rows_that_stop_qualifying(spark):
    target = os.path.join(_scratch(), "customers")
    people = [{"id": 1, "nombre": "Ana", "apellidos": "Ruiz"}, {"id": 2, "nombre": "Luis", "apellidos": "Paz"}]
    before = sources(
        spark,
        clientes_full=people,
        configuracion_clientes_full=[{"idcliente": 1, "idsucursal": 1, "idtipo": 1}, {"idcliente": 2, "idsucursal": 1, "idtipo": 1}],
        catalogos_aux=TYPES,
    )
    merge.merge_into(customers.customer_dimension(before), target, ["idcliente", "idsucursal"])
    after = sources(
        spark,
        clientes_full=people,
        configuracion_clientes_full=[{"idcliente": 1, "idsucursal": 1, "idtipo": 2}, {"idcliente": 2, "idsucursal": 1, "idtipo": 1}],
        catalogos_aux=TYPES,
    )
    counts = merge.merge_into(customers.customer_dimension(after), target, ["idcliente", "idsucursal"])
    assert counts.deleted == 1
    assert [r.idcliente for r in read_published(spark, target).collect()] == [2]


def test_keyed_change_log_replay_and_compaction(spark):
    log = KeyedChangeLog(os.path.join(_scratch(), "state"), ["k"])
    schema = "k long, v long"

    def batch(rows):
        return spark.createDataFrame(rows, schema)

    log.write_batch(batch([(1, 10), (2, 20)]), 0)
    log.write_batch(batch([(2, 21)]), 1)
    log.write_batch(batch([(2, 21)]), 1)  # the same batch replayed after a failure
    struct = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    assert sorted(tuple(r) for r in log.current(spark, struct).collect()) == [(1, 10), (2, 21)]
    log.compact(spark, struct)
    log.write_batch(batch([(3, 30), (1, 11)]), 2)
    assert sorted(tuple(r) for r in log.current(spark, struct).collect()) == [(1, 11), (2, 21), (3, 30)]


def test_refresh_all_publishes_each_dataset_whole(spark, data_root):
    from salesdeck.plans import refresh
    from salesdeck.sources.tables import Sources

    src = Sources.parquet(spark, os.path.join(data_root, "sf0.001"))
    root = _scratch()
    audit = {r.tabla: r.filas for r in refresh.refresh_all(src, os.path.join(root, "published"), os.path.join(root, "staged")).collect()}
    assert set(audit) == set(refresh.DATASETS)
    for name, build in refresh.DATASETS.items():
        published = refresh.read_target(spark, os.path.join(root, "published"), name)
        fresh = build(src)
        assert audit[name] == published.count() == fresh.count()
        assert published.exceptAll(fresh).count() == 0 and fresh.exceptAll(published).count() == 0


def test_publish_other_file_formats_as_versions(spark):
    target = os.path.join(_scratch(), "as_json")
    publish(spark.range(3), target, format="json")
    publish(spark.range(4), target, format="json")
    assert read_published(spark, target, format="json").count() == 4
    assert len([d for d in os.listdir(target) if d.startswith("v=")]) == 2


def test_online_daily_stream_counts_late_sales_on_their_own_date(spark):
    root = _scratch()
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    # Made-up customers and rules: customer 1 is an online account in branch 1, customer 2 is not.
    static = sources(
        spark,
        clientes_full=[{"id": 1, "nombre": "Tienda", "apellidos": "Uno", "idprosalon": 500}, {"id": 2, "nombre": "Ana", "apellidos": "Ruiz"}],
        configuracion_clientes_full=[{"idcliente": 1, "idsucursal": 1, "idtipo": 1}, {"idcliente": 2, "idsucursal": 1, "idtipo": 1}],
        catalogos_aux=TYPES,
        reglas_canal=[{"prioridad": 1, "idsucursal": 1, "idprosalon": 500, "etiqueta": "ecommerce"}],
    )
    first = [
        {"id": 1, "fecha_venta": ts("2025-06-10T10:00:00"), "idcliente_full": 1, "idsucursal": 1, "total": money(10)},
        {"id": 2, "fecha_venta": ts("2025-06-10T11:00:00"), "idcliente_full": 2, "idsucursal": 1, "total": money(99)},
    ]
    late = [
        {"id": 3, "fecha_venta": ts("2025-02-01T09:00:00"), "idcliente_full": 1, "idsucursal": 1, "total": money(5)},
        {"id": 4, "fecha_venta": ts("2025-06-10T12:00:00"), "idcliente_full": 1, "idsucursal": 1, "total": None},
    ]

    def run():
        streams = streaming.read_streams(spark, {"ventas": os.path.join(landing, "ventas")})
        streaming.online_sales_daily_stream(streams["ventas"], static, out).awaitTermination()

    _write(spark, landing, "ventas", first, "a")
    run()
    _write(spark, landing, "ventas", late, "b")
    run()
    got = {r.fecha: (r.ventas_online, r.pedidos_online) for r in streaming.online_sales_daily_result(spark, out).collect()}
    assert got == {day("2025-06-10"): (money(10), 2), day("2025-02-01"): (money(5), 1)}


def test_sales_headers_stream_updates_type_and_payment_as_rows_arrive(spark):
    root = _scratch()
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    static = sources(spark, catalogo=[{"id": 1, "division": 2}, {"id": 2, "division": 3}], divisiones=DIVISIONS)
    names = ("ventas", "ventas_menudeo", "detalle_venta_menudeo", "pagos_referenciados")
    sale = [{"id": 1, "fecha_venta": ts("2025-04-01T10:00:00"), "total": money(50)}]

    def run():
        streams = streaming.read_streams(spark, {n: os.path.join(landing, n) for n in names})
        for query in streaming.sales_headers_streams(streams, static, out):
            query.awaitTermination()

    def header():
        rows = streaming.sales_headers_result(spark, out).collect()
        return [(r.idventa, r.tipo, r.fecha_autorizacion) for r in rows]

    for name in names:
        _write(spark, landing, name, [], "empty")
    _write(spark, landing, "ventas", sale, "a")
    _write(spark, landing, "detalle_venta_menudeo", [{"idventa_menudeo": 11, "idcatalogo": 1}], "a")
    run()
    assert header() == [(1, "Productos", None)]
    _write(spark, landing, "ventas_menudeo", [{"id": 11, "idventa": 1}], "a")
    _write(spark, landing, "pagos_referenciados", [{"idventa": 1, "fecha_autorizacion": ts("2025-04-03T00:00:00")}], "a")
    run()
    assert header() == [(1, "Experiencias", ts("2025-04-03T00:00:00"))]
