"""Datasets kept current while sales, tickets, lines and payments arrive as streams.

Each function takes streaming DataFrames of the arriving tables, static
DataFrames of the slowly changing ones (products, divisions, customers) and
an output folder, starts the streaming queries and returns them. Once every
input has been read, the result read from the output folder equals the batch
dataset of the same name over the same rows.

Late data is never dropped: none of these queries sets a watermark, because
a sale may be entered months after its date and a line may arrive long
before its ticket. The state therefore holds one entry per key of an
aggregation and, for sales headers, every experience line and ticket; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in checkpoints rather than in executor memory. Retail lines need no state: what has
arrived is kept in files, and every batch joins them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesdeck.functions.expressions import after_date, in_years, sale_type
from salesdeck.plans import facts
from salesdeck.plans.dimensions import experience_products, products
from salesdeck.plans.sales import ACTIVE_YEARS, HEADER_COLUMNS, LINE_COLUMNS, LINES_AFTER, named_sales
from salesdeck.sources.schemas import SOURCE_SCHEMAS
from salesdeck.sources.tables import Sources
from salesdeck.streaming.sinks import BatchTables, KeyedChangeLog

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def read_streams(
    spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    """Streaming DataFrames of source tables arriving as Parquet files under ``paths``.

    Files are picked up in sub-folders too, so a landing folder may hold one
    sub-folder per delivery.
    """
    frames = {}
    for name, path in paths.items():
        reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        frames[name] = reader.parquet(path)
    return frames


def _start(
    df: DataFrame,
    checkpoint: str,
    available_now: bool,
    mode: str,
    sink_path: str | None = None,
    foreach_batch=None,
) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink at ``sink_path`` or a ``foreach_batch`` handler.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise the query keeps running with one-minute micro-batches.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format("parquet").start(sink_path)


# Earliest payment per sale.

FIRST_PAYMENT_STATE = T.StructType(
    [
        T.StructField("idventa", T.LongType()),
        T.StructField("venta", T.BooleanType()),
        T.StructField("primer_pago", TS),
        T.StructField("pagos", T.LongType()),
        T.StructField("pagos_autorizados", T.LongType()),
    ]
)


def first_payment_stream(sales: DataFrame, payments: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep earliest authorization and payment counts per sale as sales and payments arrive.

    Sales and payments are unioned into one keyed stream and aggregated per
    sale id, so a payment may arrive before or after its sale.
    """
    sale_rows = sales.select(
        F.col("id").alias("idventa"),
        F.lit(True).alias("venta"),
        F.lit(None).cast(TS).alias("auth"),
        F.lit(0).alias("pago"),
    )
    payment_rows = payments.where(F.col("idventa").isNotNull()).select(
        "idventa",
        F.lit(None).cast("boolean").alias("venta"),
        F.col("fecha_autorizacion").alias("auth"),
        F.lit(1).alias("pago"),
    )
    state = sale_rows.unionByName(payment_rows).groupBy("idventa").agg(
        F.max("venta").alias("venta"),
        F.min("auth").alias("primer_pago"),
        F.sum("pago").cast("long").alias("pagos"),
        F.count("auth").alias("pagos_autorizados"),
    )
    log = KeyedChangeLog(f"{out}/state", ["idventa"])
    return _start(state, f"{out}/checkpoint", available_now, "update", foreach_batch=log.write_batch)


def first_payment_result(spark: SparkSession, out: str) -> DataFrame:
    current = KeyedChangeLog(f"{out}/state", ["idventa"]).current(spark, FIRST_PAYMENT_STATE)
    return current.where(F.col("venta")).select("idventa", "primer_pago", "pagos", "pagos_autorizados")


# Daily online sales.

ONLINE_DAILY_STATE = T.StructType(
    [
        T.StructField("fecha", T.DateType()),
        T.StructField("ventas_online", T.DecimalType(28, 2)),
        T.StructField("pedidos_online", T.LongType()),
    ]
)


def online_sales_daily_stream(
    sales: DataFrame, static: Sources, out: str, years: Iterable[int] = ACTIVE_YEARS, available_now: bool = True
) -> StreamingQuery:
    """Keep daily online sales and orders current; late sales update their own date."""
    online = facts.with_channel(sales.where(in_years("fecha_venta", years)), static, "idcliente_full", "idsucursal")
    daily = (
        online.where(F.col("canal") == facts.ONLINE_CHANNEL)
        .groupBy(F.to_date("fecha_venta").alias("fecha"))
        .agg(F.sum("total").alias("ventas_online"), F.count(F.lit(1)).alias("pedidos_online"))
    )
    log = KeyedChangeLog(f"{out}/state", ["fecha"])
    return _start(daily, f"{out}/checkpoint", available_now, "update", foreach_batch=log.write_batch)


def online_sales_daily_result(spark: SparkSession, out: str) -> DataFrame:
    return KeyedChangeLog(f"{out}/state", ["fecha"]).current(spark, ONLINE_DAILY_STATE)


# Sales headers.

HEADERS_STATE = T.StructType(
    [
        T.StructField("idventa", T.LongType()),
        T.StructField(
            "venta",
            T.StructType(
                [
                    T.StructField("fecha_venta", TS),
                    T.StructField("idcliente", T.LongType()),
                    T.StructField("descuento", MONEY),
                    T.StructField("total_precio_distribuidor", MONEY),
                    T.StructField("adeudo", MONEY),
                    T.StructField("extraido", T.IntegerType()),
                    T.StructField("empaquetado", T.IntegerType()),
                    T.StructField("timbrado", T.IntegerType()),
                    T.StructField("ventas_directas", T.IntegerType()),
                    T.StructField("status", T.StringType()),
                    T.StructField("idsucursal", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("experiencia", T.BooleanType()),
        T.StructField("fecha_autorizacion", TS),
    ]
)


def sales_headers_streams(
    streams: Mapping[str, DataFrame],
    static: Sources,
    out: str,
    years: Iterable[int] = ACTIVE_YEARS,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep sales headers current from streams of sales, tickets, lines and payments.

    Two queries: the first joins arriving experience-product lines with
    arriving tickets (a stream-stream join holding whichever side came first)
    and appends the experience tickets' sale ids to a file sink; the second
    unions sales, payments and those sale ids into one keyed stream and keeps
    one aggregate per sale: its attributes, whether any line is an
    experience, and its earliest authorization.
    """
    exp_lines = streams["detalle_venta_menudeo"].join(experience_products(static), "idcatalogo", "left_semi")
    tickets = streams["ventas_menudeo"].select(F.col("id").alias("_ticket_id"), "idventa")
    exp_sales = exp_lines.join(tickets, F.col("idventa_menudeo") == F.col("_ticket_id"), "inner").where(
        F.col("idventa").isNotNull()
    ).select("idventa")
    exp_path = f"{out}/experience_sales"
    first = _start(exp_sales, f"{out}/checkpoint_experience", available_now, "append", sink_path=exp_path)
    if available_now:
        first.awaitTermination()
    else:
        first.processAllAvailable()
    spark = exp_sales.sparkSession
    exp_stream = spark.readStream.schema(T.StructType([T.StructField("idventa", T.LongType())])).parquet(exp_path)

    sale_cols = HEADERS_STATE["venta"].dataType.fieldNames()
    source_names = {"idcliente": "idcliente_full", "total_precio_distribuidor": "total"}
    sale_rows = streams["ventas"].where(in_years("fecha_venta", years)).select(
        F.col("id").alias("idventa"),
        F.struct(*[F.col(source_names.get(c, c)).alias(c) for c in sale_cols]).alias("venta"),
        F.lit(None).cast("boolean").alias("experiencia"),
        F.lit(None).cast(TS).alias("auth"),
    )
    payment_rows = streams["pagos_referenciados"].where(F.col("idventa").isNotNull()).select(
        "idventa",
        F.lit(None).cast(HEADERS_STATE["venta"].dataType).alias("venta"),
        F.lit(None).cast("boolean").alias("experiencia"),
        F.col("fecha_autorizacion").alias("auth"),
    )
    exp_rows = exp_stream.select(
        "idventa",
        F.lit(None).cast(HEADERS_STATE["venta"].dataType).alias("venta"),
        F.lit(True).alias("experiencia"),
        F.lit(None).cast(TS).alias("auth"),
    )
    state = sale_rows.unionByName(payment_rows).unionByName(exp_rows).groupBy("idventa").agg(
        F.max("venta").alias("venta"),
        F.max("experiencia").alias("experiencia"),
        F.min("auth").alias("fecha_autorizacion"),
    )
    log = KeyedChangeLog(f"{out}/state", ["idventa"])
    second = _start(state, f"{out}/checkpoint", available_now, "update", foreach_batch=log.write_batch)
    return [first, second]


def sales_headers_result(spark: SparkSession, out: str) -> DataFrame:
    current = KeyedChangeLog(f"{out}/state", ["idventa"]).current(spark, HEADERS_STATE)
    flat = current.where(F.col("venta").isNotNull()).select(
        "idventa", "venta.*", sale_type("experiencia").alias("tipo"), "fecha_autorizacion"
    )
    return flat.select(*HEADER_COLUMNS)


# Retail lines.


_TYPES = {
    "id": T.LongType(), "idventa": T.LongType(), "id_salon": T.LongType(), "id_distribuidor": T.LongType(), "idcliente_full": T.LongType(),
    "fecha_venta": T.DateType(), "idsucursal": T.IntegerType(), "cuenta": T.BooleanType(), "completa": T.BooleanType(),
    "idventa_menudeo": T.LongType(), "idcatalogo": T.LongType(), "idpromocion": T.LongType(), "idoferta": T.LongType(),
    "cantidad": T.IntegerType(), "precio_unitario_publico": MONEY, "importe_precio_publico": MONEY,
}  # all others are text


def _fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES.get(n, T.StringType())) for n in names])


LINE_FIELDS = ("idventa_menudeo", "idcatalogo", "idpromocion", "idoferta", "cantidad", "precio_unitario_publico", "importe_precio_publico")
ARRIVED = _fields("tabla", "id", "idventa", "id_salon", "fecha_venta", "cuenta", "idsucursal", "idcliente_full", "status_venta", *LINE_FIELDS)
MATCHED = _fields(*LINE_COLUMNS, "completa")


def retail_lines_stream(
    streams: Mapping[str, DataFrame], static: Sources, out: str, after=LINES_AFTER, available_now: bool = True
) -> StreamingQuery:
    """Keep the retail lines dataset current as lines, tickets and sales arrive in any order.

    Every batch joins its lines, and those still waiting, with all tickets and sales so far. Lines whose ticket and sale
    are there are done with; the others wait in the batch's files for the next one. A repeated batch replaces its first
    attempt, so restarts neither lose nor repeat rows. Products and distributor names are static lookups.
    """
    sales = streams["ventas"].select(
        F.lit("ventas").alias("tabla"), "id", F.to_date("fecha_venta").alias("fecha_venta"), F.coalesce(after_date("fecha_venta", after), F.lit(False)).alias("cuenta"),
        "idsucursal", "idcliente_full", F.col("status").alias("status_venta"),
    )
    tickets = streams["ventas_menudeo"].select(F.lit("ventas_menudeo").alias("tabla"), "id", "idventa", F.col("idcliente_full").alias("id_salon"))
    lines = streams["detalle_venta_menudeo"].where(F.col("idventa_menudeo").isNotNull())
    lines = lines.withColumnsRenamed({"precio_unitario": "precio_unitario_publico", "importe": "importe_precio_publico"}).select(F.lit("detalle_venta_menudeo").alias("tabla"), *LINE_FIELDS)
    arriving = sales.unionByName(tickets, True).unionByName(lines, True).select(*[F.col(f.name).cast(f.dataType) for f in ARRIVED])
    tables, spark = BatchTables(f"{out}/retail_lines"), static.spark

    def match(batch: DataFrame, batch_id: int) -> None:
        attempt, earlier = uuid.uuid4().hex, tables.attempts(spark, before=batch_id)
        tables.write(batch, "arrived", batch_id, attempt)
        now = {batch_id: attempt}
        arrived = tables.read(spark, "arrived", ARRIVED, earlier | now)
        new = tables.read(spark, "arrived", ARRIVED, now).where("tabla = 'detalle_venta_menudeo'").select(*LINE_FIELDS)
        waiting = tables.read(spark, "lines", MATCHED, dict([*earlier.items()][-1:])).where("not completa").select(*LINE_FIELDS)
        known = named_sales(static, arrived.where("tabla = 'ventas'").drop("idventa", "id_salon").withColumnRenamed("id", "_sale_id"))
        known = known.select("_sale_id", "fecha_venta", "cuenta", "idsucursal", "nombre_distribuidor", F.col("idcliente_full").alias("id_distribuidor"), "status_venta")
        sold = arrived.where("tabla = 'ventas_menudeo'").select(F.col("id").alias("_ticket_id"), "idventa", "id_salon")
        sold = sold.join(known, F.col("idventa") == F.col("_sale_id"))
        found = new.unionByName(waiting).join(sold, F.col("idventa_menudeo") == F.col("_ticket_id"), "left")
        found = found.where("cuenta or cuenta is null").join(products(static), "idcatalogo", "left")
        tables.write(found.withColumn("completa", F.col("cuenta").isNotNull()).select(*MATCHED.fieldNames()), "lines", batch_id, attempt, "completa")
        tables.commit(spark, batch_id, attempt)

    return _start(arriving, f"{out}/retail_lines/checkpoint", available_now, "append", foreach_batch=match)


def retail_lines_result(spark: SparkSession, out: str) -> DataFrame:
    tables = BatchTables(f"{out}/retail_lines")
    return tables.read(spark, "lines", MATCHED, tables.attempts(spark)).where("completa").select(*LINE_COLUMNS)
