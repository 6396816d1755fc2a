"""Declared schemas of the operational source tables.

Every source is read with one of these schemas instead of an inferred one, so
a column that changes type upstream fails loudly at read time rather than
silently changing a total. Names are lower-case; money is ``decimal(18,2)``
and times are ``timestamp_ntz`` (the operational database stores local wall
time without a zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "ventas": _schema(
        ("id", T.LongType()),
        ("fecha_venta", TS),
        ("idcliente_full", T.LongType()),
        ("idsucursal", T.IntegerType()),
        ("descuento", MONEY),
        ("total", MONEY),
        ("adeudo", MONEY),
        ("extraido", T.IntegerType()),
        ("empaquetado", T.IntegerType()),
        ("timbrado", T.IntegerType()),
        ("ventas_directas", T.IntegerType()),
        ("status", T.StringType()),
    ),
    "ventas_menudeo": _schema(
        ("id", T.LongType()),
        ("idventa", T.LongType()),
        ("idcliente_full", T.LongType()),
        ("fecha_venta", TS),
    ),
    "detalle_venta_menudeo": _schema(
        ("idventa_menudeo", T.LongType()),
        ("idcatalogo", T.LongType()),
        ("idpromocion", T.LongType()),
        ("idoferta", T.LongType()),
        ("cantidad", T.IntegerType()),
        ("precio_unitario", MONEY),
        ("importe", MONEY),
    ),
    "pagos_referenciados": _schema(
        ("idventa", T.LongType()),
        ("referencia", T.StringType()),
        ("monto", MONEY),
        ("fecha_autorizacion", TS),
    ),
    "clientes_full": _schema(
        ("id", T.LongType()),
        ("nombre", T.StringType()),
        ("apellidos", T.StringType()),
        ("telefono", T.StringType()),
        ("email", T.StringType()),
        ("colonia", T.StringType()),
        ("calle_numero", T.StringType()),
        ("cp", T.StringType()),
        ("idprosalon", T.LongType()),
        ("zona", T.StringType()),
        ("status", T.StringType()),
        ("fecha_ingreso", T.DateType()),
        ("idmunicipio", T.IntegerType()),
        ("idestado", T.IntegerType()),
        ("idregion", T.IntegerType()),
        ("idpais", T.IntegerType()),
        ("idzonaps", T.IntegerType()),
    ),
    "configuracion_clientes_full": _schema(
        ("idcliente", T.LongType()),
        ("idsucursal", T.IntegerType()),
        ("cuota_inicial", MONEY),
        ("cuota", MONEY),
        ("descuento_pct", MONEY),
        ("idtipo", T.IntegerType()),
        ("idnivel", T.IntegerType()),
        ("iddirector", T.LongType()),
        ("idejecutivo", T.LongType()),
        ("idcoordinador", T.LongType()),
    ),
    "catalogo": _schema(
        ("id", T.LongType()),
        ("producto", T.StringType()),
        ("division", T.IntegerType()),
    ),
    "divisiones": _schema(
        ("id", T.IntegerType()),
        ("division", T.StringType()),
    ),
    "calendario_comercial": _schema(
        ("fecha", T.DateType()),
        ("anio_comercial", T.IntegerType()),
        ("periodo", T.IntegerType()),
        ("semana", T.IntegerType()),
        ("etiqueta_periodo", T.StringType()),
    ),
    "reglas_canal": _schema(
        ("prioridad", T.IntegerType()),
        ("idsucursal", T.IntegerType()),
        ("idprosalon", T.LongType()),
        ("etiqueta", T.StringType()),
    ),
    "personal": _schema(
        ("id", T.LongType()),
        ("rol", T.StringType()),
        ("nombre", T.StringType()),
        ("apellidos", T.StringType()),
        ("idsucursal", T.IntegerType()),
    ),
    "catalogos_aux": _schema(
        ("dominio", T.StringType()),
        ("id", T.IntegerType()),
        ("nombre", T.StringType()),
    ),
}

# Source tables in the order a refresh stages them.
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Columns renamed on ingest: the operational column ``Descuento_%`` is not a
# safe identifier downstream.
RENAMES: dict[str, dict[str, str]] = {
    "configuracion_clientes_full": {"descuento_%": "descuento_pct"},
}

# Integer key used to split large tables into parallel JDBC reads.
PARTITION_KEYS: dict[str, str] = {
    "ventas": "id",
    "ventas_menudeo": "id",
    "detalle_venta_menudeo": "idventa_menudeo",
    "pagos_referenciados": "idventa",
    "clientes_full": "id",
    "configuracion_clientes_full": "idcliente",
}
