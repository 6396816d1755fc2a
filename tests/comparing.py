"""Helpers to compare a query result with its expected-result SQL run in DuckDB.

DuckDB reads the same Parquet files as Spark; the expected-result SQL of a query
lives in ``salesdeck/plans/sql/<query>.sql``. Rows are compared as
multisets, with doubles compared to a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

import salesdeck

SQL_DIR = Path(salesdeck.__file__).parent / "plans" / "sql"
TABLES = (
    "ventas",
    "ventas_menudeo",
    "detalle_venta_menudeo",
    "pagos_referenciados",
    "clientes_full",
    "configuracion_clientes_full",
    "catalogo",
    "divisiones",
    "calendario_comercial",
    "reglas_canal",
    "personal",
    "catalogos_aux",
    "ventas_anterior",
    "ventas_menudeo_anterior",
    "detalle_venta_menudeo_anterior",
    "pagos_referenciados_anterior",
)


def expected_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_result: list[tuple], expected: list[tuple], digits: int = 9) -> tuple[Counter, Counter]:
    """(rows only in the Spark result, rows only in the expected result)."""
    a, b = normalise(spark_result, digits), normalise(expected, digits)
    return a - b, b - a
