"""Small hand-built source tables for unit tests.

Every table of the source schema exists; tables a test does not fill are
empty. Rows are given as dicts and missing columns are NULL. All names,
amounts and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession

from salesdeck.sources.schemas import SOURCE_SCHEMAS
from salesdeck.sources.tables import Sources


def money(v) -> decimal.Decimal | None:
    return None if v is None else decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"))


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    return Sources(frames)


# A minimal code list: customer types (two spellings of salon) and salon tiers.
TYPES = [
    {"dominio": "tipo_cliente", "id": 1, "nombre": "distribuidor"},
    {"dominio": "tipo_cliente", "id": 2, "nombre": "salon"},
    {"dominio": "tipo_cliente", "id": 3, "nombre": "Salón"},
    {"dominio": "tipo_salon", "id": 1, "nombre": "plata"},
]

DIVISIONS = [
    {"id": 1, "division": "Experiencias"},
    {"id": 2, "division": "EVENTOS"},
    {"id": 3, "division": "Color"},
]
