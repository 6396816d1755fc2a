"""Full-replacement publishing of datasets as versioned Parquet snapshots.

A published table is a folder holding one sub-folder per published version
and a commit log. Publishing writes a new version folder first and appends
its commit row only after the write has succeeded, so readers see either the
previous snapshot or the new one, never a partial or empty table; a failed
write leaves the previous snapshot current. Nothing is ever overwritten or
deleted in place, which also makes a rerun of a stopped refresh safe.

Any file format can be published this way (``format``); on a transactional
table format (Delta Lake, Iceberg) the same guarantee comes from the format's
own atomic overwrite, so the table is written in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

# Table formats whose overwrite is one atomic commit that keeps the previous
# files until the table's own retention removes them.
TABLE_FORMATS = frozenset({"delta", "iceberg"})

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("tabla", T.StringType(), False),
        T.StructField("filas", T.LongType(), False),
        T.StructField("terminado", T.TimestampNTZType(), False),
    ]
)

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("filas", T.LongType(), False),
        T.StructField("terminado", T.TimestampNTZType(), False),
        T.StructField("base", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class Published:
    """Audit record of one publish: table name, rows written and finish time."""

    tabla: str
    filas: int
    terminado: dt.datetime
    path: str

    def as_row(self) -> tuple:
        return (self.tabla, self.filas, self.terminado)


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(
    df: DataFrame,
    target: str,
    name: str | None = None,
    format: str = "parquet",
    base: str | None = None,
    **options: str,
) -> Published:
    """Replace the table at ``target`` with ``df`` and report rows written and finish time.

    Rows are counted by an observation attached to the write itself, so the
    count costs no second pass over the data. ``base`` names the copy of the
    sources that the rows were built from (see ``published_base``).
    """
    if format in TABLE_FORMATS:
        counted, observed = _counted(df)
        counted.write.format(format).mode("overwrite").options(**options).save(target)
        return Published(name or _last_part(target), int(observed.get["filas"]), dt.datetime.now(), target)
    return commit(df.sparkSession, prepare(df, target, name, format, **options), base)


def _last_part(target: str) -> str:
    return target.rstrip("/").rsplit("/", 1)[-1]


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    observed = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    return df.observe(observed, F.count(F.lit(1)).alias("filas")), observed


def prepare(df: DataFrame, target: str, name: str | None = None, format: str = "parquet", **options: str) -> Published:
    """Write ``df`` as a version of ``target`` that readers don't see until it is committed."""
    path = f"{target.rstrip('/')}/v={_new_version()}"
    counted, observed = _counted(df)
    counted.write.format(format).mode("errorifexists").options(**options).save(path)
    return Published(name or _last_part(target), int(observed.get["filas"]), dt.datetime.now(), path)


def commit(spark: SparkSession, prepared: Published, base: str | None = None) -> Published:
    """Make a prepared version the current one of its table."""
    target, version = prepared.path.rsplit("/v=", 1)
    row = spark.createDataFrame([(version, prepared.filas, prepared.terminado, base)], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{target}/{COMMITS}")
    return prepared


def _latest(spark: SparkSession, target: str) -> Row | None:
    """The last commit of ``target``, or None when nothing was published."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{target.rstrip('/')}/{COMMITS}")
        return log.orderBy(F.desc("version")).first()
    except Exception as exc:  # a table never published has no commit log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the latest committed version of ``target``, or None when nothing was published."""
    latest = _latest(spark, target)
    return None if latest is None else f"{target.rstrip('/')}/v={latest.version}"


def published_base(spark: SparkSession, target: str) -> str | None:
    """The copy of the sources that the current snapshot was built from, if its publisher named one."""
    latest = _latest(spark, target)
    return None if latest is None else latest.base


def read_published(
    spark: SparkSession, target: str, schema: T.StructType | None = None, format: str = "parquet"
) -> DataFrame | None:
    """The current snapshot of ``target``, or None when nothing was published."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if format in TABLE_FORMATS:  # these keep their own versions
        try:
            return reader.load(target)
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "DELTA_TABLE_NOT_FOUND"):
                return None
            raise
    path = current_version(spark, target)
    return None if path is None else reader.load(path)


def audit_frame(spark: SparkSession, records: list[Published]) -> DataFrame:
    """Audit rows ``(tabla, filas, terminado)`` of a list of publishes."""
    return spark.createDataFrame([r.as_row() for r in records], AUDIT_SCHEMA)
