"""The bundle of source DataFrames every dataset and KPI is built from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.operators.lookups import fits_broadcast
from salesdeck.sources.schemas import RENAMES, SOURCE_SCHEMAS, SOURCE_TABLES


def conform(name: str, df: DataFrame) -> DataFrame:
    """Lower-case column names, apply ingest renames and cast to the declared schema.

    Values are never trimmed, recased or filtered: the published datasets copy
    text exactly as the operational system stores it.
    """
    schema = SOURCE_SCHEMAS[name]
    renames = RENAMES.get(name, {})
    lowered = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source_name = next((old for old, new in renames.items() if new == field.name), field.name)
        original = lowered.get(field.name) or lowered.get(source_name)
        if original is None:
            raise ValueError(f"source table {name!r} lacks column {field.name!r}")
        col = F.col(f"`{original}`")
        if df.schema[original].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


class Sources:
    """Named source DataFrames, read lazily once and shared by every plan.

    ``Sources.parquet(spark, path)`` reads ``<path>/<table>.parquet`` with the
    declared schemas (``suffix=""`` for plain table folders);
    ``Sources.of(frames)`` conforms DataFrames that were read some other way
    (JDBC, another file format, test rows).
    """

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)
        self._dimensions: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}

    def dimension(self, key: str, build, bounded_by: str) -> DataFrame:
        """A lookup derived from source table ``bounded_by``, built once per bundle.

        The lookup never has more rows than ``bounded_by`` (it filters,
        deduplicates or left-joins that table to unique keys), so it is
        broadcast when ``bounded_by`` is proven small; the table is checked
        once per bundle, however many lookups derive from it.
        """
        if key not in self._dimensions:
            if bounded_by not in self._small:
                self._small[bounded_by] = fits_broadcast(self[bounded_by])
            df = build()
            self._dimensions[key] = F.broadcast(df) if self._small[bounded_by] else df
        return self._dimensions[key]

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame]) -> Sources:
        return cls({name: conform(name, df) for name, df in frames.items()})

    @classmethod
    def parquet(cls, spark: SparkSession, base_path: str, tables=SOURCE_TABLES, suffix: str = ".parquet") -> Sources:
        """Tables stored as ``<base_path>/<table><suffix>`` (a file or a folder of files)."""
        base = base_path.rstrip("/")
        frames = {
            name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{base}/{name}{suffix}")
            for name in tables
        }
        return cls(frames)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError:
            raise KeyError(f"source table {name!r} is not loaded") from None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(str(exc)) from None

    def names(self) -> list[str]:
        return list(self._frames)

    def replace(self, **frames: DataFrame) -> Sources:
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(merged)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._frames.values())).sparkSession
