"""Keeping a published dataset current by upserting changed rows and deleting vanished ones.

The current dataset is compared with the published snapshot in one full
outer join on the key (a single shuffle on a unique key, so no skew): rows
only in the new result are inserts, rows only in the snapshot are deletes,
and rows in both whose values differ (NULL-safe, column by column) are
updates. Unchanged rows are carried over from the snapshot. Parquet has no
row-level update, so an applied merge is published as a new snapshot
version; when nothing changed, nothing is written and the target stays as it
is. A merge stopped midway never committed its version, so rerunning it
gives the same target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.sources.snapshots import publish, read_published


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    deleted: int

    @property
    def changed(self) -> bool:
        return bool(self.inserted or self.updated or self.deleted)


def changes(current: DataFrame, published: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with their change kind: ``insert``, ``update``, ``delete`` (unchanged keys omitted)."""
    values = [c for c in current.columns if c not in keys]
    new = current.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in values], F.lit(True).alias("_in_new"))
    old = published.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in values], F.lit(True).alias("_in_old"))
    joined = new.join(old, list(keys), "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}"))
    kind = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return joined.select(*keys, kind.alias("cambio")).where(F.col("cambio").isNotNull())


def merge_into(
    current: DataFrame, target: str, keys: Sequence[str], name: str | None = None, base: str | None = None
) -> MergeCounts:
    """Upsert ``current`` into the published table at ``target`` by ``keys`` and delete vanished keys.

    With ``base``, the copy of the sources that ``current`` is built from, a
    version is published even if no row changed, so that it is on record.
    """
    spark = current.sparkSession
    published = read_published(spark, target, schema=current.schema)
    if published is None:
        rows = publish(current, target, name=name, base=base).filas
        return MergeCounts(rows, 0, 0)
    delta = changes(current, published, keys).cache()
    try:
        summary = {r["cambio"]: r["n"] for r in delta.groupBy("cambio").agg(F.count(F.lit(1)).alias("n")).collect()}
        counts = MergeCounts(summary.get("insert", 0), summary.get("update", 0), summary.get("delete", 0))
        if counts.changed or base:
            kept = published.join(delta.select(*keys), list(keys), "left_anti")
            upserts = current.join(delta.where(F.col("cambio") != "delete").select(*keys), list(keys), "left_semi")
            publish(kept.unionByName(upserts).select(*current.columns), target, name=name, base=base)
        return counts
    finally:
        delta.unpersist()
