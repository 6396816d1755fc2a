"""Exact order statistics of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.session import remove_run_folder, run_folder


def smallest_at(df: DataFrame, column: str, places: Sequence[int]) -> list:
    """The values at the given places (from 1, ascending) of a column without nulls, if all rows were sorted by it.

    Rows are counted per value before they are dealt by ranges of values, so a value that very many rows share is one
    row. Ranges are counted first; then only those that hold a place are searched, each on its own.
    """
    folder = run_folder(df.sparkSession, "order_statistics")
    try:
        ranged = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(column).withColumn("_range", F.spark_partition_id())
        ranged.write.parquet(f"{folder}/counts")
        counts = df.sparkSession.read.schema(ranged.schema).parquet(f"{folder}/counts")
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
        starts = counts.groupBy("_range").agg(F.sum("_n").alias("_size")).withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        wanted = F.array(*map(F.lit, sorted(set(places))))
        holds = starts.where(F.exists(wanted, lambda p: (p > F.col("_start")) & (p <= F.col("_start") + F.col("_size"))))
        end = F.col("_start") + F.sum("_n").over(Window.partitionBy("_range").orderBy(column))
        ends = counts.join(F.broadcast(holds), "_range").withColumn("_end", end)
        found = ends.select(column, F.explode(F.filter(wanted, lambda p: (p <= F.col("_end")) & (p > F.col("_end") - F.col("_n")))).alias("_place"))
        by_place = {r["_place"]: r[column] for r in found.collect()}  # one row per place
        return [by_place[p] for p in places]
    finally:
        remove_run_folder(df.sparkSession, folder)
