"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.session import remove_run_folder, run_folder


def _tied_to_smallest(links: DataFrame) -> DataFrame:
    """Every id's smaller neighbours, and the id itself, tied to the smallest of them; links go from larger to smaller ids."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct()


def _larger_tied_to_smallest(links: DataFrame) -> DataFrame:
    """Every id's larger neighbours tied to the smallest id among it and all its neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(id, grupo)`` for every id in the links (columns ``a`` and ``b``): the smallest id that can be reached from it.

    Links are tied to ever smaller ids until each group is a star around its smallest one. The rounds grow with the
    logarithm of the longest chain, and an id's links are never gathered: only their minimum is taken. Each round is
    written to the shared folder, and the one before it removed. The last one is left for the result to read.
    """
    spark = links.sparkSession
    tied = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, last = None, None
    while True:
        folder = run_folder(spark, "linked_groups")
        _tied_to_smallest(_larger_tied_to_smallest(tied)).write.parquet(f"{folder}/links")
        tied = spark.read.schema("a long, b long").parquet(f"{folder}/links")
        if last is not None:
            remove_run_folder(spark, last)
        # Equal links add up to the same sum of hashes, in whatever order.
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, last = now, folder
    return tied.select(F.col("a").alias("id"), F.col("b").alias("grupo")).unionAll(tied.select("b", "b").distinct().toDF("id", "grupo"))
