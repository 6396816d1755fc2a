"""Connected components of a graph that is given by its links, on Spark and inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.tables import written


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of the linked rows a and b; labels: for each row the first row of its group."""
    while True:
        one, two = labels[a], labels[b]
        apart = one != two
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while not np.array_equal(labels, higher := labels[labels]):
            labels = higher


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `id` and `component_id`, the smallest id reachable, for every id in the links (columns a and b).

    Alternates two steps until nothing changes: every node ties its larger neighbours to the smallest one
    it knows, then its smaller ones. The number of rounds grows with the logarithm of the longest chain.
    A node's links are never gathered: only their minimum is, and it combines before the shuffle.
    """
    tied = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = tied.unionAll(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        tied = both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        lower = tied.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = written(lower.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = tied.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionAll(tied.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
