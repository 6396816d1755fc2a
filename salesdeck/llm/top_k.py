"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components are split into `lists` ranges; each range of a vector gives a partial score, and the score is
their sum. Queries and vectors meet in blocks of bounded size.

1. Every block takes, from each of its lists, the entries with the highest partial scores. The k-th best total
   among those of all blocks is a score that k vectors reach: a safe cutoff.
2. The cutoffs go out with the queries. A vector can reach the cutoff only if one of its partial scores reaches
   the cutoff divided by the number of lists, so each list gives up only such entries.
3. The totals of those are resolved exactly, and the best k remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.tables import written
from salesdeck.llm.vectors import matrix, usable_vectors

QUERIES_PER_BLOCK = 1_000
VECTORS_PER_BLOCK = 4_000


def _best(rows: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: F.Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", lists: int = 4) -> DataFrame:
    """The k vectors with the highest inner product for each query; queries are the rows of `vectors` that `is_query` picks.

    `is_query` is a condition on the column `id`. A query is no candidate of its own. Returns `query_id`, `rank`
    (from 1), `vec_id` and `score` (double; exact for whole numbers below 2**53); ties go to the smaller id, and
    fewer than k candidates are all returned. Which vectors take part: see `vectors.usable_vectors`. An empty
    table, or one without queries, gives an empty result.
    """
    rows = written(usable_vectors(vectors, id_col, vector_col), "top_k_vectors")
    queries = rows.where(is_query).select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
    across = queries.count() // QUERIES_PER_BLOCK + 1
    down = rows.count() // VECTORS_PER_BLOCK + 1
    dealt = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(down)).alias("v"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("q"), "id", "vector"
    )

    def scored(queries: DataFrame, cut) -> DataFrame:
        """One pass of every block of queries over every block of vectors; cut picks the entries worth a total."""

        def block(asked: pa.Table, held: pa.Table) -> pa.Table:
            query_ids, ids = asked.column("query_id").to_numpy(), held.column("id").to_numpy()
            if not len(query_ids) or not len(ids):
                return pa.table({"query_id": query_ids[:0], "vec_id": ids[:0], "score": np.empty(0)})
            ranges = zip(np.array_split(matrix(asked.column("query")), lists, 1), np.array_split(matrix(held.column("vector")), lists, 1))
            partial = [a @ b.T for a, b in ranges]
            chosen = cut(partial, asked.column("cutoff").to_numpy())
            chosen &= query_ids[:, None] != ids
            total = sum(partial)
            q, v = np.nonzero(chosen)
            order = np.lexsort((ids[v], -total[q, v], q))
            q, v = q[order], v[order]
            first = np.searchsorted(q, q)
            near = np.arange(len(q)) - first < k
            return pa.table({"query_id": query_ids[q[near]], "vec_id": ids[v[near]], "score": total[q[near], v[near]]})

        blocks = F.sequence(F.lit(0).cast("long"), F.lit(down - 1).cast("long"))
        of_query = F.pmod(F.xxhash64("query_id"), F.lit(across)).cast("int")
        spread = queries.select(F.explode(blocks).alias("v"), of_query.alias("q"), "query_id", "query", "cutoff")
        return spread.groupBy("v", "q").cogroup(dealt.groupBy("v", "q")).applyInArrow(block, "query_id long, vec_id long, score double")

    def highest(partial: list[np.ndarray], _) -> np.ndarray:
        chosen = np.zeros(partial[0].shape, bool)
        most = min(k + 1, chosen.shape[1])  # one more, as a query may find itself
        for scores in partial:
            np.put_along_axis(chosen, np.argpartition(-scores, most - 1, 1)[:, :most], True, 1)
        return chosen

    def sufficient(partial: list[np.ndarray], cutoff: np.ndarray) -> np.ndarray:
        share = (cutoff - 1e-9 * np.abs(np.where(np.isfinite(cutoff), cutoff, 0)))[:, None] / len(partial)
        return np.logical_or.reduce([scores >= share for scores in partial])

    local = _best(scored(queries.withColumn("cutoff", F.lit(float("-inf"))), highest), k)
    cutoffs = local.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    bounded = written(queries.join(cutoffs, "query_id", "left").fillna(float("-inf"), "cutoff"), "top_k_cutoffs")
    return _best(scored(bounded, sufficient), k).select("query_id", "rank", "vec_id", "score")
