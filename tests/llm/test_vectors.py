"""Vector search and vector groups against brute force, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdeck.llm import embedding_dedup, top_k
from salesdeck.llm.tables import written
from salesdeck.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, rank string"
ODD = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0] * 3]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 12))
    vectors = [*base, *(base[rng.integers(20, size=240)] + rng.normal(size=(240, 12)) * rng.uniform(0.01, 0.4, (240, 1)))]
    vectors = [[float(np.float32(x)) for x in v] for v in vectors] + [[float(np.float32(x)) for x in base[1]]] * 30
    vectors += [[2 * x for x in vectors[2]], [-x for x in vectors[2]]] + ODD
    return [(int(i), v, "x") for i, v in zip(rng.permutation(len(vectors)) - 7, vectors)]


def usable(rows):
    return {i: np.array(v) for i, v, _ in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()}


def test_top_k_matches_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(top_k, "VECTORS_PER_BLOCK", 50)
    table = spark.createDataFrame(rows, SCHEMA).withColumn("embedding", whole_numbers("embedding", 16))
    got = [tuple(r) for r in top_k.top_k(table, F.col("id") % 5 == 0, 5).orderBy("query_id", "rank").collect()]
    held = {i: np.floor(v * 16) for i, v in usable(rows).items()}
    want = []
    for q in sorted(i for i in held if i % 5 == 0):
        best = sorted((-(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want


def test_top_k_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [-2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k.top_k(few, F.col("id") == 0, 5, lists=1).collect()] == [(0, 1, 1, -2.0)]
    assert top_k.top_k(few.limit(0), F.col("id") == 0, 5).count() == 0


@pytest.mark.parametrize("block", [2048, 40])
def test_near_vectors_match_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "LEAF", 16)
    unit = {i: v / np.linalg.norm(v) for i, v in usable(rows).items() if v.any()}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.95} for i in unit}
    least = {i: i for i, _, _ in rows}
    for _ in rows:
        for i in links:
            least[i] = min([least[i], *(least[j] for j in links[i])])
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links.get(i, ())), least[i]) for i in least}


def test_blocks_are_not_copied_for_each_partner(spark, monkeypatch):
    """What is written grows with the vectors, not with the pairs of blocks that are compared."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 10)
    joins = []

    def seen(df, name, **options):
        joins.extend([df._jdf.queryExecution().executedPlan().toString()] if name == "vector_links" else [])
        return written(df, name, **options)

    monkeypatch.setattr(embedding_dedup, "written", seen)
    vectors = np.random.default_rng(1).normal(size=(200, 12)).tolist()
    assert embedding_dedup.near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).count() == 200
    assert len(joins) == 1 and "CartesianProduct" in joins[0] and "Exchange" not in joins[0]


def test_no_vectors(spark):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([(1, None, "")], SCHEMA)).collect()[0][:] == (1, 0, 1)
