"""Near-duplicate vectors by cosine, with an epsilon grid order join.

On the unit sphere, a cosine of at least t means a distance of at most eps = sqrt(2 - 2t). Vectors are turned
onto their principal axes, a grid of cells with side eps is laid over the leading ones, and all vectors are
sorted by their cells. The sorted sequence is cut into blocks. Only blocks whose bounds lie within eps are
joined, and a join halves its two intervals again and again, skipping the halves that lie too far apart.
Tasks read the blocks that they join from the shared files, so that no block is copied for each of its partners.

Equal vectors are joined once, as one vector with a weight. A task returns one row per vector at most
(how many vectors it is linked with, and the smallest one that it reaches), never the pairs themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.llm.components import connected_components, merge_labels
from salesdeck.llm.tables import keyed_rows, written
from salesdeck.llm.vectors import matrix, usable_vectors

AXES = 8
BLOCK = 2_048
LEAF = 256
#: Links that a task gathers before it combines them.
LINKS_HELD = 1_000_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no square overflows or vanishes
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal_axes(rows: DataFrame) -> np.ndarray:
    """Directions of the largest variance of the unit vectors; what is gathered depends on their length only."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                unit = np.c_[np.ones(batch.num_rows), _unit(matrix(batch.column("vector")))]
                total = total + unit.T @ unit
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    sums = rows.mapInArrow(moments, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = np.array([r.total for r in sums.orderBy("cell").collect()])
    if not len(found):
        return np.empty((0, 0))
    side = round(len(found) ** 0.5)
    found = found.reshape(side, side) / found[0]
    _, axes = np.linalg.eigh(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]))
    return axes[:, ::-1][:, :AXES]


def _gap(low_a, high_a, low_b, high_b) -> np.ndarray:
    """The least distance between points of two boxes."""
    return np.linalg.norm(np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)), axis=-1)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links vectors whose cosine is at least `threshold` (above 0) and groups them.

    Returns a row per id: `vec_id`, `n_links` (other vectors linked with it directly) and `component_id`, the smallest
    id reachable by links, itself included. Zero vectors and those that `vectors.usable_vectors` leaves out are linked
    with nothing. Equal vectors are linked with each other. An empty table gives an empty result. Null and
    repeated ids: see `tables.keyed_rows`.
    """
    eps = (2 - 2 * threshold) ** 0.5 + 1e-9
    single = isinstance(vectors.schema[vector_col].dataType.elementType, T.FloatType)
    kind, number = ("array<float>", np.float32) if single else ("array<double>", np.float64)
    usable = usable_vectors(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    usable = usable.select("id", F.col("vector").cast(kind).alias("vector"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hashlib.sha256(v).digest() for v in matrix(batch.column("vector"))]
            yield pa.record_batch([batch.column("id"), pa.array(keys, pa.binary())], ["id", "key"])

    # Equal vectors are found by their digests, so that the vectors themselves are shuffled as seldom as possible.
    keys = written(usable.mapInArrow(digests, "id long, key binary"), "vector_keys")
    copies = written(keys.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "vector_copies")
    distinct = written(usable.join(copies.select("id", "weight"), "id"), "distinct_vectors")
    axes = _principal_axes(distinct)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_unit(matrix(batch.column("vector"))) @ axes / eps).astype(np.int64)
                cells = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), pa.array(cells.ravel()))
                yield pa.record_batch([batch.column("id"), batch.column("weight"), batch.column("vector"), cells], ["id", "weight", "vector", "cells"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cuts a sorted partition into blocks; the first id names a block."""
        rest: list[pa.RecordBatch] = []
        for batch in [*batches, None]:
            rest += [batch] if batch is not None else []
            table = pa.Table.from_batches(rest) if rest else None
            while table is not None and len(table) and (len(table) >= BLOCK or batch is None):
                now, table = table.slice(0, BLOCK), table.slice(BLOCK)
                held = matrix(now.column("vector"))
                at = _unit(held) @ axes
                values = now.column("id")[0].as_py(), now.column("id").to_numpy().tobytes(), now.column("weight").to_numpy().tobytes(), held.tobytes(), at.min(0).tolist(), at.max(0).tolist()
                yield pa.record_batch([pa.array([v]) for v in values], ["block", "ids", "weights", "vectors", "low", "high"])
            rest = table.to_batches() if table is not None else []

    parts = distinct.count() // (4 * BLOCK) + 1
    ordered = distinct.mapInArrow(placed, f"id long, weight long, vector {kind}, cells array<long>").repartitionByRange(parts, "cells", "id").sortWithinPartitions("cells", "id")
    kept = written(ordered.mapInArrow(blocks, "block long, ids binary, weights binary, vectors binary, low array<double>, high array<double>"), "vector_blocks")

    sides = [kept.select(*(F.col(c).alias(f"{c}_{k}") for c in kept.columns)) for k in "ab"]
    apart = F.aggregate(F.zip_with(F.arrays_zip("low_a", "high_a"), F.arrays_zip("low_b", "high_b"), lambda a, b: F.greatest(F.lit(0.0), a["low_a"] - b["high_b"], b["low_b"] - a["high_a"])), F.lit(0.0), lambda t, x: t + x * x)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.RecordBatch] = []
        for batch in batches:
            for row in batch.to_pylist():
                found.append(_joined(row, number, axes, eps, threshold))
                if sum(map(len, found)) > LINKS_HELD:
                    yield _combined(found)
                    found = []
        if found:
            yield _combined(found)

    # A nested loop reads blocks again for other partners. A join by key would write each of them to disk once per partner.
    near = sides[0].hint("shuffle_replicate_nl").join(sides[1], (F.col("block_a") <= F.col("block_b")) & (apart <= eps * eps))
    near = near.select(*(f"{c}_{k}" for c in ("block", "ids", "weights", "vectors") for k in "ab"))
    met = written(near.mapInArrow(joined, "id long, n_links long, least long"), "vector_links", rows_at_once=4)
    groups = connected_components(met.select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = copies.join(met.groupBy("id").agg(F.sum("n_links").alias("n")), "id", "left").join(groups, "id", "left")
    linked = linked.select("key", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    found = keys.join(linked, "key").select("id", "n_links", "component_id")
    everything = keyed_rows(vectors, id_col, vector_col, "vector").select("id")
    return everything.join(found, "id", "left").select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _combined(found: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The links of several joins with one row per vector: the sum of its links and the smallest id reached over all of them."""
    ids, links, least = (np.concatenate([x.column(c).to_numpy() for x in found]) for c in ("id", "n_links", "least"))
    known, place = np.unique(np.r_[ids, least], return_inverse=True)
    labels = merge_labels(np.arange(len(known)), place[: len(ids)], place[len(ids) :])
    total = np.zeros(len(known), np.int64)
    np.add.at(total, place[: len(ids)], links)
    return pa.record_batch({"id": known, "n_links": total, "least": known[labels]})


def _joined(row: dict, number: type, axes: np.ndarray, eps: float, threshold: float) -> pa.RecordBatch:
    """Links between two blocks, or within one: per vector, the weight of its links and the smallest id it reaches."""
    same = row["block_a"] == row["block_b"]
    ids_a, ids_b = (np.frombuffer(row[f"ids_{k}"], np.int64) for k in "ab")
    weight_a, weight_b = (np.frombuffer(row[f"weights_{k}"], np.int64) for k in "ab")
    unit_a, unit_b = (_unit(np.frombuffer(row[f"vectors_{k}"], number).reshape(-1, len(axes))) for k in "ab")
    at_a, at_b = unit_a @ axes, unit_b @ axes
    short_a, short_b = unit_a.astype(np.float32), unit_b.astype(np.float32)
    links_a, links_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ids = ids_a if same else np.r_[ids_a, ids_b]
    rank = np.argsort(np.argsort(ids))  # labels are ranks of ids, so that the smallest id names its group
    labels, shift = np.arange(len(ids)), 0 if same else len(ids_a)
    open_ = [(0, len(ids_a), 0, len(ids_b))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        if same and b_end <= a or _gap(at_a[a:a_end].min(0), at_a[a:a_end].max(0), at_b[b:b_end].min(0), at_b[b:b_end].max(0)) > eps:
            continue
        if max(a_end - a, b_end - b) > LEAF:
            mid_a, mid_b = (a + a_end) // 2, (b + b_end) // 2
            open_ += [(*x, *y) for x in {(a, mid_a), (mid_a, a_end)} for y in {(b, mid_b), (mid_b, b_end)} if x[0] < x[1] and y[0] < y[1]]
            continue
        i, j = np.nonzero(short_a[a:a_end] @ short_b[b:b_end].T >= threshold - 1e-4)
        i, j = i + a, j + b
        if same:
            i, j = i[i < j], j[i < j]
        exact = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
        i, j = i[exact], j[exact]
        np.add.at(links_a, i, weight_b[j])
        np.add.at(links_a if same else links_b, j, weight_a[i])
        labels = merge_labels(labels, rank[i], rank[j + shift])
    links = links_a if same else np.r_[links_a, links_b]
    found = links > 0
    return pa.record_batch({"id": ids[found], "n_links": links[found], "least": np.sort(ids)[labels[rank]][found]})
