"""SimHash near-duplicates, found with a hierarchical index of fingerprints in Gray order.

Fingerprints that differ in at most d bits agree wholly in one of any d + 1 parts of their bits. So the
top nodes of the index are masked bit patterns: one mask per part, and a node for each pattern under it.
Fingerprints go to their d + 1 nodes, each node is one unit of work, and a node with too many of them is
split by masking parts of its remaining bits as well. Within a node, fingerprints are sorted by Gray rank,
which puts similar ones side by side, and upper nodes hold the bits that a run of them shares. Two runs
whose shared bits differ too often already are skipped as a whole; the others are compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.components import connected_components, merge_labels
from salesdeck.llm.repeats import texts
from salesdeck.llm.tables import keyed_rows, written

SEED = 42
FAN_OUT = 8
NODE_SIZE = 8_192
ROWS_PER_GROUP = 100_000
PAIRS_AT_ONCE = 1_000_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles (runs of `shingle` words)."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashed = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], ">u8")
    each = hashed.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(each[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each code in the binary-reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _parts(mask: int, count: int) -> list[int]:
    """The bits outside the mask, in `count` parts, each joined with the mask."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k * len(free) // count : (k + 1) * len(free) // count]) for k in range(count)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_groups(nodes: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first of those it is linked with inside its node; both sorted by node, then Gray rank."""
    labels = np.arange(len(prints))
    # Levels from single fingerprints up: of each run, its children's range, its shared bits and where they lie.
    levels = [(nodes, labels, labels + 1, prints, np.full(len(prints), ~np.uint64(0)))]
    while True:
        node, _, _, shared, mask = levels[-1]
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        if len(first) == len(node):
            break
        place = np.arange(len(node)) - np.repeat(first, np.diff(np.r_[first, len(node)]))
        start = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(shared & mask, start)
        zeros = np.bitwise_and.reduceat(~shared & mask, start)
        levels.append((node[start], start, np.r_[start[1:], len(node)], ones, ones | zeros))
    top = np.arange(len(levels[-1][0]))
    open_ = [(len(levels) - 1, top, top)]
    while open_:
        level, a, b = open_.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            open_ += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        _, start, end, shared, mask = levels[level]
        near = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            labels = merge_labels(labels, a, b)
            continue
        wide = end[b] - start[b]
        count = (end[a] - start[a]) * wide
        pair = np.repeat(np.arange(len(a)), count)
        k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        one, two = start[a][pair] + k // wide[pair], start[b][pair] + k % wide[pair]
        keep = one <= two if level > 1 else one < two
        open_.append((level - 1, one[keep], two[keep]))
    return labels


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links a, b between the ids of fingerprints (columns id and print, each print once) that join all near ones."""
    masks = _parts(0, distance + 1)
    level = prints.select("id", "print", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    level = level.withColumn("pattern", F.col("print").bitwiseAND(F.col("mask")))
    settled = []
    while True:
        crowded = written(level.groupBy("mask", "pattern").count().where(F.col("count") > NODE_SIZE).drop("count"), "crowded_nodes")
        if crowded.isEmpty():
            settled.append(level)
            break
        settled.append(level.join(crowded, ["mask", "pattern"], "left_anti"))
        finer = F.create_map(*(x for m in masks for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in _parts(m, distance + 1))))))
        level = level.join(crowded, ["mask", "pattern"], "left_semi").select("id", "print", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
        level = written(level.withColumn("pattern", F.col("print").bitwiseAND(F.col("mask"))), "finer_nodes")
        masks = sorted({p for m in masks for p in _parts(m, distance + 1)})
    rows = settled[0].select("id", "print", "mask", "pattern")
    for more in settled[1:]:
        rows = rows.unionAll(more.select("id", "print", "mask", "pattern"))
    groups = (distance + 1) * prints.count() // ROWS_PER_GROUP + 1

    def joined(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        prints, mask, pattern = (table.column(c).to_numpy().view(np.uint64) for c in ("print", "mask", "pattern"))
        order = np.lexsort((gray_rank(prints), pattern, mask))
        mask, pattern = mask[order], pattern[order]
        nodes = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
        first = close_groups(nodes, prints[order], distance)
        linked = first != np.arange(len(first))
        return pa.table({"a": ids[order][linked], "b": ids[order][first[linked]]})

    return rows.groupBy(F.pmod(F.xxhash64("mask", "pattern"), F.lit(groups)).alias("part")).applyInArrow(joined, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by steps of at most `distance` differing bits.

    Words are parted by ASCII white space and compared without the case of A-Z; a text of fewer words than a
    shingle is one shingle. Returns a row per id: `doc_id`, `fingerprint` (long) and `component_id`, the smallest
    id of the group. A null or blank text has fingerprint zero and is linked like any other. An empty table
    gives an empty result. Null and repeated ids: see `tables.keyed_rows`.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle) for _, text in texts(batch)], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    each = written(keyed_rows(docs, id_col, text_col, "text").mapInArrow(prints, "id long, print long"), "fingerprints")
    # Equal fingerprints are one node: the smallest of their ids stands for them.
    distinct = written(each.groupBy("print").agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = connected_components(written(_links(distinct, distance), "fingerprint_links"))
    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return each.join(named, "print").select(F.col("id").alias("doc_id"), F.col("print").alias("fingerprint"), "component_id")
