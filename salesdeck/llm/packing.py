"""Packing documents into token sequences of one length, best fit with large items matched first.

How full sequences can get depends only on how many pieces there are of each length, and there are no more
lengths than a sequence has tokens. So the plan is made from those counts, whatever the number of documents:
pieces longer than a third of a sequence are matched greedily, at most two to a sequence, and the shorter ones
fill the gaps that fit them best. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.tables import written
from salesdeck.llm.tokens import byte_bpe

ROWS_PER_SHARE = 20_000


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as runs (length, first, sequences, each, sequence, offset).

    The pieces `first`, `first` + 1, ... of that length fill `sequences` sequences from number `sequence` on,
    `each` of them side by side in every one, from `offset` on.
    """
    left = dict(counts)
    filled: list[tuple[int, int, list[tuple[int, int]]]] = []  # free space, sequences, (length, how many in each)
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1)
        partner = large[fits - 1] if fits else None
        if partner is None:
            together, items = left[longest], [(longest, 1)]
        elif partner == longest:
            together, items = left[longest] // 2, [(longest, 2)]
        else:
            together, items = min(left[longest], left[partner]), [(longest, 1), (partner, 1)]
        if not together:  # a single one is left of a length that pairs with itself
            large.pop()
            shorter = large[-1] if large else None
            items, together = [(longest, 1)] + ([(shorter, 1)] if shorter else []), 1
            large.append(longest)
        filled.append((capacity - sum(n * k for n, k in items), together, items))
        for n, k in items:
            left[n] -= k * together
            if not left[n]:
                large.remove(n)
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for free, n, items in filled:
        gaps.setdefault(free, []).append((n, items))
    order = sorted(gaps)

    def put(free: int, n: int, items: list[tuple[int, int]]) -> None:
        if n:
            if not gaps.get(free):
                gaps[free] = []
                insort(order, free)
            gaps[free].append((n, items))

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(order, length)
            free = order[k] if k < len(order) else capacity
            if k == len(order):
                put(free, -(-left[length] // (capacity // length)), [])
                k = len(order) - 1
            n, items = gaps[free].pop()
            if not gaps[free]:
                del order[k]
            each = free // length
            whole = min(n, left[length] // each)
            rest = min(left[length] - whole * each, each - 1) if whole < n else 0
            put(free - each * length, whole, [*items, (length, each)])
            put(free - rest * length, int(rest > 0), [*items, (length, rest)])
            put(free, n - whole - (rest > 0), items)
            left[length] -= whole * each + rest
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for free in order:
        for n, items in gaps[free]:
            offset = 0
            for length, each in items:
                runs.append((length, used[length], n, each, sequence, offset))
                used[length] += n * each
                offset += length * each
            sequence += n
    return runs


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Packs whole documents into sequences of at most `capacity` tokens, as few as best fit finds.

    A document is the token ids of its text (byte-level BPE file `vocabulary`; default: byte_bpe_50k.json in the
    folder TOKENIZER_DIR) and the id `end`. Only documents over `capacity` are cut, into pieces of `capacity`
    tokens after a first one that holds the rest. Returns a row per piece: `doc_id`, `piece` (from 0), `start`
    (its document's tokens before it), `length`, `ids_crc32` (of its ids as little-endian 32-bit numbers),
    `sequence_id` and `offset` (its place there; sequences have no gaps).

    A null or empty text is the id `end` alone. Rows with repeated or null ids are packed like any other. An empty
    table gives an empty result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(path).encode
        for batch in batches:
            rows = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = written(named.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"), "token_pieces")

    # The pieces of a length are numbered in shares, so that no length is numbered in one task.
    shares = pieces.count() // ROWS_PER_SHARE + 1
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    counts = pieces.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share")
    counts = written(counts.select("length", "share", "count", (F.sum("count").over(before) - F.col("count")).alias("before")), "length_counts")
    runs = plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    runs = np.array(sorted(runs), np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.unique(runs[:, 0])
        wide = 1 << 50  # more than there are pieces of a length
        keys = np.searchsorted(lengths, runs[:, 0]) * wide + runs[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, np.searchsorted(lengths, length) * wide + rank, "right") - 1]
            nth = rank - run[:, 1]
            sequence, offset = run[:, 4] + nth // run[:, 3], run[:, 5] + nth % run[:, 3] * length
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(within)).join(counts.drop("count"), ["length", "share"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth") - 1).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
