"""Finding stretches of documents that also occur earlier in the corpus.

Duplicate removal by words and by bytes both look for stretches of `window` units that occur more
than once. Comparing every stretch would shuffle many times the corpus, so documents are sampled at
anchors (see `hashing`): every repeated window holds an anchor gram that its copies hold at the same
place. The work runs in three steps:

1. Every anchor sends the codes of its gram and of its context (all windows around the gram) to one
   range of the gram codes. Where a whole context occurred before, all its windows are repeats.
2. Only anchors whose gram occurs in different contexts send the units around them, and their
   windows are compared one by one.
3. The repeated stretches come back to their documents.

The ranges are cut at sampled splitters. A gram that fills more than one range is hot: its anchors
are dealt over those ranges. In step 2, the windows around a gram with very many different contexts are
dealt by their own codes, so that no task gets a whole hot group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.hashing import RollingHash, anchors
from salesdeck.llm.tables import written

#: One in SAMPLE documents chooses the splitters; that share decides only how even the ranges are.
SAMPLE = 32
ANCHORS_PER_RANGE = 500_000
CONTEXTS_PER_GROUP = 5_000
#: The windows around a gram with more different contexts are dealt out over several groups, of about so many contexts.
CROWDED = 10_000
#: Rows with contexts or windows that a worker gathers before it sends them on.
ROWS_SENT = 20_000


class Units:
    """The units of a text, and what counts as an earlier use of a stretch of them."""

    def __init__(self, window: int, gram: int):
        """`window` units make a stretch that counts; `gram` units make an anchor."""
        self.window, self.gram, self.reach = window, gram, window - gram

    def codes(self, text: bytes) -> np.ndarray:
        """A 64-bit code for each unit."""
        raise NotImplementedError

    def pack(self, text: bytes, rolling: RollingHash, start: int, end: int) -> bytes:
        """What is needed to compare the windows between two units."""
        raise NotImplementedError

    def unpack(self, packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, offset in its row and code of each window of the packed rows."""
        raise NotImplementedError

    def compare(self, leads: np.ndarray, codes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order that puts equal stretches (by lead and code) side by side, and which of them, in it, repeat an earlier one."""
        raise NotImplementedError

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, gram code and context code of each anchor."""
        codes = self.codes(text)
        if len(codes) < self.window:
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        rolling = RollingHash(codes)
        grams = rolling.grams(self.gram)
        at = anchors(grams, self.reach + 1)
        starts = np.maximum(at - self.reach, 0)
        context = rolling.spans(starts, np.minimum(at + self.window, len(codes)))
        return at, grams[at], context + (at - starts).astype(np.uint64)


def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Id and UTF-8 bytes of each row; a null text is empty."""
    return ((i, t or b"") for i, t in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()))


def _token(grams: np.ndarray) -> np.ndarray:
    """The leading 52 bits of gram codes, by which ranges are cut (a double holds them exactly)."""
    return (grams.view(np.uint64) >> np.uint64(12)).astype(np.int64)


def _splitters(docs: DataFrame, units: Units, name: str) -> np.ndarray:
    """Tokens that cut the anchors into ranges of about equal size; those of hot grams repeat."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_token(units.anchors(text)[1]) for _, text in texts(batch)]
            yield pa.record_batch({"token": np.concatenate([*found, np.empty(0, np.int64)])})

    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).mapInArrow(tokens, "token long")
    sample = written(sample, f"{name}_splitters")
    ranges = SAMPLE * sample.count() // ANCHORS_PER_RANGE + 1
    if ranges == 1:
        return np.empty(0, np.int64)
    shares = [i / ranges for i in range(1, ranges)]
    return np.array(sample.agg(F.percentile_approx("token", shares, 20 * ranges)).first()[0], np.int64)


def repeated_spans(docs: DataFrame, units: Units, name: str) -> DataFrame:
    """Adds `spans` to the columns id and text: start and end of repeated stretches, in units.

    Spans may overlap, come in any order and reach beyond the end; null: none. Ids are unique.
    """
    splitters = _splitters(docs, units, name)
    hot = np.unique(splitters[1:][splitters[1:] == splitters[:-1]])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *units.anchors(text)) for i, text in texts(batch)]
            if not found:
                continue
            ids = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            at, grams, contexts = (np.concatenate([f[k] for f in found]) for k in (1, 2, 3))
            low = np.searchsorted(splitters, _token(grams), "left")
            wide = np.searchsorted(splitters, _token(grams), "right") - low
            part = low + np.where(wide > 1, ids % np.maximum(wide, 1), 0)
            yield pa.record_batch({"part": part, "gram": grams.view(np.int64), "context": contexts.view(np.int64), "id": ids, "at": at})

    def compared(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_numpy() for c in ("gram", "context", "id", "at")]
        order, repeats = units.compare(*columns)
        grams, contexts, ids, at = (c[order] for c in columns)
        new_gram = np.r_[True, grams[1:] != grams[:-1]]
        new_context = new_gram | np.r_[True, contexts[1:] != contexts[:-1]]
        group = np.cumsum(new_gram) - 1
        different, is_hot = np.bincount(group[new_context])[group], np.isin(_token(grams), hot)
        keep = repeats | is_hot | (different > 1)
        # All tasks have to deal a hot gram's windows alike, so only what all know of it counts.
        ranges = np.searchsorted(splitters, _token(grams), "right") - np.searchsorted(splitters, _token(grams), "left")
        spread = np.where(is_hot, ranges * ANCHORS_PER_RANGE, different) // CROWDED
        return pa.table({"id": ids[keep], "at": at[keep], "gram": grams[keep], "whole": repeats[keep], "spread": spread[keep]})

    uses = docs.mapInArrow(sent, "part long, gram long, context long, id long, at long")
    uses = written(uses.groupBy("part").applyInArrow(compared, "id long, at long, gram long, whole boolean, spread long"), name)
    groups = uses.where("not whole").count() // CONTEXTS_PER_GROUP + 1

    def placed_contexts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for (i, text), found in zip(texts(batch), batch.column("anchors")):
            codes = units.codes(text)
            rolling = RollingHash(codes)
            at, grams = (found.values.field(c).to_numpy() for c in ("at", "gram"))
            spread = found.values.field("spread").to_pylist()
            for p, g, dealt in zip(at.tolist(), grams.tolist(), spread):
                start, end = max(p - units.reach, 0), min(p + units.window, len(codes))
                data, shares = units.pack(text, rolling, start, end), dealt + 1
                windows = np.arange(start, end - units.window + 1)
                mine = np.unique(rolling.spans(windows, windows + units.window) % np.uint64(shares)).tolist() if dealt else [0]
                for share in mine:
                    yield (g + share) % groups, g, i, start, share, shares, data

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = placed_contexts(batch)
            while part := list(islice(rows, ROWS_SENT)):
                yield pa.record_batch([pa.array(c) for c in zip(*part)], ["part", "gram", "id", "start", "share", "shares", "data"])

    def resolved(table: pa.Table) -> pa.Table:
        chunks = [units.unpack(chunk) for chunk in table.column("data").chunks if len(chunk)]
        before = np.cumsum([0, *(len(chunk) for chunk in table.column("data").chunks if len(chunk))])
        row, offset, codes = (np.concatenate(c) for c in zip(*((r + b, o, c) for (r, o, c), b in zip(chunks, before))))
        share, shares = (table.column(c).to_numpy().view(np.uint64) for c in ("share", "shares"))
        if shares.max(initial=1) > 1:  # the other windows of these contexts are compared in other groups
            mine = codes.view(np.uint64) % shares[row] == share[row]
            row, offset, codes = row[mine], offset[mine], codes[mine]
        grams, ids, starts = (table.column(c).to_numpy()[row] for c in ("gram", "id", "start"))
        order, repeats = units.compare(grams, codes, ids, starts + offset)
        ids, at = ids[order[repeats]], (starts + offset)[order[repeats]]
        by_place = np.lexsort((at, ids))
        ids, at = ids[by_place], at[by_place]
        # Windows of one document that overlap or meet make one stretch.
        first = np.r_[True, (ids[1:] != ids[:-1]) | (at[1:] - at[:-1] > units.window)][: len(ids)]
        last = np.r_[first[1:], True][: len(ids)]
        return pa.table({"id": ids[first], "start": at[first], "end": at[last] + units.window})

    placed = docs.repartition("id")
    differing = uses.where("not whole").groupBy("id").agg(F.collect_list(F.struct("at", "gram", "spread")).alias("anchors"))
    near = (
        placed.join(differing, "id")
        .mapInArrow(contexts, "part long, gram long, id long, start long, share long, shares long, data binary")
        .groupBy("part")
        .applyInArrow(resolved, "id long, start long, end long")
    )
    near = written(near, f"{name}_near")
    whole = uses.where("whole").select("id", F.greatest(F.col("at") - units.reach, F.lit(0)).alias("start"), (F.col("at") + units.window).alias("end"))
    spans = whole.unionAll(near).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return placed.join(spans, "id", "left")


def merged(spans: pa.Scalar, n: int) -> np.ndarray:
    """The spans of one document as rows (start, end): sorted, apart from each other, within n units."""
    if not spans.is_valid:
        return np.empty((0, 2), np.int64)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
    np.subtract.at(edges, np.minimum(spans.values.field("end").to_numpy(), n), 1)
    inside = np.r_[False, np.cumsum(edges)[:n] > 0, False]
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
