"""Removing passages that occur in earlier documents, by grouping equal windows of words.

Anchors in the text (see `repeats`) bring every window of words together with its copies. Equal windows have equal
hashes, and each one that a document with a smaller id holds too is a repeat. Repeated windows that meet or overlap
are joined, so passages may be of any length from one window on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesdeck.llm.hashing import RollingHash, byte_codes
from salesdeck.llm.repeats import Units, merged, repeated_spans, texts
from salesdeck.llm.tables import keyed_rows

GRAM = 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; words are parted by space, tab, newline, vertical tab, form feed or return."""
    inside = np.r_[False, ~_IS_SPACE[np.frombuffer(text, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class Words(Units):
    """Words; a passage is repeated if a document with a smaller id holds it."""

    def codes(self, text):
        return RollingHash(byte_codes(text)).spans(*word_bounds(text))

    def pack(self, text, rolling, start, end):
        windows = np.arange(start, end - self.window + 1)
        return rolling.spans(windows, windows + self.window).tobytes()

    def unpack(self, packed):
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
        counts = np.diff(ends) // 8
        row = np.repeat(np.arange(len(packed)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return row, offset, np.frombuffer(packed.buffers()[2][ends[0] : ends[-1]], np.int64)

    def compare(self, leads, codes, ids, at):
        order = np.lexsort((ids, codes, leads))
        leads, codes, ids = leads[order], codes[order], ids[order]
        entry = np.r_[True, (leads[1:] != leads[:-1]) | (codes[1:] != codes[:-1])][: len(order)]
        first_holder = ids[entry][np.cumsum(entry) - 1]
        return order, ids > first_holder


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every word covered by `length` consecutive words that a document with a smaller id holds too.

    Documents are judged as they came in, not on what is left. Returns a row per id: `doc_id`, `n_words`,
    `spans` (first word and end of each removed run) and `kept` (the remaining words, joined by one space).

    A null or empty text has no words; a document of fewer words than `length` keeps them all. Of copies, the
    one with the smallest id stays whole. An empty table gives an empty result. Null and repeated ids: see
    `tables.keyed_rows`.
    """
    units = Words(length, min(GRAM, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for (_, text), found in zip(texts(batch), batch.column("spans")):
                words = text.split()
                runs = merged(found, len(words)).tolist()
                ends = [0, *(x for run in runs for x in run), len(words)]
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b" ".join(w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "spans", "kept"])

    found = repeated_spans(keyed_rows(docs, id_col, text_col, "text"), units, "repeated_passages")
    return found.mapInArrow(cut, "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept string")
