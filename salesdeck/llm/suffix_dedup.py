"""Removing byte strings that occur earlier in the corpus, by grouping equal strings.

Anchors in the text (see `repeats`) bring every string together with its copies. They are range-partitioned by the hash
of the bytes at the anchor, and each range is sorted by that hash, then by the hash of the string around it. Neighbours
with equal hashes are copies, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesdeck.llm.hashing import RollingHash, byte_codes
from salesdeck.llm.repeats import Units, merged, repeated_spans, texts
from salesdeck.llm.tables import keyed_rows

GRAM = 24


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by the first key, ties by the second, and so on.

    Each pass sorts only the rows that the keys before it have left tied, as multikey quicksort does.
    """
    order = np.argsort(keys[0], kind="stable")
    tied = np.r_[False, keys[0][order][1:] == keys[0][order][:-1]]
    for key in keys[1:]:
        open_ = np.flatnonzero(tied | np.r_[tied[1:], False])
        if not len(open_):
            break
        run = np.cumsum(~tied[open_])
        rows = order[open_]
        by_key = np.lexsort((key[rows], run))
        order[open_] = rows[by_key]
        tied[open_[1:]] &= key[order[open_]][1:] == key[order[open_]][:-1]
    return order


class Bytes(Units):
    """Single bytes; a string is repeated if it starts earlier in the corpus."""

    def codes(self, text):
        return byte_codes(text)

    def pack(self, text, rolling, start, end):
        return text[start:end]

    def unpack(self, packed):
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
        counts = np.diff(ends) - self.window + 1
        row = np.repeat(np.arange(len(packed)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        codes = RollingHash(byte_codes(packed.buffers()[2][ends[0] : ends[-1]])).grams(self.window)
        return row, offset, codes[(ends[:-1] - ends[0])[row] + offset].view(np.int64)

    def compare(self, leads, codes, ids, at):
        order = multikey_order(leads, codes, ids, at)
        leads, codes, ids, at = leads[order], codes[order], ids[order], at[order]
        new = np.r_[True, (leads[1:] != leads[:-1]) | (codes[1:] != codes[:-1])][: len(order)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        # A string that lies around two anchors comes twice; it does not repeat itself.
        return order, (ids != ids[first]) | (at != at[first])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts earlier in the corpus.

    Earlier means a smaller id, or the same document and an earlier start. Documents are UTF-8 bytes and
    are all judged as they came in, not on what is left. Returns a row per id: `doc_id`, `text` as it was,
    `spans` (start and end of each removed run, in bytes) and `kept` (the remaining bytes, as binary).
    With `whole_characters`, characters that a cut went through are left out of `kept` too, so that it is text.

    A null or empty text has no spans and keeps nothing; of copies, the one with the smallest id stays whole.
    An empty table gives an empty result. Null and repeated ids: see `tables.keyed_rows`.
    """
    units = Bytes(length, min(GRAM, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for (_, text), found in zip(texts(batch), batch.column("spans")):
                runs = merged(found, len(text)).tolist()
                ends = [0, *(x for run in runs for x in run), len(text)]
                left = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(left.decode(errors="ignore").encode() if whole_characters and runs else left)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column("id"), batch.column("text"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "text", "spans", "kept"])

    found = repeated_spans(keyed_rows(docs, id_col, text_col, "text"), units, "repeated_bytes")
    return found.mapInArrow(cut, "doc_id long, text string, spans array<struct<start: long, end: long>>, kept binary")
