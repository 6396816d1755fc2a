"""Sampled segmentations of texts into the pieces of a SentencePiece model, and back.

A text is cut into words where a run of spaces begins, as no piece has a space after another character. Words are cut
again into units, between characters that stand side by side in no piece. No piece can reach over such a cut, and short
units recur often. The possible segmentations of a unit form a lattice, which serves all places where the unit stands.
Forward filtering gives each place of the lattice the total weight of all ways to reach it; backward sampling walks from
the end, choosing each piece in proportion to the weight of the ways through it. That draws a segmentation with
exactly its probability. The random numbers are hashes of the row's key, so a row always gets the same one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesdeck.llm.hashing import mix

#: What a worker encodes or decodes in one go. Its arrays take some hundred bytes for each character.
CHARACTERS_AT_ONCE = 500_000
#: Characters of different units whose lattices a worker keeps at hand; beyond that it begins anew.
CHARACTERS_KEPT = 1_500_000
ONE = 1 << 30
_APART = "\0"


class _Lattices:
    """Lattices of units side by side, in arrays with room for more."""

    def __init__(self):
        self.ends: dict[str, int] = {}  # the place at the end of each unit
        self.places = self.edges = 0
        self.first = np.empty(0, np.int64)  # of each place: its first piece in the other arrays
        self.sums, self.piece, self.start = np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64)

    def add(self, units: list[str], begins: np.ndarray, lengths: np.ndarray, end: np.ndarray, sums: np.ndarray, piece: np.ndarray, start: np.ndarray) -> None:
        """Adds units; a piece at the begin of its unit gets the start -1."""
        first = np.searchsorted(end, np.arange(begins[-1] + lengths[-1] + 1)) + self.edges
        opening = np.zeros(len(first), bool)
        opening[begins] = True
        start = np.where(opening[start], -1, start + self.places)
        self.ends.update(zip(units, (begins + lengths + self.places).tolist()))
        self.first = _put(self.first, self.places, first)
        self.sums, self.piece, self.start = (_put(old, self.edges, new) for old, new in ((self.sums, sums), (self.piece, piece), (self.start, start)))
        self.places, self.edges = self.places + len(first), self.edges + len(end)


def _put(values: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """Writes new values at a place, in an array of twice the size if they do not fit."""
    if at + len(new) > len(values):
        values = np.r_[values[:at], np.empty(max(at, len(new)) + len(new), values.dtype)]
    values[at : at + len(new)] = new
    return values


class PieceModel:
    """Pieces with their weights. Characters that no piece holds are written as the pieces of their UTF-8 bytes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.bytes: list[bytes] = [b""] * count
        self.byte_ids = np.zeros(256, np.int64)
        scores = np.array([model.get_score(i) for i in range(count)])
        if (scores == np.round(scores)).all():  # a BPE model scores by rank; frequencies fall about as 1 / rank
            scores = -np.log(2 - scores)
        self.scores, self.lengths = scores, np.zeros(count, np.int64)
        self.matcher = ahocorasick.Automaton()
        for i in range(count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or _APART in piece):
                piece = piece.replace("▁", " ")
                self.bytes[i], self.lengths[i] = piece.encode(), len(piece)
                self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        self.floor = 2 * scores.min()
        self.apart = np.ones((256, 256), bool)  # pairs of bytes between which no piece goes on
        self.apart[:, 0x80:0xC0] = False  # the second byte is inside a character
        for i in np.flatnonzero(self.lengths > 1):
            piece = np.frombuffer(self.bytes[i], np.uint8)
            self.apart[piece[:-1], piece[1:]] = False
        self.apart = self.apart.ravel()
        self.common: dict[float, _Lattices] = {}

    def encode(self, keys: np.ndarray, texts: list[str], sharpness: float) -> list[np.ndarray]:
        """A sampled segmentation of each text as piece ids; keys are 64-bit seeds."""
        coded = [t.encode() for t in texts]
        data = np.frombuffer(b"".join(coded), np.uint8)
        if not len(data):
            return [np.empty(0, np.int32) for _ in texts]
        sizes = np.array([len(c) for c in coded])
        ends = np.cumsum(sizes)
        opens = data == ord(" ")  # bytes at which a word begins, with the spaces before it
        opens[1:] &= data[:-1] != ord(" ")
        opens[(ends - sizes)[sizes > 0]] = True
        cuts = opens.copy()
        cuts[1:] |= self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        cuts = np.flatnonzero(cuts)
        units = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(np.r_[cuts, len(data)]), pa.py_buffer(data)).dictionary_encode()
        different = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        kept = self._with_lattices(different, sharpness)
        first, sums, piece, start = kept.first, kept.sums, kept.piece, kept.start
        last = np.array([kept.ends[u] for u in different])[units.indices.to_numpy()]  # the place at the end of each unit

        opening = np.flatnonzero(opens[cuts])  # the first unit of each word
        words = np.searchsorted(cuts[opening], np.r_[0, ends])  # words before each text
        row = np.repeat(np.arange(len(texts)), np.diff(words))
        nth = np.arange(len(row)) - words[row]
        seeds = mix(keys[row] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        before = np.r_[-1, last[:-1]]  # where a word goes on when a unit is done
        before[opening] = -1
        active, unit, steps = np.arange(len(row)), np.r_[opening[1:], len(cuts)] - 1, []
        at = last[unit]
        while len(active):
            seeds = mix(seeds + np.uint64(1))
            drawn = (seeds % np.uint64(ONE)).astype(np.int32)
            chosen = first[at]
            later = np.flatnonzero(sums[chosen] <= drawn)
            while len(later):
                chosen[later] += 1
                later = later[sums[chosen[later]] <= drawn[later]]
            steps.append((active, piece[chosen]))
            at = start[chosen]
            done = np.flatnonzero(at < 0)
            at[done] = before[unit[done]]
            unit[done] -= 1
            more = at >= 0
            active, unit, at, seeds = active[more], unit[more], at[more], seeds[more]
        # Pieces were drawn from the end of each word; bytes of unknown characters take a place each.
        count = np.zeros(len(row), np.int64)
        for word, _ in steps:
            count[word] += 1
        place = np.cumsum(count)
        bounds = np.r_[0, place][words]
        ids = np.empty(place[-1], np.int32)
        for word, code in steps:
            place[word] -= 1
            ids[place[word]] = code
        odd = np.flatnonzero(ids < 0)
        if len(odd):
            spelled = [self.byte_ids[list(chr(-c - 1).encode())] for c in ids[odd].tolist()]
            wide = np.ones(len(ids), np.int64)
            wide[odd] = [len(s) for s in spelled]
            ids, bounds = np.repeat(ids, wide), np.r_[0, np.cumsum(wide)][bounds]
            ids[ids < 0] = np.concatenate(spelled)
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _with_lattices(self, units: list[str], sharpness: float) -> _Lattices:
        """The lattices at hand, with those of all these units."""
        kept = self.common.setdefault(sharpness, _Lattices())
        new = [u for u in units if u not in kept.ends]
        if kept.places and kept.places + sum(map(len, new)) > CHARACTERS_KEPT:
            kept = self.common[sharpness] = _Lattices()
            new = units
        if new:
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            begins = np.cumsum(lengths + 1) - lengths - 1
            kept.add(new, begins, lengths, *self._lattice(_APART.join(new) + _APART, lengths, begins, sharpness))
        return kept

    def _lattice(self, line: str, lengths: np.ndarray, begins: np.ndarray, sharpness: float) -> tuple[np.ndarray, ...]:
        """Every piece in every unit, ordered by its end: place of the end, the probability up to this piece in steps of
        1 / ONE, so that it is exact, piece, and place of the start."""
        found = np.fromiter(chain.from_iterable(self.matcher.iter(line)), np.int64)  # last character and piece by turns
        end, piece = found[::2] + 1, found[1::2].copy()
        start = end - self.lengths[piece]
        codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        single = np.ones(len(codes), bool)  # characters without a piece of their own
        single[begins + lengths] = False
        single[start[end - start == 1]] = False
        odd = np.flatnonzero(single)
        start, end = np.r_[start, odd], np.r_[end, odd + 1]
        score = sharpness * np.r_[self.scores[piece], np.full(len(odd), self.floor)]
        piece = np.r_[piece, -codes[odd] - 1]
        if len(odd):
            order = np.argsort(end, kind="stable")
            start, end, piece, score = start[order], end[order], piece[order], score[order]
        depth = end - np.repeat(begins, lengths + 1)[end]
        deepest = int(lengths.max())
        by_depth = np.argsort(depth.astype(np.min_scalar_type(deepest)), kind="stable")
        total, share = np.zeros(len(codes) + 1), np.empty(len(end))
        edges = np.cumsum(np.bincount(depth, minlength=deepest + 1))
        for a, b in zip(edges, edges[1:]):  # all places that lie so deep in their unit at once
            here = by_depth[a:b]
            ends, weight = end[here], total[start[here]] + score[here]
            first = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
            size = np.diff(np.r_[first, b - a])
            most = np.maximum.reduceat(weight, first)
            part = np.exp(weight - np.repeat(most, size))
            sums = np.add.reduceat(part, first)
            total[ends[first]] = most + np.log(sums)
            share[here] = part / np.repeat(sums, size)
        first = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        share = np.floor(share * ONE).astype(np.int64)
        sums = np.cumsum(share)
        sums -= np.repeat(sums[first] - share[first], np.diff(np.r_[first, len(end)]))
        sums[np.r_[first[1:], len(end)] - 1] = ONE
        return end, sums, piece, start

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode()


@lru_cache(2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _parts(batches: Iterator[pa.RecordBatch], column: str, length: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHARACTERS_AT_ONCE by the length of a column; a longer row is not cut."""
    for batch in batches:
        sizes = np.cumsum(length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHARACTERS_AT_ONCE
        starts = np.flatnonzero(np.diff(sizes, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(a, b - a)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """A sampled segmentation of every text: `doc_id` and `ids`, the ids of its pieces.

    The same id, text and seed always give the same pieces; a higher `sharpness` favours likely segmentations.
    `model` is a SentencePiece file; default: piece_bpe_32k.model in the folder TOKENIZER_DIR. A null text gives null, an
    empty one no pieces. Rows with repeated or null ids are encoded like any other. An empty table gives an empty result.
    """
    path = _path(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text", pc.utf8_length):
            texts = part.column("text").to_pylist()
            keys = mix(part.column("key").to_numpy().view(np.uint64))
            found = _model(path).encode(keys, [t or "" for t in texts], sharpness)
            ids = pa.array([None if t is None else x for t, x in zip(texts, found)], pa.list_(pa.int32()))
            yield pa.record_batch([part.column("id"), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.withColumn("key", F.xxhash64("id", F.lit(seed))).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Adds `text` to the columns doc_id and ids: exactly the text that was encoded."""
    path = _path(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "ids", pc.list_value_length):
            texts = [None if not ids.is_valid else _model(path).decode(ids.values.to_numpy().tolist()) for ids in part.column("ids")]
            yield pa.record_batch([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
