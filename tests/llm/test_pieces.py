"""Sampled pieces: exact round trips, reproducible draws, and draws as likely as the lattice says. Texts are made up."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from salesdeck.llm import pieces
from salesdeck.llm.pieces import PieceModel, _parts, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL = PieceModel(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" ▁\n\0ab"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=5))
def test_round_trip(texts):
    found = MODEL.encode(np.arange(len(texts), dtype=np.uint64), texts, 1.0)
    assert [MODEL.decode(x.tolist()) for x in found] == texts


def test_draws_follow_the_weights():
    def ways(text):
        if not text:
            return {(): 0.0}
        return {(i, *rest): MODEL.scores[i] + w for n in range(1, len(text) + 1) if (i := MODEL.matcher.get(text[:n], None)) is not None for rest, w in ways(text[n:]).items()}

    for text in (" then", "a   b", "    if"):
        weights = {k: np.exp(w) for k, w in ways(text).items()}
        total, n = sum(weights.values()), 40_000
        seen = Counter(tuple(x.tolist()) for x in MODEL.encode(np.arange(n, dtype=np.uint64), [text] * n, 1.0))
        assert set(seen) <= set(weights)
        for k, w in weights.items():
            assert abs(seen[k] / n - w / total) < 0.01


def test_lattices_are_shared_by_words_with_equal_parts(monkeypatch):
    model, lattice, seen = PieceModel(PATH), PieceModel._lattice, []
    monkeypatch.setattr(PieceModel, "_lattice", lambda self, line, *rest: seen.append(len(line)) or lattice(self, line, *rest))
    texts = [" ".join(f"{a}\n{b}" for b in range(300)) for a in range(100)]  # 30,000 different words
    found = model.encode(np.arange(100, dtype=np.uint64), texts, 1.0)
    assert [model.decode(x.tolist()) for x in found] == texts
    assert sum(seen) < 5_000


def test_draws_do_not_depend_on_the_lattices_at_hand(monkeypatch):
    keys, texts = np.arange(60, dtype=np.uint64), [f"the {n}th house, naïve\n  if (x{n}) then 日本 {'again' * (n % 7)}" for n in range(60)]
    expected = [x.tolist() for x in PieceModel(PATH).encode(keys, texts, 1.0)]
    monkeypatch.setattr(pieces, "CHARACTERS_KEPT", 50)
    model = PieceModel(PATH)
    assert [model.encode(keys[i : i + 1], texts[i : i + 1], 1.0)[0].tolist() for i in range(60)] == expected


def test_tables(spark):
    texts = [None, "", " ", "a  b", "the house " * 3000, "x" * 5000, "naïve 日本▁ <s>"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(table)).collect()}
    assert [got[i].text for i in range(len(texts))] == texts
    again = {r.doc_id: r.ids for r in encode_pieces(table.repartition(3)).collect()}
    assert again == {i: r.ids for i, r in got.items()}
    assert again != {r.doc_id: r.ids for r in encode_pieces(table, seed=1).collect()}
    assert decode_pieces(encode_pieces(table.limit(0))).count() == 0


def test_large_batches_are_taken_in_parts():
    texts = ["é" * 100_000, None, "", *["a b " * 25_000] * 30, "x" * 900_000, "end"]
    batch = pa.record_batch({"text": texts})
    parts = [p.column("text").to_pylist() for p in _parts(iter([batch, batch.slice(0, 0)]), "text", pc.utf8_length)]
    assert sum(parts, []) == texts
    assert all(sum(len(t or "") for t in p) <= 600_000 or len(p) == 1 or max(len(t or "") for t in p) == 900_000 for p in parts)
    assert len(parts) >= 7
