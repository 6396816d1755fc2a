"""Packing: whole documents come back from the sequences, and few sequences are used. Texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesdeck.llm import packing


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_plan_places_every_piece_once(counts):
    bins, seen = defaultdict(list), defaultdict(list)
    for length, first, n, each, sequence, offset in packing.plan(counts, 30):
        seen[length] += range(first, first + n * each)
        for k in range(n * each):
            bins[sequence + k // each].append((offset + k % each * length, length))
    assert {n: sorted(v) for n, v in seen.items()} == {n: list(range(c)) for n, c in counts.items()}
    for items in bins.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= 30
    total = sum(n * c for n, c in counts.items())
    assert len(bins) <= max(total * 1.5 / 30 + 1, sum(c for n, c in counts.items() if n > 15) + total / 20 + 1)


def test_documents_come_back(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_SHARE", 20)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "naïve", "\n\n", "x1", "don't", "  "]) for _ in range(rng.randrange(120))) for _ in range(200)]
    texts += [None, "", "", "a <|endoftext|> b", "word " * 900, "日本語 " * 40]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(texts)
    for i, t in enumerate(texts):
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], 0
        for k, r in enumerate(pieces[i]):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids) and (len(pieces[i]) == 1) == (len(ids) <= 64)
    for items in bins.values():
        items.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(items, [*items[1:], (sum(items[-1]), 0)])) and items[0][0] == 0
        assert sum(items[-1]) <= 64
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
