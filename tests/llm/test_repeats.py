"""Removal of repeated words and bytes against brute-force versions, on made-up rows."""

import random

import pytest

from salesdeck.llm import repeats
from salesdeck.llm.substring_dedup import remove_repeated_passages
from salesdeck.llm.suffix_dedup import remove_repeated_bytes


def brute(docs, window, same_document):
    """Covered units of each document: {id: set of positions}; docs: {id: sequence}."""
    seen, covered = {}, {}
    for i in sorted(docs):
        own, hit = {}, set()
        for s in range(len(docs[i]) - window + 1):
            key = tuple(docs[i][s : s + window])
            if key in seen or same_document and key in own:
                hit.update(range(s, s + window))
            own[key] = True
        seen |= own
        covered[i] = hit
    return covered


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated lines, and odd ones."""
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["the", "añb", "of", "b", "cd", "word", "é"]) + str(rng.randrange(30)) for _ in range(n))
    shared, line = text(70), text(9)
    out = [text(rng.randrange(5, 300)) for _ in range(40)]
    out += [out[3], out[3], out[5] + " x", "y " + out[5], text(20) + " " + shared + " " + text(30), shared, text(60) + "\n" + shared]
    out += [" ".join(w if rng.random() > 0.02 else "edit" for w in out[k].split()) for k in range(30)]
    out += ["\n".join([line] * 40), "a" * 500, "a" * 120, "ab" * 300, "", None, "   ", "one", "é" * 90, text(60) + " " + line + " " + text(60)]
    out += [line + "\t" + text(30) + line for _ in range(30)]
    return [(3 * i - 50, t, "en") for i, t in enumerate(out)]


@pytest.mark.parametrize("size", [500_000, 100], ids=["one range", "many ranges and hot grams"])
def test_bytes_match_brute_force(spark, rows, monkeypatch, size):
    monkeypatch.setattr(repeats, "ANCHORS_PER_RANGE", size)
    monkeypatch.setattr(repeats, "SAMPLE", 2)
    monkeypatch.setattr(repeats, "CONTEXTS_PER_GROUP", size)
    monkeypatch.setattr(repeats, "CROWDED", size // 20)
    docs = {i: (t or "").encode() for i, t, _ in rows}
    want = brute(docs, 100, same_document=True)
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        assert {p for s in r.spans for p in range(s.start, s.end)} == want[r.doc_id]
        assert r.kept == bytes(b for p, b in enumerate(docs[r.doc_id]) if p not in want[r.doc_id])


@pytest.mark.parametrize("size", [500_000, 50], ids=["one range", "many ranges and hot grams"])
def test_words_match_brute_force(spark, rows, monkeypatch, size):
    monkeypatch.setattr(repeats, "ANCHORS_PER_RANGE", size)
    monkeypatch.setattr(repeats, "SAMPLE", 2)
    monkeypatch.setattr(repeats, "CONTEXTS_PER_GROUP", size)
    monkeypatch.setattr(repeats, "CROWDED", size // 20)
    docs = {i: (t or "").split() for i, t, _ in rows}
    want = brute(docs, 50, same_document=False)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        assert r.n_words == len(docs[r.doc_id])
        assert r.kept == " ".join(w for p, w in enumerate(docs[r.doc_id]) if p not in want[r.doc_id])


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (None, "c"), (2, None)], schema)
    assert sorted((r.doc_id, r.kept) for r in remove_repeated_bytes(twice).collect()) == [(1, b"b"), (2, b"")]
