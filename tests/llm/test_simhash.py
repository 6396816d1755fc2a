"""SimHash groups against a brute-force version, on made-up rows."""

import random

import pytest
import xxhash

from salesdeck.llm import simhash
from salesdeck.llm.components import connected_components


def brute_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                group[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("size", [8192, 6], ids=["top nodes", "split nodes"])
def test_groups_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(simhash, "NODE_SIZE", size)
    monkeypatch.setattr(simhash, "ROWS_PER_GROUP", 300)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("The É quick brown fox jumps over it and runs".split()) for _ in range(n))
    long = text(900).split()
    near = [" ".join(w if rng.random() > 0.004 else "x" for w in long) for _ in range(60)]
    docs = [None, "", " \t", "one", "ONE", "two words", "a b", *near, *(text(rng.randrange(1, 60)) for _ in range(80)), near[0], near[0].upper()]
    rows = [(5 * i - 9, t, 1) for i, t in enumerate(docs)]
    rng.shuffle(rows)
    prints = {i: brute_print(t) for i, t, _ in rows}
    want = brute_groups(prints, 2)
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert len({want[i] for i in want}) < len(want) - 10


def test_no_documents(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 250), (250, 300)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {250: 250, 300: 250}
