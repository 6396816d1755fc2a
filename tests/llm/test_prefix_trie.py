"""The trie of conversation prefixes against a walk over all prefixes, on made-up chats."""

import hashlib
import random

from salesdeck.llm.digests import joined_sha256
from salesdeck.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, block int, words int"


def expected(chats):
    """Node values by (smallest member, depth): parent, members, children, leaves, saved words."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for p, found in members.items():
        below = [q for q in members if q[: len(p)] == p]
        children = [q for q in below if len(q) == len(p) + 1]
        leaves = sum(not any(q[:-1] == x for q in members if q) for x in below)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        out[min(found), len(p)] = (min(members[p[:-1]]) if p else None, len(found), len(children), leaves, saved)
    return out


def test_matches_all_prefixes_across_blocks(spark):
    """Chats of up to 40 turns from a small choice, so that many share long openings; copies and prefixes of others too."""
    rng = random.Random(3)
    chats = {}
    for c in range(60):
        start = chats[rng.randrange(c)] if c and rng.random() < 0.7 else ()
        more = tuple((rng.choice(["user", "assistant"]), rng.choice(["", "one", "two words", "a  b\tc"])) for _ in range(rng.randrange(20)))
        chats[c] = (start[: rng.randrange(len(start) + 1)] + more)[:40]
    chats |= {100 + c: chats[c] for c in range(10)}
    rows = [(c, k, *turn, "x", 7, 7) for c, turns in chats.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in trie.nodes.collect()}
    assert got == expected(chats)
    ends = trie.ends.join(trie.nodes.select("node", "depth", "conv_id").withColumnRenamed("conv_id", "smallest"), "node").collect()
    assert {r.conv_id: chats[r.smallest][: r.depth] for r in ends} == chats and len(ends) == len(chats)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "late in the order", 0), (1, 0, "user", None, 0), (1, 0, "user", None, 0), (None, 0, "user", "lost", 0), (2, 5, "", "late in the order", 0)]
    nodes = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")).nodes.collect()
    # The null turn comes first, and its null role is empty, as in conversation 2; the repeated row is a turn of its own.
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in nodes) == [(1, 0, 2, 4), (1, 1, 2, 4), (1, 2, 1, 0), (1, 3, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).nodes.count() == 0


def test_digest_streams_pieces_in_order(spark):
    rows = [("a", k, str(k)) for k in range(2000)] + [("b", 0, None), (None, 1, "x"), (None, 0, "y")]
    got = {r.key: r.sha256 for r in joined_sha256(spark.createDataFrame(rows, "key string, place int, piece string"), "key", ["place"], "piece", ",").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {"a": digest(",".join(map(str, range(2000)))), "b": digest(""), None: digest("y,x")}
