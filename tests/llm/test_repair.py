"""Repairs of conversation structure against a search over all edits, on made-up chats."""

import heapq
import itertools
import random

from salesdeck.llm.repair import repair_conversations
from salesdeck.llm.repair_costs import LETTERS, SYMBOLS, cheapest_repairs


def cheapest(symbols):
    """Least cost, and of the edits that have it the first by letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(symbols) and last in ("", "a"):
            return cost, audit
        need = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, need))
        if i < len(symbols):
            role, more = symbols[i].lower(), 5 * symbols[i].isupper()
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            if role != "x":
                heapq.heappush(queue, (cost + more + 1, audit + "R", i + 1, need))
            if role == need or role == "s" and last == "":
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, role))


def test_every_short_sequence_and_long_ones():
    rng = random.Random(5)
    sequences = ["".join(s) for n in range(4) for s in itertools.product(SYMBOLS, repeat=n)]
    sequences += ["".join(rng.choices(SYMBOLS, k=rng.randrange(60))) for _ in range(500)]
    found = cheapest_repairs(sequences)
    audits = ["".join(LETTERS[k] for k in found.letters[a:b]) for a, b in zip(found.ends, found.ends[1:])]
    assert list(zip(found.costs.tolist(), audits)) == [cheapest(s) for s in sequences]


def test_very_long_conversation():
    found = cheapest_repairs(["ua" * 5_000, "", "x" * 5_001])
    assert found.costs.tolist() == [0, 0, 10_002] and found.ends.tolist() == [0, 10_000, 10_000, 15_001]


def test_faults_edits_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Yes. \n"),
        (2, None, "assistant", "Well."), (2, 2, "assistant", "Good."),
        (3, 0, None, None), (3, 1, "tool", "42."), (3, 2, "assistant", "It is 42"),
        (None, 0, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn int, role string, text string, fault string, place int")
    made = repair_conversations(table, spark.createDataFrame([(c,) for c in (1, 2, 3, 9, 9, None)], "conv_id long"))
    report = {r.conv_id: tuple(r)[1:] for r in made.report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 0, 0, 0, 1, 1, "RK"), 3: (0, 1, 0, 1, 2, 6, "DDD"), 9: (0, 0, 0, 0, 0, 0, "")}
    left = sorted(tuple(r) for r in made.turns.collect())
    assert left == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes. \n"), (2, 0, "user", "Well."), (2, 1, "assistant", "Good.")]


def test_one_role_only_and_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    made = repair_conversations(spark.createDataFrame([(1, k, "user", f"{k}.") for k in range(3)], schema))
    assert made.report.first().audit == "DKR" and made.report.first().cost == 3
    made = repair_conversations(spark.createDataFrame([], schema))
    assert made.report.count() == made.turns.count() == 0
