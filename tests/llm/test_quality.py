"""Quality scores: held-out accuracy on made-up texts, the compiled rules against plain Python, and odd tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from salesdeck.llm.quality import RuleModel, score_quality, statistics, train

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain sentences are good; shouted, repeated and garbled ones are not."""
    rng, rows = random.Random(4), []
    for i in range(600):
        words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
        text = " ".join(w + rng.choice(["", "", "", ",", "."]) for w in words)
        bad = i % 4 == 0
        if bad:
            text = rng.choice([text.upper() + "!!", " ".join(w for w in words[:9] for _ in range(9)), text.replace(" ", " # | ")])
        rows.append((i, text, int(not bad)))
    return rows


def test_learns_what_held_out_labels_say(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus] + [(1000, None, None), (1001, "", None), (1001, "", None), (None, "a b", None)], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in corpus if i % 3] + [(1, None), (None, 1), (7777, 1), (1000, 1)], LABELS)
    model = train(docs, labels)
    got = score_quality(docs, model).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 604 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1000] == scores[1001]
    held_out = [(scores[i] >= 0.5) == q for i, _, q in corpus if i % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert train(docs, labels, rows=100).rules != model.rules  # learned from fewer rows


def test_rules_add_up_in_log_odds(spark):
    rules = {(("characters", True, 3.0),): 1.5, (("characters", True, 3.0), ("capitals", False, 0.5)): -4.0}
    docs = spark.createDataFrame([(1, "ab", ""), (2, "abcd", ""), (3, "ABCD", "")], DOCS)
    got = {r.doc_id: r.score for r in score_quality(docs, RuleModel(0.25, rules)).collect()}
    odds = {1: 0.25, 2: 0.25 + 1.5 - 4, 3: 0.25 + 1.5}
    assert got == pytest.approx({i: 1 / (1 + math.exp(-x)) for i, x in odds.items()})


def test_statistics_of_a_small_text(spark):
    row = spark.range(1).select(*(c.alias(n) for n, c in statistics(F.lit("Go go go now!!\n7 %")).items())).first().asDict()
    assert row == pytest.approx({"characters": 18, "word_length": 18 / 5, "capitals": 1 / 18, "digits": 1 / 18, "symbols": 1 / 18,
                                 "doubled_marks": 1 / 5, "sentence_ends": 1 / 5, "lines": 1 / 5, "repeated_words": 1 / 5})


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, "b", "")], DOCS)
    score = lambda rows: score_quality(docs, train(docs, spark.createDataFrame(rows, LABELS))).first().score
    assert score([]) == 0.5 and score([(1, 1), (2, 1)]) > 0.99 and score([(1, 0)]) < 0.01
    assert score_quality(docs.limit(0), RuleModel(0.0, {})).count() == 0
