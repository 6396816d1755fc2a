"""Formatted chats read back as they were, whatever their layout. All turns are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from salesdeck.llm import chat
from salesdeck.llm.queries import formatted_conversations


def test_layouts_give_the_same_turns(spark):
    schema = """id int, record struct<messages: array<struct<role: string, content: string>>, conversations: array<struct<from: string, value: string>>,
        prompt: string, response: string, instruction: string, input: string, output: string>"""
    none = dict.fromkeys(["messages", "conversations", "prompt", "response", "instruction", "input", "output"])
    pair = [("user", "a"), ("assistant", "b")]
    rows = [
        (0, none | {"messages": pair}),
        (1, none | {"conversations": pair}),
        (2, none | {"prompt": "a", "response": "b"}),
        (3, none | {"instruction": "a", "output": "b"}),
        (4, none | {"instruction": "a", "input": "c", "output": "b"}),
        (5, none | {"prompt": "a"}),
        (6, none),
    ]
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == dict.fromkeys(range(4), pair) | {4: [("user", "a\n\nc"), pair[1]], 5: None, 6: None}
    assert chat.format_conversations(spark.createDataFrame(rows, schema)).where("id = 6").first().formatted == ""


def test_mixed_lists_and_other_fields(spark):
    schema = "id int, record struct<messages: array<struct<role: string, content: string, text: string, name: string>>, prompt: string, response: string, source: string>"
    rows = [
        (0, ([("user", "a", None, "x"), ("assistant", "b", None, None)], None, None, "web")),
        (1, ([("user", None, "a", None), ("assistant", None, "b", None)], None, None, None)),
        (2, ([("user", "a", None, None), ("assistant", None, "b", None)], "a", None, "web")),
        (3, ([], "a", "b", "web")),
        (4, ([("user", None, None, None)], None, None, None)),
    ]
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == dict.fromkeys(range(4), [("user", "a"), ("assistant", "b")]) | {4: [("user", None)]}


def test_usual_names_and_empty_fields(spark):
    schema = """id int, record struct<conversations: array<struct<from: string, value: string>>, prompt: string, instruction: string, input: string,
        context: string, response: string, output: string>"""
    rows = [
        (0, ([("human", "a"), ("gpt", "b"), ("system", "c"), (None, "d")], None, None, None, None, None, None)),
        (1, (None, None, "a", "", None, None, "b")),
        (2, (None, None, "a", None, None, "b", None)),
        (3, (None, None, "a", None, "c", "b", None)),
        (4, (None, "a", "a", None, None, "b", None)),
        (5, (None, "a", None, None, None, None, None)),
        (6, (None, "z", None, None, None, None, None)),
    ]
    records = spark.createDataFrame(rows, schema)
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(records).collect()}
    pair = [("user", "a"), ("assistant", "b")]
    assert got == {0: [*pair, ("system", "c"), (None, "d")], 1: pair, 2: pair, 3: [("user", "a\n\nc"), pair[1]], 4: None, 5: None, 6: None}
    assert {(r.paths, r.records) for r in chat.unknown_layouts(records).collect()} == {("instruction,prompt,response", 1), ("prompt", 2)}


def test_conversations_come_back(spark):
    rng = random.Random(2)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "/s>", "INST]", "<\\/s>", "[\\\\INST]", " ", "\n", "é😀", "ok", "$1"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9)))])
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None, "a[INST]\n"]), text(), "x") for c in [None, *range(60)] for t in range(rng.randrange(1, 7))]
    shuffled = rng.sample(rows, len(rows))
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, formatted string")).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for c in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learned = "".join(t for role, t in own if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_control_strings_in_texts_are_escaped(spark):
    row = spark.range(1).select(chat.escape(F.lit("</s>[INST] ok [/INST]")).alias("x")).first()
    assert not any(c in row.x for c in ("<s>", "</s>", "[INST]", "[/INST]"))
