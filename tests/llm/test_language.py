"""Language identification on held-out rows, made up from a few words of each language."""

import random

import numpy as np

from salesdeck.llm.language import Frequencies, LanguageModel, identify, train

WORDS = {
    "en": "the of and with thing house running there which shall weather".split(),
    "de": "der die und mit ding haus laufend welche soll wetter schön über".split(),
    "fr": "le la et avec chose maison courant laquelle doit météo été où".split(),
}


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[x], k=12)), x) for i in range(300) for x in [rng.choice(list(WORDS))]]
    model = train(spark.createDataFrame(rows[:200] + [(900, None, "en"), (901, "x", None), (None, "x", "xx")], "doc_id long, text string, lang string"), words=8)
    assert model.languages == ["de", "en", "fr"] and len(model.words) == 24
    asked = spark.createDataFrame(rows[200:] + [(900, None, ""), (901, "12 + _ ² !", ""), (902, "", ""), (903, "thinghouses", ""), (904, "日本", "")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in identify(asked, model).collect()}
    assert sum(got[i].lang_pred == x for i, _, x in rows[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 105
    assert [got[i].lang_pred for i in range(900, 904)] == ["und", "und", "und", "en"]
    assert got[904].lang_pred in model.languages


def test_rare_languages_and_stray_labels(spark):
    rng = random.Random(5)
    text = lambda x: " ".join(rng.choices(WORDS[x], k=12))
    rows = [(i, text("en"), "en") for i in range(600)] + [(600 + i, text("de"), "de") for i in range(3)] + [(700, "house zzz", "stray")]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), documents=60, words=9)
    assert model.languages == ["de", "en", "stray"]
    asked = [(i, text("de" if i % 2 else "en")) for i in range(60)]
    got = {r.doc_id: r.lang_pred for r in identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got == {i: "de" if i % 2 else "en" for i in range(60)}


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(none)
    assert identify(spark.createDataFrame([(1, "a", "")], none.schema), model).first().lang_pred == "und"
    assert identify(none, model).count() == 0


def test_words_scored_together():
    def held(keys):
        """Each key is held by one or two of three languages."""
        langs, logs = [0, 1, 2, 0], [-1.0, -2.0, -0.5, -4.0]
        edges = [min(k, 4) for k in range(len(keys))] + [4]
        return Frequencies({k: i for i, k in enumerate(keys)}, np.array(edges), np.array(langs), np.array(logs), np.array([-9.0, -8.0, -7.0]))

    model = LanguageModel(["a", "b", "c"], held(["one", "two", "three"]), held(["_on", "nly_", "t"]))
    got = model.scores(["two", "only", "tat", "zz", "one"])
    assert got.tolist() == [[-9, -2, -7], [-9, -2, -7], [-4, -8, -0.5], [0, 0, 0], [-1, -8, -7]]
    assert model.scores([]).shape == (0, 3)
