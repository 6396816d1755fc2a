"""The corpus pipeline on made-up documents: what goes, what stays, and odd rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=5)) for _ in range(n))
    passage = text(40)
    texts = [text(100) for _ in range(40)]
    texts += [texts[0], texts[1], "", None, "123 456", text(60) + " " + passage, text(60) + " " + passage + " " + text(9)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, "x", None, None, None)], SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["language"]) == set(range(47)) - {42, 43, 44}
    assert set(kept["near_copies"]) == set(kept["repeated_text"]) == {*range(40), 45, 46}
    cut = kept["repeated_text"]
    assert cut[45].text == texts[45] and passage not in cut[46].text and cut[46].n_chars == len(cut[46].text)
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(cut)


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(["the house", "日本", "12 !", "", None])], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1}


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
