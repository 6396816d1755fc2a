"""License notices in documents, in DataFrame functions only.

Two things are looked for: phrases, at every place where their words stand one after the other, and notices,
by an exact set-similarity join of runs of words with templates. Runs go on across line breaks, as notices are
often wrapped, and are longer than the template by as much as the share allows, so that comment marks or a few words
in between do no harm. A run matches if it holds a given share of the template's words, and all those that tell the
license from others. The words are put in
order of the number of texts that have them, rarest first. Texts are cut into overlapping parts that hold every run
whole. A part with a match must share one of the first few words of the template (prefix filter), and enough template
words must be left after the shared word on both sides (positional filter). Only in what passes are all runs compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.tables import keyed_rows

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Usual notices of public licenses, with the label each gives.
NOTICES = {
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-text",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
#: Words of a notice that tell its license from others with much the same notice; a run without them does not match.
TELLING = {
    "mit-notice": "mit",
    "apache-2.0": "apache 2",
    "gpl-3.0": "gnu 3",
    "gpl-text": "gnu",
    "cc-by-nc-4.0": "nc 4",
    "cc-by-4.0": "attribution 4",
    "mpl-2.0": "mozilla 2",
}
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The lower-case words of a text, each with a space of its own on either side."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), _BETWEEN_WORDS, "  "), F.lit(" "))


def _count_words(spaced: Column) -> Column:
    return F.regexp_count(spaced, F.lit("[^ ]+")).cast("long")


def _phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """id, n_words, n_base, first_word, last_word and base (labels) of texts with the column spaced."""
    found = []
    for phrase, label in phrases.items():
        words = phrase.split()
        needle = f" {'  '.join(words)} "
        ahead = f" {words[0]}(?= {needle[len(words[0]) + 2 :]})" if len(words) > 1 else needle
        places = F.struct(
            F.regexp_count("spaced", F.lit(ahead)).cast("long").alias("n"),
            _count_words(F.substring_index("spaced", needle, 1)).alias("first"),
            (F.col("n_words") - _count_words(F.substring_index("spaced", needle, -1)) - len(words)).alias("last"),
            F.lit(label).alias("label"),
        )
        found.append(F.when(F.contains("spaced", F.lit(needle)), places))
    hits = docs.withColumn("n_words", _count_words(F.col("spaced"))).select("id", "n_words", F.array_compact(F.array(*found)).alias("hits"))
    return hits.select(
        "id",
        "n_words",
        F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["n"]).alias("n_base"),
        F.array_min(F.transform("hits", lambda h: h["first"])).alias("first_word"),
        F.array_max(F.transform("hits", lambda h: h["last"])).alias("last_word"),
        F.transform("hits", lambda h: h["label"]).alias("base"),
    )


def _notices_by_run(spark: SparkSession, docs: DataFrame, notices: dict[str, str], telling: dict[str, str], share: float) -> DataFrame:
    """id, found (labels) and best (highest share of a template's words in a run) of texts with a matching run."""
    vocabulary = sorted({w for text in notices for w in text.split()})
    words = F.split(F.replace(F.trim("spaced"), F.lit("  "), F.lit(" ")), " ")
    counted = docs.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    frequency = {r.word: r["count"] for r in counted.collect()}  # one row for each word of the templates at most
    ordered = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for text, label in notices.items():
        template = sorted(set(text.split()), key=ordered.index)
        needed, width = ceil(share * len(template) - 1e-9), ceil(len(text.split()) / share - 1e-9)
        rows += [(w, k, label, template, telling.get(label, "").split(), needed, width) for k, w in enumerate(template[: len(template) - needed + 1])]
    prefixes = spark.createDataFrame(rows, "word string, place int, label string, template array<string>, telling array<string>, needed int, width int")
    rare = F.array(*(F.lit(w) for w in sorted({r[0] for r in rows})))

    # Parts of twice the greatest width, one begun at every such width, hold every run whole.
    step = max(r[-1] for r in rows)
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    parts = docs.select("id", words.alias("words")).select("id", F.explode(F.transform(starts, lambda k: F.slice("words", k, 2 * step))).alias("part"))
    parts = parts.where(F.arrays_overlap("part", rare)).withColumn("held", F.array_intersect(F.array(*map(F.lit, ordered)), "part"))
    shared = parts.select("id", "part", "held", F.explode(F.array_intersect("held", rare)).alias("word")).join(F.broadcast(prefixes), "word")
    left = F.least(F.size("held") - F.array_position("held", F.col("word")) + 1, F.size("template") - F.col("place"))
    common = F.array_intersect("template", "held")
    near = shared.where(left >= F.col("needed")).where((F.size(common) >= F.col("needed")) & (common[0] == F.col("word")))  # once for each template
    near = near.where(F.size(F.array_except("telling", "held")) == 0)

    def overlap(run: Column) -> Column:
        return F.when(F.size(F.array_except("telling", run)) == 0, F.size(F.array_intersect(run, "template"))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("part") - F.col("width") + 1, F.lit(1)))
    runs = F.transform(starts, lambda k: overlap(F.slice("part", k, F.col("width"))))
    matches = near.select("id", "label", "template", "needed", F.array_max(runs).alias("overlap")).where("overlap >= needed")
    return matches.groupBy("id").agg(F.collect_set("label").alias("found"), F.max(F.col("overlap") / F.size("template")).alias("best"))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    telling: dict[str, str] = TELLING,
    share: float = 0.8,
) -> DataFrame:
    """Finds phrases and notices (both: lower-case words and the label they give) in every text.

    `telling` has, for the label of a notice, those of its words that no match may lack.

    Words are runs of ASCII letters, digits and non-ASCII characters, without case. Returns a row per id: `doc_id`,
    `n_words`, `n_base` (places of all phrases), `first_word` and `last_word` (the smallest and largest word number
    where one starts, from 0; else null), `base_labels` and `labels` (arrays, sorted; the latter with those of
    notices) and `score` (1 with a phrase, else the best share of a notice's words in a run, 0 without a match).

    A null or empty text has no words and no labels. An empty table gives an empty result. Null and repeated ids:
    see `tables.keyed_rows`.
    """
    texts = keyed_rows(docs, id_col, text_col, "text").select("id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("spaced", _spaced(F.col("text")))
    found = _phrase_places(texts, phrases).join(_notices_by_run(docs.sparkSession, texts, notices, telling, share), "id", "left")
    none = F.array().cast("array<string>")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_sort(F.array_distinct("base")).alias("base_labels"),
        F.array_sort(F.array_union("base", F.coalesce("found", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
