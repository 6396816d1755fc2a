"""License scans against a brute-force version, on made-up texts."""

import random
import re
from math import ceil

from salesdeck.llm.licenses import NOTICES, PHRASES, TELLING, scan_licenses


def brute(text):
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in x))
    words = split(text or "")
    places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
    runs = lambda width: [set(words[k : k + width]) for k in range(max(1, len(words) - width + 1))]
    telling = lambda label, run: run.issuperset(TELLING.get(label, "").split())
    best = {label: max(telling(label, run) * len(set(n.split()) & run) / len(set(n.split())) for run in runs(ceil(len(n.split()) / 0.8))) for n, label in NOTICES.items()}
    more = {label for label, share in best.items() if share >= 0.8}
    base, starts = {label for _, label in places}, [k for k, _ in places]
    score = 1.0 if places else max([0.0, *(best[x] for x in more)])
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | more), score


def test_scan_matches_brute_force(spark):
    rng = random.Random(6)
    parts = [*PHRASES, *NOTICES, "MIT License", "MIT-License", "CC BY-NC 4.0.", "mit license mit license", "submit license", "über", "the", "of this software", "license", "\n", "\n", "...", "4"]
    texts = [None, "", "\n\n", "!!mit license", "mit licenses", "cc", *(" ".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(300))]
    texts += [" ".join(w for w in rng.choice(list(NOTICES)).split() if rng.random() > 0.15) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) == brute(texts[r.doc_id]), texts[r.doc_id]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wrapped_notices_and_long_paragraphs(spark):
    texts = {
        "bsd-text": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mpl-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "gpl-text": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
        "": "The album was released in May. " + "It sold well in all shops of the town. " * 9 + "Under the new rules a license is needed to play it.",
    }
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")).collect()
    labels = {r.doc_id: set(r.labels) - set(r.base_labels) for r in got}
    assert labels == {i: {x} - {""} for i, x in enumerate(texts)}


def test_similar_notices_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": set(),
        "Licensed under CC BY-NC 4.0": {"cc-by-nc-4.0"},
        "Released under the GPL license": set(),
        "Released under the MIT license": {"mit-notice"},
        "This work is licensed under the GNU General Public License version 2": set(),
        "This work is licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "Licensed under the Apache License, Version 1.1": set(),
    }
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: set(r.labels) - set(r.base_labels) for r in got} == dict(enumerate(texts.values()))
