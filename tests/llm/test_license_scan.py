"""License signatures against a plain search with Python's regular expressions.
All texts are made up for the tests."""

import re

from jobloom.llm.license_scan import PHRASES, scan_licenses, signature_rules

TEXTS = [
    None, "", "  \n", "nothing to see", "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "mit license MIT License mit-license", "GNU General Public License version 3 or later. CC BY-SA 4.0; cc by", "LICENSED BY éapache license apacheé license",
    "SPDX-License-Identifier: BSD-3-Clause\nRedistribution and use in source and binary forms, with or without modification, are permitted",
    "released under the terms of the GNU Lesser General Public License v2.1, or the Mozilla Public License 2.0",
    "https://www.apache.org/licenses/LICENSE-2.0 https://creativecommons.org/licenses/by-nc/4.0/", "the unlicense " * 300,
    "Creative Commons Attribution NonCommercial ShareAlike 4.0 International License", "all rights reserved. mit license " + "word " * 5000 + "apache license",
]


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    line, found = " ".join(words), []
    for rule in signature_rules():
        if rule["keyword"] in words:
            for m in re.finditer(rule["pattern"], line):
                start = line[:m.start()].count(" ")
                found.append((start, -(start + m[0].count(" ") + 1), rule["priority"], rule["label"]))
    kept = []
    for new in sorted(found):
        if not kept or new[0] >= -kept[-1][1]:
            kept.append(new)
        elif new[1] < kept[-1][1] and new[2] < kept[-1][2]:
            kept[-1] = new
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    base = sorted({label for _, label in places})
    starts = [k for k, _ in places]
    return (len(words), [(s, -b, label) for s, b, _, label in kept], len(places), min(starts, default=None), max(starts, default=None), base,
            sorted({*base, *(x[3] for x in kept)}))


def test_licenses(spark):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS + TEXTS[:5])], "doc_id long, text string, words string")
    got = scan_licenses(docs).collect()
    assert len(got) == len(TEXTS) + 5
    for r in got:
        assert (r.n_words, [(d.start, d.end, d.label) for d in r.detections], r.places, r.first_word, r.last_word, r.phrase_labels,
                r.labels) == plain((TEXTS + TEXTS)[r.doc_id])
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_longer_and_earlier_rules_win(spark):
    texts = {1: "gnu general public license version 3", 2: "apache license 2.0", 3: "bsd 3-clause license", 4: "open source"}
    got = {r.doc_id: [d.label for d in r.detections] for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: ["gpl-3.0"], 2: ["apache-2.0"], 3: ["bsd-3-clause"], 4: []}
