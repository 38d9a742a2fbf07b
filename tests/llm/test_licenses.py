"""Licence phrases against a brute-force version; overlaps on texts made up for the test."""

import re

from pyspark.sql import functions as F

from rollcall.llm import jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    words = WORD.findall((text or "").encode().lower().decode())
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_documents_match_brute_force(spark, small_dir):
    want = {r.doc_id: brute(r.text) for r in jobs.read(spark, small_dir, "documents").collect()}
    rows = jobs.license_statements(spark, small_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want
    assert any(w[1] for w in want.values())
    for r in rows:
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_overlaps_and_repeats(spark):
    texts = {1: "CC-BY-NC cc by nc; CC BY-NC", 2: "Licensed under the Apache License, Version 2.0 (the same).",
             3: "SPDX-License-Identifier: BSD-3-Clause", 4: "under the MIT license, under the mit license", 5: "cc by ncx, mitlicense",
             6: "released under the GNU GPL v3 or later. É under the MİT license", 7: "aKb cc\nby\tnc"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(spark, df).collect()}
    for i, text in texts.items():
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == brute(text)
    assert [(p.start, p.end, p.label) for p in got[2].places] == [(0, 8, "apache-2")]
    assert got[3].labels == "bsd-3-clause" and got[3].score == 1.0 and got[5].labels == ""
    assert got[4].n_base == 2 and got[4].last_word == 4 and got[6].labels == "gpl-3"


def test_covered_by_a_licence(spark):
    df = spark.createDataFrame([(1, "This program is covered by the GPL v3.")], "doc_id long, text string")
    row = licenses.scan(spark, df).first()
    assert (row.labels, row.score) == ("gpl-3", 0.9)


def test_organisations_and_programs_are_no_licences(spark):
    texts = ["published by MIT Press", "software provided by Boost Mobile", "released by Ruby Central", "covered by the MIT licence"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(spark, df).collect()} == {0: "", 1: "", 2: "", 3: "mit"}


def test_wording_of_licences_without_their_names(spark):
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                        "products derived from this software without specific prior written permission.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "gpl-3": "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
        "": "Permission is hereby granted to any person to enter the garden."}
    df = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    rows = licenses.scan(spark, df).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts) and [r.score for r in rows] == [1.0] * 5 + [0.0]


def test_places_that_overlap_in_part_keep_their_labels(spark):
    df = spark.createDataFrame([(1, "MIT License, GPL 2 License"), (2, "License: MIT License, ISC License")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan(spark, df).collect()} == {1: "gpl-2,mit", 2: "isc,mit"}


def test_rules():
    assert len(licenses.RULES) > 200
    for rule in licenses.RULES:
        re.compile(rule.pattern)
        # What is looked for first must be part of every match.
        assert re.sub(r"\([^)]*\)\??|\?|\[[^]]*\]", "\n", rule.pattern).count(rule.keyword)


def test_odd_rows_and_empty_table(spark, odd_docs):
    rows = licenses.scan(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.n_words for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert licenses.scan(spark, odd_docs.where(F.lit(False))).count() == 0
