"""Stages of the corpus pipeline on rows with missing labels and ids, made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_duplicates_keep_one_row_per_group_whatever_the_ids(spark):
    texts = ["seven green windows look over the quiet river", "paper letters arrive at the night market in autumn",
             "a stone garden needs neither rain nor sun"]
    rows = [(3, texts[0]), (2, texts[0]), (2, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(texts[0], 2), (texts[1], None), (texts[2], 2)])


def test_without_labels_only_texts_without_a_letter_go(spark):
    texts = [None, "", "12 34 !?", "One word", "\u00c9t\u00e9", "\u6587"]
    docs = spark.createDataFrame([(i, t, None, "a", 0) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {3, 4, 5}
