"""Scores against a model written out with dictionaries."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs, scoring


def brute(docs, training, order=3, prior=16.0):
    """(n_tokens, n_known, train_tokens, base_score, score) by key."""
    texts = {k: tuple((t or "").encode().lower().split()) + (b"",) for k, t in docs.items()}
    seen = Counter()
    for k in training:
        seen.update(texts[k][i:i + n] for n in range(1, order + 1) for i in range(len(texts[k]) - n + 1))
    single = [c for g, c in seen.items() if len(g) == 1]

    def p(word, before):
        if not before:
            return (seen[(word,)] + 1) / (sum(single) + len(single) + 1)
        return (seen[(*before, word)] + prior * p(word, before[1:])) / (seen[before] + prior)

    out = {}
    for k, words in texts.items():
        logs = [math.log10(p(w, words[max(0, i - order + 1):i])) for i, w in enumerate(words)]
        known = sum(seen[(w,)] > 0 for w in words)
        out[k] = (len(words), known, sum(single), sum(math.log10(p(w, ())) for w in words), sum(logs))
    return out


@pytest.mark.parametrize("order, block, group", [(1, 4_000_000, 4_000_000), (2, 900, 4_000_000), (3, 20_000, 7_000), (4, 1, 50_000)])
def test_scores_match_brute_force(spark, small_dir, monkeypatch, order, block, group):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", block)
    monkeypatch.setattr(scoring, "GROUP_COUNTS", group)
    docs = {r.doc_id: r.text for r in jobs.read(spark, small_dir, "documents").where("doc_id < 40").collect()}
    docs |= {1000: None, 1001: "", 1002: "Wholly new words", 1003: "the the The the"}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("n", F.lit(1))
    want = brute(docs, [k for k in docs if k % 3], order)
    got = {r.doc_id: tuple(r)[1:] for r in scoring.score_texts(spark, df, F.col("doc_id") % 3 > 0, order).collect()}
    assert got.keys() == want.keys()
    for k, values in want.items():
        assert got[k] == pytest.approx(values, rel=1e-9), k


def test_probabilities_after_any_words_sum_to_one():
    # Word 3 ends texts, and word 4 occurs in the second text alone, which is not learnt from.
    ids, sizes = np.array([0, 1, 2, 0, 1, 0, 2, 3, 4, 3]), np.array([8, 2])
    found = scoring.Sequences(ids, np.arange(10, 60, 10).astype("u8"), sizes, np.array([True, False]), 3)
    automaton = scoring.Automaton(found, found.counts, 8 + 4, 2.5)
    for before in ([], [0], [0, 1], [2, 2], [4], [4, 0]):
        known = automaton.score(before)
        assert sum(10 ** (automaton.score([*before, word]) - known) for word in range(5)) == pytest.approx(1), before


def test_held_out_documents_are_likelier_than_word_by_word(spark, small_dir):
    rows = jobs.document_likelihoods(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_a_sequence_seen_twice_counts_in_a_large_corpus(spark):
    # Three million words of one kind around one sentence that comes twice.
    docs = {i: "stone " * 30_000 for i in range(100)} | {100: "amber owls sing", 101: "amber owls sing"}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_texts(spark, df, F.lit(True)).where("doc_id >= 100").collect()}
    assert got == pytest.approx({k: v[4] for k, v in brute(docs, docs).items() if k >= 100}, rel=1e-9)


def test_odd_rows_and_empty_table(spark, odd_docs):
    rows = scoring.score_texts(spark, odd_docs, F.col("source") == "b").collect()
    assert len(rows) == odd_docs.count() and all(r.score <= 0 and r.n_tokens > 0 for r in rows)
    untrained = scoring.score_texts(spark, odd_docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens, r.score) for r in untrained} == {(0, 0, 0.0)}
    assert scoring.score_texts(spark, odd_docs.where(F.lit(False)), F.lit(True)).count() == 0
