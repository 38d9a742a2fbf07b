"""Collocations against a brute-force count of all phrases, and the filters' counters one by one."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rollcall.llm import jobs, phrases


def brute(rows, least, most=2000, covered=80):
    """{(lang, rank): (phrase, a, l, r, n, score)} of (lang, text)."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = [x for x in re.split("[ \t]", piece) if x]
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for lang, f in counts.items():
        long = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covers = Counter()
        for p, a in long.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covers[p[i:i + k]] = max(covers[p[i:i + k]], a)
        found = []
        for p, a in long.items():
            if 100 * covers[p] < covered * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out[lang, rank] = phrase.decode(), -a, left, right, n[lang], -score
    return out


def result(found):
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()}


def test_documents_match_brute_force(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents")
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least in (5, 30):
        want = brute(rows, least)
        assert result(phrases.collocations(spark, docs, least=least)) == want and want


def test_many_small_shards_and_parts_give_the_same(spark, small_dir, monkeypatch):
    docs = jobs.read(spark, small_dir, "documents").repartition(3)
    want = result(phrases.collocations(spark, docs, least=4))
    monkeypatch.setattr(phrases, "GATHERED", 5000)
    monkeypatch.setattr(phrases, "PART_WORDS", 3000)
    assert result(phrases.collocations(spark, docs, least=4)) == want


def test_made_up_pieces(spark):
    rows = [("en", "New York\tcity, new york  City. NEW york"), (None, "a b\x0bc d\x01e a b"), (None, None), ("en", ""), ("en", "é É é É new york"),
            ("und", "a b a b a b a b"), ("en", "one, two; one: two")]
    docs = spark.createDataFrame(rows, "lang string, text string").select("*", F.lit(1).alias("ids"), F.lit(2).alias("n"))
    for least in (1, 2, 3):
        assert result(phrases.collocations(spark, docs, least=least)) == brute(rows, least)


def test_mix_can_be_undone():
    draw = np.random.default_rng(3)
    first, second = draw.integers(0, 2**64, (2, 1000), "u8")
    assert (phrases.unmix(phrases.mix(first, second), second) == first).all()


def test_odd_rows_and_empty_table(spark, odd_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert result(phrases.collocations(spark, odd_docs, least=3)) == brute(rows, 3)
    assert phrases.collocations(spark, odd_docs.where(F.lit(False))).count() == 0
