"""Held-out accuracy of the language model, and texts without a language."""

import math

from pyspark.sql import functions as F

from rollcall.llm import jobs, language


def test_held_out_accuracy(spark, small_dir):
    truth = {r.doc_id: r.lang for r in jobs.read(spark, small_dir, "documents").collect()}
    rows = [r for r in jobs.document_languages(spark, small_dir).collect()]
    assert len(rows) == len(truth) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(held) > 40 and sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.95


def test_unknown_words_fall_back_to_their_parts(spark):
    rows = [(i, t, c) for i, (t, c) in enumerate([("running jumping walking", "en"), ("laufen springen gehen", "de")] * 3)]
    model = language.learn(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("singing") [0] == "en" and model.predict("kochen")[0] == "de"
    assert model.predict("Laufen, jumping laufen!")[0] == "de"
    assert model.predict("12 !?") == model.predict(None) == model.predict("") == ("und", 0.0)
    lang, score = model.predict("漢字")
    assert lang in ("de", "en") and 0 <= score <= 1


def test_odd_rows_and_empty_table(spark, odd_docs):
    out = language.identify(odd_docs, language.learn(spark, odd_docs))
    got = [(r.doc_id, r.lang_pred) for r in out.collect()]
    assert set(out.columns) == {*odd_docs.columns, "lang_pred"}
    assert {d for d, lang in got if lang == "und"} == {1, 2, 3, 7} and len(got) == odd_docs.count()
    empty = odd_docs.where(F.lit(False))
    assert language.identify(odd_docs, language.learn(spark, empty)).where("lang_pred <> 'und'").count() == 0
    assert language.identify(empty, language.learn(spark, odd_docs)).count() == 0


def test_scores_match_a_brute_force_model(spark):
    """Every word and n-gram seen twice counts, however rare it is among the others."""
    texts = [("the stone river the", "en"), ("the green stone", "en"), ("der stein fluss der", "de"), ("der stein gar", "de")] * 2
    docs = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.learn(spark, docs, max_docs=1000)

    def counted(pieces):
        found = {}
        for lang, piece in pieces:
            found.setdefault(piece, {"de": 0, "en": 0})[lang] += 1
        return {piece: n for piece, n in found.items() if sum(n.values()) >= 2}

    def log(table, piece, lang):
        return math.log10((table[piece][lang] + 0.5) / (sum(n[lang] for n in table.values()) + 0.5 * len(table)))
    words = counted((c, w) for t, c in texts for w in t.split())
    grams = {n: counted((c, f" {w} "[i:i + n]) for t, c in texts for w in t.split() for i in range(len(w) + 3 - n)) for n in range(1, 5)}

    def brute(text):
        total = {"de": 0.0, "en": 0.0}
        for word in text.split():
            places = [next((g for n in range(4, 0, -1) if (g := f" {word} "[i:i + n]) in grams[len(g)]), None) for i in range(len(word) + 1)]
            places = [g for g in places if g]
            for c in total:
                total[c] += log(words, word, c) if word in words else sum(log(grams[len(g)], g, c) for g in places) / len(places)
        best = max(total, key=total.get)
        return best, 10 ** total[best] / sum(10 ** x for x in total.values())
    for text in ("the river", "stein stone", "greens steinen", "gar gar the"):
        lang, score = model.predict(text)
        assert lang == brute(text)[0] and math.isclose(score, brute(text)[1], rel_tol=1e-9), text
