"""Piece encoding against the library that the vocabulary comes from, and the way back to the text."""

import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs, pieces

# Made up: blanks of all kinds, letters without a piece, combining marks and the blank's own sign.
SIGNS = [" ", " ", "  ", "    ", "▁", "a", "e", "t", "the", "in", ".", ",", "\n", "\t", "\0", "\x1c", "é", "́", "한", "語", "😀", "1", "=", "A"]


@pytest.fixture(scope="module")
def model_file():
    return jobs.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model_file)


def texts(spark, folder):
    return [r.text for r in jobs.read(spark, folder, "documents").collect()]


def test_ids_and_texts_match_the_library(spark, small_dir, model_file, library):
    draw = random.Random(7)
    known = pieces.read_vocabulary(model_file)
    made = ["".join(draw.choices(SIGNS, k=draw.randrange(40))) for _ in range(3000)]
    made += ["".join(draw.choices(known.pieces[300:], k=draw.randrange(9))) for _ in range(3000)]
    made += [None, "", " ", "a" * 5000, " " * 5000, *texts(spark, small_dir)]
    rows = spark.createDataFrame(list(enumerate(made)), "place int, text string").withColumn("ids", F.lit(1))
    got = pieces.decode(pieces.encode(rows, known), known, text="decoded").orderBy("place").collect()
    for row in got:
        want = library.encode(row.text or "")
        assert list(row.ids) == want, row.text
        assert row.decoded == library.decode(want)
    assert len(got) == len(made)


def test_any_ids_decode_as_in_the_library(spark, model_file, library):
    draw = random.Random(8)
    made = [[draw.choice([draw.randrange(32_000), draw.randrange(260)]) for _ in range(draw.randrange(1, 12))] for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(made)), "place int, ids array<int>")
    got = pieces.decode(rows, pieces.read_vocabulary(model_file)).orderBy("place").collect()
    assert [(ids, r.text) for ids, r in zip(made, got)] == [(ids, library.decode(ids)) for ids in made]


def test_odd_rows_and_empty_table(spark, odd_docs, model_file):
    known = pieces.read_vocabulary(model_file)
    found = pieces.decode(pieces.encode(odd_docs, known), known, text="decoded")
    assert found.count() == odd_docs.count() and found.where("not decoded <=> coalesce(text, '')").count() == 0
    assert pieces.encode(odd_docs.where(F.lit(False)), known).count() == 0
    nulls = spark.createDataFrame([(None,), ([],), ([264, None],)], "ids array<int>")
    assert [r.text for r in pieces.decode(nulls, known).collect()] == ["", "", "a ⁇ "]
