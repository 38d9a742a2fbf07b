"""Packed pieces put together again are the tokenizer's ids."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import jobs, packing


def check(rows, texts, length):
    """Every sequence is gapless and every document's pieces are its ids and the end id."""
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    at, ids = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        at[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    assert sorted(at) == list(range(len(at)))
    for sequence, pieces in at.items():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end == length or sequence == len(at) - 1 and end < length
    for doc, text in texts.items():
        got = np.frombuffer(b"".join(x[1] for x in sorted(ids[doc])), "<u4").tolist()
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {x[2] for x in ids[doc]} == {len(got)}


def test_documents_round_trip(spark, small_dir):
    docs = jobs.read(spark, small_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    check(packing.pack(spark, docs.repartition(5), jobs.tokenizer_file(), 2).collect(), texts, 4096)
    check(packing.pack(spark, docs, jobs.tokenizer_file(), 2, length=64).collect(), texts, 64)
    assert jobs.packed_sequences(spark, small_dir).agg(F.countDistinct("doc_id")).first()[0] == len(texts)


def test_odd_rows_and_empty_table(spark, odd_docs):
    # Made-up texts around special tokens, contractions and white space beyond ASCII.
    extra = [(19, "Stop. stop, STOP.. É. &amp;. <|ENDOFTEXT|>. ΣΑΣ. A. 7, ."), (20, "it's <|endoftext|> don't STOP ...x9"), (21, "É́ é ΣΣ İ")]
    docs = odd_docs.where("doc_id <> 6").select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    check(packing.pack(spark, docs, jobs.tokenizer_file(), 2).collect(), {r.doc_id: r.text for r in docs.collect()}, 4096)
    pieces = packing.pack(spark, odd_docs, jobs.tokenizer_file(), 2)
    assert pieces.where("start = 0").count() == odd_docs.count()
    assert packing.pack(spark, odd_docs.where(F.lit(False)), jobs.tokenizer_file(), 2).count() == 0


def test_control_characters_and_white_space_match_whole_texts():
    # Made-up texts with every control character and every kind of white space, within and between words.
    with open(jobs.tokenizer_file(), encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    for x in [chr(i) for i in range(0x3001) if i < 0xA1 or chr(i).isspace()]:
        for text in (f"one{x}two", f"one {x} two", f"{x}one.{x}{x}\x1ctwo{x}"):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
