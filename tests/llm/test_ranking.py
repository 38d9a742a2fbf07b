"""Ranked search against a brute-force score of every document."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rollcall.llm import jobs, ranking


def terms(text):
    return re.findall(ranking.TERM, (text or "").encode().lower().decode())


def brute(docs, queries, k=10):
    """{(query, rank): (doc, score)} of (doc, text) and (query, text)."""
    bags = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    bags = [(doc, bag, sum(bag.values())) for doc, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(n for *_, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out, asked = {}, {}
    for query, text in queries:
        asked.setdefault(query, set()).update(terms(text))
    for query, own in asked.items():
        found = []
        for doc, bag, n in bags:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in own if t in bag)
            if score > 0:
                found.append((-score, doc))
        out |= {(query, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def result(found):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()}


def test_benchmark_matches_brute_force(spark, small_dir):
    docs, items = (jobs.read(spark, small_dir, t) for t in ("documents", "benchmark"))
    want = brute([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert result(jobs.ranked_documents(spark, small_dir)) == want and want


def test_small_shards_and_blocks_give_the_same(spark, small_dir, monkeypatch):
    docs, items = (jobs.read(spark, small_dir, t) for t in ("documents", "benchmark"))
    want = result(ranking.rank_documents(spark, docs, items, k=7))
    monkeypatch.setattr(ranking, "GATHERED", 3000)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 50_000)
    assert result(ranking.rank_documents(spark, docs, items, k=7)) == want


def test_ties_repeats_and_odd_queries(spark, odd_docs):
    # Made up: repeated ids, a query in upper case, one without terms and one that no document answers.
    queries = [(1, "The RIVER, the stone"), (1, "window"), (2, None), (3, "--- !"), (4, "unheard"), (None, "letter seven"), (5, "garden é")]
    items = spark.createDataFrame(queries, "item_id long, text string").withColumn("doc", F.lit(1)).withColumn("term", F.lit(2))
    want = brute([(r.doc_id, r.text) for r in odd_docs.collect()], queries, k=3)
    assert result(ranking.rank_documents(spark, odd_docs, items, k=3)) == want and (None, 1) in want
    assert ranking.rank_documents(spark, odd_docs.where(F.lit(False)), items).count() == 0
    assert ranking.rank_documents(spark, odd_docs, items.where(F.lit(False))).count() == 0


def test_memory_holds_one_shard_of_a_file_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking, "GATHERED", 100)
    docs = spark.range(0, 400, numPartitions=1).selectExpr("id as doc", "concat('river stone ', id) as text")
    index, n_docs, n_terms = ranking.build_index(spark, docs, str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index").glob("*.parquet")]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert len(groups) == index.count() > 10 and set(groups) == {1}
    columns = [f.row_group(i).column(c) for f in files for i in range(f.num_row_groups) for c in range(f.num_columns)]
    assert not any(c.statistics and c.statistics.has_min_max for c in columns)
    assert (n_docs, n_terms) == (400, 1200)
