"""The mix meets its targets, keeps its limits and repeats itself."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs, mixing


def brute_targets(sizes, weights, share, most):
    """Fill the sources one at a time: whoever is above its limit first is fixed there."""
    budget, free, target = share * sum(sizes.values()), set(sizes), {}
    while free:
        level = budget / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level >= most * sizes[s]}
        if not over:
            return target | {s: weights[s] * level for s in free}
        for s in over:
            target[s] = most * sizes[s]
            budget -= target[s]
        free -= over
    return target


def test_mixture_of_the_documents(spark, small_dir):
    rows = jobs.source_mixture(spark, small_dir).collect()
    text = {r.doc_id: r for r in jobs.read(spark, small_dir, "documents").collect()}
    assert len(rows) == len(text)
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        source = text[r.doc_id].source
        assert r["size"] == len((text[r.doc_id].text or "").encode().split())
        assert r.taken in (0, r["size"], 2 * r["size"])
        sizes[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r["size"])
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    for source, goal in brute_targets(sizes, weights, 1.5, 2).items():
        assert target[source] == pytest.approx(goal)
        assert abs(taken[source] - goal) <= largest[source] / 2 + 1e-6
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in jobs.source_mixture(spark, small_dir).collect()}


def test_odd_rows_and_empty_table(spark, odd_docs):
    sized, plan = mixing.mixture(spark, odd_docs, [3, 1, 2], 1.5, 2)
    rows = mixing.with_copies(sized, plan).collect()
    assert len(rows) == odd_docs.count() and {r.copies for r in rows} <= {0, 1, 2}
    assert plan.where("source is null").count() == 1
    assert len({r.copies for r in rows if r.key == 6}) == 1
    sized, plan = mixing.mixture(spark, odd_docs.where(F.lit(False)), [1])
    assert mixing.with_copies(sized, plan).count() == 0


def test_one_source_holds_most_words_and_is_hit_closely(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"))
    sized, plan = mixing.mixture(spark, docs, [1, 1], 0.9, 1)
    taken = mixing.with_copies(sized, plan).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("n"), F.first("target").alias("t"))
    for r in taken.collect():
        assert abs(r.n - r.t) <= 4
