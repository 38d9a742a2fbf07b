"""Both vector searches against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import exact_search, graph_search, jobs

NAN, INF = float("nan"), float("inf")


def brute(vectors, queries, k):
    """The k best (vec_id, score) of each query; ``vectors`` is a list of (id, vector)."""
    ids, table = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], "f8")
    out = {}
    for i, v in vectors:
        if i in queries:
            score = table @ np.array(v, "f8")
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def results(df):
    out = defaultdict(list)
    for r in df.orderBy("query_id", "rank").collect():
        out[r.query_id].append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return dict(out)


def table(spark, small_dir):
    return [(r.vec_id, r.embedding) for r in jobs.read(spark, small_dir, "embeddings").collect()]


def test_graph_recall_on_the_embeddings(spark, small_dir):
    vectors = table(spark, small_dir)
    want = brute(vectors, {i for i, _ in vectors if i % 20 == 0}, 20)
    got = results(jobs.similar_vectors(spark, small_dir))
    assert got.keys() == want.keys()
    scores = {(q, i): s for q, found in want.items() for i, s in found}
    hits = [(q, i, s) for q, found in got.items() for i, s in found if (q, i) in scores]
    assert len(hits) >= 0.95 * len(scores)
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q, i, s in hits)


@pytest.mark.parametrize("shape", ["even", "clusters", "lengths"])
def test_graph_recall_on_other_shapes(shape):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(4000, 24))
    if shape == "clusters":
        vectors = vectors[draw.integers(0, 12, 4000)] + 0.02 * vectors
    if shape == "lengths":
        vectors *= draw.uniform(0.2, 3, (4000, 1))
    unit = graph_search.unit(vectors, np.linalg.norm(vectors, axis=1).max())
    queries = np.pad(vectors[:200], ((0, 0), (0, 1)))
    queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype("f4")
    row, found = graph_search.Graph.build(unit).nearest(queries, 10, graph_search.WIDTH_SEARCH)
    want = np.argsort(-(queries @ unit.T), axis=1)[:, :10]
    assert np.mean([i in want[r] for r, i in zip(row, found)]) > 0.9 and len(row) == 2000


def test_exact_search_matches_brute_force(spark, small_dir):
    vectors = [(i, np.floor(np.array(v, "f8") * 256)) for i, v in table(spark, small_dir)]
    want = brute(vectors, {i for i, _ in vectors if i % 50 == 0}, 5)
    assert results(jobs.nearest_integer_vectors(spark, small_dir)) == want


def test_exact_search_with_ties_large_cells_and_many_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "GROUP", 20)
    monkeypatch.setattr(exact_search, "SLICE", 100)
    draw = np.random.default_rng(2)
    spots = draw.integers(-9, 9, (6, 3)) * 20
    rows = [(i, (spots[i % 6] * (i % 3 > 0) + draw.integers(-2, 3, 3)).astype(float).tolist()) for i in range(600)]
    rows += [(i, [5.0, 5.0, 5.0]) for i in range(600, 800)]
    found = exact_search.search(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 5 == 0, 7)
    assert results(found) == brute(rows, {i for i, _ in rows if i % 5 == 0}, 7)


def test_groups_split_large_cells_and_join_small_ones():
    groups = exact_search.group_cells({0: 10, 1: 20, 2: 3 * exact_search.GROUP, 3: 5})
    assert groups == {0: (0, 1), 1: (0, 1), 2: (1, 3), 3: (4, 1)}


@pytest.mark.parametrize("search", [graph_search.search, exact_search.search])
def test_odd_rows_and_empty_table(spark, search):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [NAN, 1.0]), (6, [INF, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (11, [-1.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as vector", "3 as score", "4 as cell")
    got = results(search(spark, df, F.col("id") >= 0, 3))
    good = [(i, v) for i, v in rows if i in (0, 1, 2, 3, 11)]
    assert got == brute(good, {i for i, _ in good}, 3)
    assert results(search(spark, df.where("vec_id = 3"), F.col("id") >= 0, 3)) == {}
    assert results(search(spark, df.where(F.lit(False)), F.col("id") >= 0, 3)) == {}
    assert not any(math.isnan(s) for found in got.values() for _, s in found)
