"""Fingerprints and groups against a brute-force version."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rollcall.llm import jobs, simhash
from rollcall.llm.components import connected_components


def brute_print(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance=4):
    """Smallest reachable key by key."""
    keys = sorted(prints)
    codes, root = np.array([prints[k] for k in keys], "u8"), list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(keys)):
        for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= distance):
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    return {k: keys[find(i)] for i, k in enumerate(keys)}


def test_documents_match_brute_force(spark, small_dir):
    prints = {r.doc_id: brute_print(r.text) for r in jobs.read(spark, small_dir, "documents").collect()}
    groups = brute_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, small_dir).collect()}
    assert got == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    assert max(Counter(groups.values()).values()) > 1


@pytest.mark.parametrize("clustered", [False, True])
def test_search_finds_every_pair(clustered):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**64, 1500, "u8")
    if clustered:  # one large group of codes a few bits apart
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (1500, 3), "u8"), axis=1)
        codes = codes[0] ^ flips
    codes = np.unique(codes)
    a, b = codes[: len(codes) // 3], codes[len(codes) // 3:]
    near = np.bitwise_count(a[:, None] ^ b[None]) <= 4
    got = [(i, j) for x, y in simhash.near_pairs(a, b, 4) for i, j in zip(x.tolist(), y.tolist())]
    assert sorted(got) == list(zip(*(x.tolist() for x in near.nonzero())))


def test_blocks_are_compared_with_each_other(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    draw = np.random.default_rng(5)
    texts = [" ".join(map(str, draw.integers(0, 1000, 300))) for _ in range(40)]
    rows = [(i, texts[i % 40].replace(" 7", f" {i}7", i // 40 % 3)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_groups({i: brute_print(t) for i, t in rows})
    assert {r.doc_id: r.component for r in simhash.near_duplicates(spark, docs).collect()} == want


def test_components_of_chains_and_stars(spark, tmp_path):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(5000, i) for i in range(1000, 1300)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (1, 2), (2, 1)], "a long, b long")
    got = {r.node: r.root for r in connected_components(spark, edges, str(tmp_path / "c")).collect()}
    assert got == {i: 100 for i in range(100, 301)} | {i: 1000 for i in [*range(1000, 1300), 5000]} | {1: 1, 2: 1}


def test_odd_rows_and_empty_table(spark, odd_docs):
    rows = simhash.near_duplicates(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component for r in rows}
    assert group[1] == group[2] == group[3] == 1 and group[None] == group[6] == 6
    assert simhash.near_duplicates(spark, odd_docs.where(F.lit(False))).count() == 0
