"""Approximate nearest neighbours with a hierarchical small-world graph for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has layers, each with fewer vectors than the one
below; a layer is one flat array with a row of neighbours for each of its vectors. A search goes down from
the top layer towards the query. All shards are searched, and their best results are merged.

Many searches run in step: each round takes the next vector of every search at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.vectors import best, matrix, usable
from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

#: Distinct vectors of a shard and queries of a block, on average.
SHARD, BLOCK = 8192, 4096
#: Neighbours that a new vector looks for; a vector has twice as many at most.
LINKS = 16
#: Candidates that a search keeps while building and while answering.
WIDTH_BUILD, WIDTH_SEARCH = 64, 128
#: Searches that run in step.
IN_STEP = 256


def by_rows(table: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(table, columns, axis=1)


class Graph:
    """Unit vectors and, per layer from the bottom, the neighbours of its vectors (-1: none).

    Vectors are numbered so that every layer holds the first ones.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Build layer by layer from the top; each has one in LINKS of the vectors of the one below."""
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(vectors, [np.full((n, 2 * LINKS), -1, "i4") for n in sizes])
        for layer in reversed(range(len(sizes))):
            done = 0
            while done < sizes[layer]:  # a batch is no larger than what it can be linked to
                end = min(sizes[layer], done + min(IN_STEP, max(LINKS, done)))
                graph._insert(layer, done, end)
                done = end
        return graph

    def _insert(self, layer: int, begin: int, end: int) -> None:
        new = np.arange(begin, end, dtype="i4")
        among = self.vectors[begin:end] @ self.vectors[begin:end].T
        np.fill_diagonal(among, -np.inf)
        ids, scores = np.broadcast_to(new, among.shape), among
        if begin:
            near, near_scores = self._search(self.vectors[begin:end], layer, self._entry(self.vectors[begin:end], layer), WIDTH_BUILD)
            # A higher layer can lead to vectors that are only now inserted here.
            near_scores = np.where(near < begin, near_scores, -np.inf)
            ids, scores = np.hstack([near, ids]), np.hstack([near_scores, scores])
        chosen = self._diverse(ids, scores, LINKS)
        self.layers[layer][begin:end, :LINKS] = chosen
        self._link_back(layer, chosen.ravel(), np.repeat(new, LINKS))

    def _diverse(self, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of each row's candidates, nearest first, without those that are nearer to one chosen before."""
        keep = min(ids.shape[1], 3 * most)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
        ids, scores = by_rows(ids, order), by_rows(scores, order)
        there = self.vectors[ids]
        between = there @ there.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for c in range(keep):
            blocked = (chosen & (between[:, c] > scores[:, c, None])).any(axis=1)
            chosen[:, c] = (scores[:, c] > -np.inf) & ~blocked & (chosen.sum(axis=1) < most)
        # Free places go to the nearest of those passed over.
        first = np.argsort(np.where(chosen, 0, np.where(scores > -np.inf, 1, 2)), axis=1, kind="stable")[:, :most]
        out = np.where(by_rows(scores, first) > -np.inf, by_rows(ids, first), -1)
        return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)

    def _link_back(self, layer: int, target: np.ndarray, source: np.ndarray) -> None:
        links = self.layers[layer]
        target, source = target[target >= 0], source[target >= 0]
        score = np.einsum("id,id->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-score, target))
        target, source = target[order], source[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, counts)
        fits = nth < links.shape[1]
        more = np.full((len(nodes), links.shape[1]), -1, "i4")
        more[np.repeat(np.arange(len(nodes)), counts)[fits], nth[fits]] = source[fits]
        more[(more[:, :, None] == links[nodes][:, None]).any(axis=2)] = -1
        joined = np.hstack([links[nodes], more])
        full = (joined >= 0).sum(axis=1) > links.shape[1]
        tight = np.argsort(joined < 0, axis=1, kind="stable")[:, :links.shape[1]]
        links[nodes] = by_rows(joined, tight)
        if full.any():
            joined = joined[full]
            scores = np.einsum("ikd,id->ik", self.vectors[joined], self.vectors[nodes[full]])
            links[nodes[full]] = self._diverse(joined, np.where(joined >= 0, scores, -np.inf), links.shape[1])

    def _entry(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Where to begin in ``layer``: the nearest vectors found in the layers above."""
        entry = np.zeros((len(queries), 1), "i4")
        for above in range(len(self.layers) - 1, layer, -1):
            entry = self._search(queries, above, entry, 4)[0]
        return entry

    def _search(self, queries: np.ndarray, layer: int, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found in a layer and their inner products; -inf marks free places."""
        links, n = self.layers[layer], len(queries)
        seen = np.zeros((n, len(links)), bool)
        ids, scores = np.zeros((n, width), "i4"), np.full((n, width), -np.inf, "f4")
        done = np.zeros((n, width), bool)
        start = entry[:, :width]
        ids[:, :start.shape[1]] = start
        scores[:, :start.shape[1]] = np.einsum("ikd,id->ik", self.vectors[start], queries)
        same = np.sort(start, axis=1)
        if start.shape[1] > 1 and (same[:, 1:] == same[:, :-1]).any():  # free places of the layer above repeat an id
            repeated = (start[:, :, None] == start[:, None]) & np.tri(start.shape[1], k=-1, dtype=bool)
            scores[:, :start.shape[1]][repeated.any(axis=2)] = -np.inf
        np.put_along_axis(seen, start, True, axis=1)
        while True:
            open_scores = np.where(done, -np.inf, scores)
            place = open_scores.argmax(axis=1)
            row = np.flatnonzero(open_scores[np.arange(n), place] > -np.inf)
            if not len(row):
                return ids, scores
            done[row, place[row]] = True
            near = links[ids[row, place[row]]]
            new = (near >= 0) & ~seen[row[:, None], near]
            seen[row[:, None], np.where(near >= 0, near, ids[row, place[row], None])] = True
            found = np.where(new, np.einsum("ikd,id->ik", self.vectors[near], queries[row]), -np.inf)
            all_ids, all_scores = np.hstack([ids[row], near]), np.hstack([scores[row], found])
            top = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            ids[row], scores[row] = by_rows(all_ids, top), by_rows(all_scores, top)
            done[row] = by_rows(np.hstack([done[row], np.zeros(near.shape, bool)]), top)

    def nearest(self, queries: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the queries and numbers of the up to ``k`` nearest vectors found for each."""
        rows, found = [], []
        for begin in range(0, len(queries), IN_STEP):
            part = queries[begin:begin + IN_STEP]
            ids, scores = self._search(part, 0, self._entry(part, 0), max(width, k))
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            row, place = (by_rows(scores, top) > -np.inf).nonzero()
            rows.append(row + begin)
            found.append(by_rows(ids, top)[row, place])
        return np.concatenate(rows), np.concatenate(found)


def unit(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose cosines with a query sort like the inner products of ``vectors`` with it.

    One component more takes up what a vector is shorter than the longest; a query has none there.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("id,id->i", scaled, scaled)))
    return np.hstack([scaled, rest[:, None]]).astype("f4")


def search(spark: SparkSession, vectors: DataFrame, is_query, k: int, width: int = WIDTH_SEARCH,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for every row whose ``id`` meets ``is_query``, by inner product.

    Returns (query_id, rank, vec_id, score); scores are computed anew in double precision from the original
    vectors. Every row is indexed. Equal vectors are indexed once and come back as separate rows, smallest keys
    first. Null, zero and non-finite vectors, vectors of another length and null keys take no part. Fewer than
    ``k`` other rows give fewer results; an empty table gives none. Other columns are ignored.
    """
    folder = work_dir(spark, "graph")
    rows = usable(vectors, key, vector).where(F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest, count = rows.agg(F.max(norm), F.count("*")).first()
    # Of equal vectors no query can need more than its k nearest and itself.
    same = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards, blocks = count // SHARD + 1, rows.where(is_query).count() // BLOCK + 1

    def build(key: tuple, table: pa.Table) -> pa.Table:
        original = matrix(table["vector"])
        # Any order serves as long as it does not follow the data; this one is the same on every run.
        order = np.random.default_rng(len(original)).permutation(np.lexsort(original.T[:8]))
        graph, lists = Graph.build(unit(original[order], longest)), table["ids"].combine_chunks().take(pa.array(order))
        return pa.table({"shard": [key[0].as_py()], "size": [len(original)], "vectors": [original[order].tobytes()],
                         "layers": [[layer.tobytes() for layer in graph.layers]], "ids": [lists.to_pylist()]},
                        schema=pa.schema([("shard", pa.int64()), ("size", pa.int64()), ("vectors", pa.binary()),
                                          ("layers", pa.list_(pa.binary())), ("ids", pa.list_(pa.list_(pa.int64())))]))

    index = (distinct.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards))).groupBy("shard")
             .applyInArrow(build, "shard long, size long, vectors binary, layers array<binary>, ids array<array<long>>"))
    index = keep_as_table(spark, index, f"{folder}/index")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                original = np.frombuffer(batch.column("vectors")[i].as_buffer(), "f8").reshape(size, -1)
                layers = [np.frombuffer(x.as_buffer(), "i4").reshape(-1, 2 * LINKS) for x in batch.column("layers")[i].values]
                asked = batch.column("queries")[i].values
                names, queries = asked.field("id").to_numpy(), matrix(asked.field("vector"))
                flat = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))]).astype("f4")
                row, found = Graph(unit(original, longest), layers).nearest(flat, k + 1, width)
                score = np.einsum("id,id->i", queries[row], original[found])
                copies = batch.column("ids")[i].values
                copies = copies.take(pa.array(found))
                times = copies.value_lengths().to_numpy()
                out = pa.table({"query_id": np.repeat(names[row], times), "vec_id": copies.flatten(), "score": np.repeat(score, times)})
                yield from out.filter(pa.compute.not_equal(out["query_id"], out["vec_id"])).to_batches()

    asked = (rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("shard", "block")
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    found = asked.join(index, "shard").mapInArrow(answer, "query_id long, vec_id long, score double")
    return best(found, k)
