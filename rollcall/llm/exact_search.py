"""Exact k nearest neighbours with a join over Voronoi cells.

A few vectors of the table serve as pivots, and every vector belongs to the cell of its nearest pivot. Summaries
of the cells bound how far the k-th neighbour of any query of a cell can be. By the triangle inequality, only
vectors within a certain range of distances from their own pivot can be nearer than that. Those are sent to the
queries, and the search among them is exact.

Largest inner products are nearest neighbours once every vector is brought to one length by one more component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.vectors import best, matrix, usable
from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

PIVOTS = 64
#: Queries of a group and vectors of a slice, on average: what one task compares.
GROUP, SLICE = 4096, 16_384
#: Queries compared at once within a task.
AT_ONCE = 256


def padded(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to length ``longest``."""
    rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("id,id->i", vectors, vectors)))
    return np.hstack([vectors, rest[:, None]])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = np.einsum("id,id->i", a, a)[:, None] + np.einsum("id,id->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(0, square))


def with_cells(rows: DataFrame, pivots: np.ndarray, longest: float, queries: bool) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from the cell's pivot."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                vectors = np.pad(vectors, ((0, 0), (0, 1))) if queries else padded(vectors, longest)
                apart = distances(vectors, pivots)
                cell = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(apart[np.arange(len(cell)), cell])],
                                                 names=["id", "vector", "cell", "distance"])
    return rows.select("id", "vector").mapInArrow(assign, "id long, vector array<double>, cell long, distance double")


def group_cells(counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First group and number of groups of each cell: small cells share one, a large one gets several."""
    groups, group, size = {}, 0, 0
    for cell, n in sorted(counts.items()):
        if size and size + n > GROUP:
            group, size = group + 1, 0
        parts = -(-n // GROUP)
        groups[cell] = group, parts
        group, size = (group + parts, 0) if parts > 1 else (group, size + n)
    return groups


def routes(pivots: np.ndarray, data: list, queries: list, k: int) -> list[tuple[int, int, float, float]]:
    """(cell, group, low, high): a group of queries needs a cell's vectors between these distances from its pivot.

    ``data`` has for each cell the k + 1 smallest distances, one of which may be the query itself; ``queries``
    has for each cell its size and largest distance.
    """
    between, slack = distances(pivots, pivots), 1e-6 * (1 + np.abs(pivots).max())
    groups, found = group_cells({q.cell: q.n for q in queries}), {}
    near = np.hstack([between[:, d.cell][:, None] + np.array(d.nearest) for d in data])
    for q in queries:
        others = np.sort(near[q.cell])[:k + 1]
        reach = q.farthest + (q.farthest + others[-1] if len(others) > k else np.inf) + slack
        for d in data:
            low, high = between[q.cell, d.cell] - reach, between[q.cell, d.cell] + reach
            for group in range(groups[q.cell][0], sum(groups[q.cell])):
                old = found.get((d.cell, group), (np.inf, -np.inf))
                found[d.cell, group] = min(old[0], low), max(old[1], high)
    return [(cell, group, float(low), float(high)) for (cell, group), (low, high) in found.items()]


def top(k: int):
    """Compare a group's queries with a slice of the vectors."""
    def compare(key: tuple, queries: pa.Table, data: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and data.num_rows:
            data = data.sort_by("id")
            ids, vectors = data["id"].to_numpy(), matrix(data["vector"])
            names, asked = queries["id"].to_numpy(), matrix(queries["vector"])
            for begin in range(0, len(names), AT_ONCE):
                score = asked[begin:begin + AT_ONCE] @ vectors.T
                score[names[begin:begin + AT_ONCE, None] == ids] = -np.inf
                most = min(k, len(ids))
                # All that reach the k-th score, so that ties can be settled by id.
                least = np.partition(score, len(ids) - most, axis=1)[:, -most]
                row, place = ((score >= least[:, None]) & (score > -np.inf)).nonzero()
                order = np.lexsort((place, -score[row, place], row))
                row, place = row[order], place[order]
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                row, place = row[nth < most], place[nth < most]
                for name, values in (("query_id", names[row + begin]), ("vec_id", ids[place]), ("score", score[row, place])):
                    out[name].append(values)
        kinds = {"query_id": "i8", "vec_id": "i8", "score": "f8"}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *parts]) for name, parts in out.items()})
    return compare


def search(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products for every row whose ``id`` meets ``is_query``, itself left out.

    Returns (query_id, rank, vec_id, score); ties go to the smaller key. Exact for vectors of whole numbers. Null
    and non-finite vectors, vectors of another length and null keys take no part; zero vectors do. Rows that
    repeat a key are neighbours of others each on their own. Fewer than ``k`` other rows give fewer results; an
    empty table gives none. Other columns are ignored.
    """
    folder = work_dir(spark, "voronoi")
    rows = keep_as_table(spark, usable(vectors, key, vector), f"{folder}/vectors")
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    longest = float(np.sqrt(longest or 0))
    chosen = rows.orderBy(F.xxhash64(F.lit("pivot"), "id"), "id").limit(PIVOTS).collect()
    if not chosen:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = padded(np.array([r.vector for r in chosen]), longest)
    data = keep_as_table(spark, with_cells(rows, pivots, longest, False), f"{folder}/data")
    queries = keep_as_table(spark, with_cells(rows.where(is_query), pivots, longest, True), f"{folder}/queries")

    # At most k + 1 distances for each of the pivots, and two numbers.
    nth = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    near = data.select("cell", "distance", nth.alias("nth")).where(F.col("nth") <= k + 1)
    near = near.groupBy("cell").agg(F.collect_list("distance").alias("nearest")).collect()
    asked = queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("farthest")).collect()
    ways = spark.createDataFrame(routes(pivots, near, asked, k), "cell long, group long, low double, high double")
    groups = spark.createDataFrame([(c, *g) for c, g in group_cells({q.cell: q.n for q in asked}).items()],
                                   "cell long, first long, parts long")

    slices = data.count() // SLICE + 1
    needed = (data.join(ways, "cell").where("distance between low and high")
              .select("group", F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"), "id", "vector"))
    sent = (queries.join(groups, "cell")
            .select((F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("group"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "id", "vector"))
    found = (sent.groupBy("group", "slice").cogroup(needed.groupBy("group", "slice"))
             .applyInArrow(top(k), "query_id long, vec_id long, score double"))
    return best(found, k)
