"""Rank documents for many queries at once, with an index whose shards are ordered by document length.

A term's part of a score depends on its frequency in the document and on the document's length, and the length
enters only through a whole number, the normaliser. Documents of equal normaliser form a stratum, and a term's
postings lie by stratum and, in each, by falling frequency. So the first posting bounds what the term can add in
the stratum, and the impact is worked out once for each frequency. A query visits the strata of a shard from the
highest bound down and ends when no further stratum can reach its best documents so far.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rollcall.llm.lines import LOWER, UPPER
from rollcall.session import small_batches, work_dir
from rollcall.sources.sinks import keep_as_table

#: Letters and digits of ASCII and all characters beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: UTF-8 bytes as terms have them: A-Z in lower case, all other ASCII bytes outside of terms as blanks.
READ_AS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Terms that a task gathers in a shard of the index before it hands it on.
GATHERED = 500_000
#: Texts that are sent to a task's Python function at once.
SENT = 500
#: Bytes of the terms of the queries that are sent to the tasks at once.
BLOCK_BYTES = 8_000_000
#: Score scale, saturation and the share of the length in the normaliser (of 100).
SCALE, FREQUENCY, NORMALISER, LENGTH_SHARE = 1_000_000_000, 1000, 8, 90


def build_index(spark: SparkSession, docs: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write the index of (doc, text) to ``path``. Returns it, the number of documents with a term and of all terms.

    A row is a shard: its documents (``docs``), their distinct ``terms`` in order, where each term's postings
    ``ends``, and the postings' ``strata``, frequencies ``tf`` and ``places`` in ``docs`` as 32-bit numbers.
    """
    docs = docs.where("text is not null").select("doc", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(x.translate(READ_AS).split()) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, n))], "terms": [sum(n)]})

    with small_batches(spark, SENT):
        n_docs, n_terms = docs.mapInArrow(count, "docs long, terms long").agg(
            F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def shard(keys: list[int], found: list[np.ndarray], numbers: dict[bytes, int]) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in found], "i8")
        # Python's integers: the product may pass 64 bits.
        strata = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms for n in lengths.tolist()], "i8")
        terms = pa.array(list(numbers), pa.binary())
        order = pc.sort_indices(terms)
        rank = np.empty(len(order), "i8")
        rank[order.to_numpy()] = np.arange(len(order))
        pairs, tf = np.unique(rank[np.concatenate(found)] * len(keys) + np.repeat(np.arange(len(keys)), lengths), return_counts=True)
        term, place = np.divmod(pairs, len(keys))
        by = np.lexsort((place, -tf, strata[place], term))
        place = place[by]
        ends = np.searchsorted(term, np.arange(len(terms)), "right")
        return pa.RecordBatch.from_pydict({
            "docs": pa.array([keys], pa.list_(pa.int64())), "terms": pa.array([terms.take(order).to_pylist()], pa.list_(pa.binary())),
            "ends": pa.array([ends.astype("i4").tobytes()]), "strata": pa.array([strata[place].astype("i4").tobytes()]),
            "tf": pa.array([tf[by].astype("i4").tobytes()]), "places": pa.array([place.astype("i4").tobytes()])})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def empty() -> tuple[list, list, defaultdict]:
            # The numbers come from a counter: a dictionary that asked itself would outlive its shard.
            return [], [], defaultdict(itertools.count().__next__)

        (keys, found, numbers), held = empty(), 0
        for batch in batches:
            for key, text in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                terms = text.translate(READ_AS).split()
                if terms:
                    keys.append(key)
                    found.append(np.fromiter(map(numbers.__getitem__, terms), "i4", len(terms)))
                    held += len(terms)
                if held > GATHERED:
                    yield shard(keys, found, numbers)
                    (keys, found, numbers), held = empty(), 0
        if keys:
            yield shard(keys, found, numbers)

    schema = "docs array<long>, terms array<binary>, ends binary, strata binary, tf binary, places binary"
    # A row group for each shard, since writers and readers hold a whole one in memory; and no statistics, since
    # a writer would keep the least and largest value of every row group, here the shards themselves, to the end.
    options = {"parquet.block.row.count.limit": 1, "parquet.column.statistics.enabled": False}
    with small_batches(spark, SENT):
        docs.mapInArrow(gather, schema).write.mode("overwrite").options(**options).parquet(path)
    return spark.read.parquet(path), n_docs, n_terms


class Shard:
    """One shard's postings of the terms that a block of queries asks for."""

    def __init__(self, row: pa.RecordBatch, asked: pa.Array, weights: list[int]):
        self.docs = row.column("docs").flatten().to_numpy()
        at = pc.index_in(asked, row.column("terms").flatten())
        known = np.flatnonzero(at.is_valid().to_numpy(zero_copy_only=False)).tolist()
        at = at.drop_null().to_numpy()
        ends = np.append(np.frombuffer(row.column("ends")[0].as_buffer(), "i4"), 0)
        strata, tf, places = (np.frombuffer(row.column(x)[0].as_buffer(), "i4") for x in ("strata", "tf", "places"))
        #: By term: its strata, the most it adds in each, and every posting's stratum, impact and document.
        self.postings = {}
        for term, a, b in zip(known, ends[at - 1].tolist(), ends[at].tolist()):
            m, times = strata[a:b].astype("i8"), tf[a:b].astype("i8")
            # Postings of equal frequency in a stratum lie together and share one impact.
            first = np.flatnonzero(np.append(True, (m[1:] != m[:-1]) | (times[1:] != times[:-1])))
            impact = weights[term] * (SCALE * times[first] // (FREQUENCY * times[first] + NORMALISER * m[first]))
            opens = np.append(True, m[first][1:] != m[first][:-1])
            self.postings[term] = (m[first][opens], impact[opens], m, np.repeat(impact, np.diff(np.append(first, b - a))), places[a:b])

    def search(self, terms: list[int], k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc) among ``best`` and this shard's documents."""
        here = [self.postings[t] for t in terms if t in self.postings]
        if not here:
            return best
        heads, most, strata, impacts, places = (np.concatenate(x) for x in zip(*here))
        heads, which = np.unique(heads, return_inverse=True)
        bounds = np.zeros(len(heads), "i8")
        np.add.at(bounds, which, most)
        order = np.argsort(-bounds, kind="stable")
        visited, step = 0, 4
        while visited < len(order):
            least = -best[-1][0] if len(best) == k else 1
            now = order[visited:visited + step]
            now = now[bounds[now] >= least]
            if not len(now):
                break
            chosen = np.isin(strata, heads[now])
            docs, at = np.unique(places[chosen], return_inverse=True)
            scores = np.zeros(len(docs), "i8")
            np.add.at(scores, at, impacts[chosen])
            high = np.flatnonzero(scores >= least)
            if len(high) > k:
                high = high[scores[high] >= np.partition(scores[high], -k)[-k]]
            best = sorted([*best, *zip((-scores[high]).tolist(), self.docs[docs[high]].tolist())])[:k]
            visited, step = visited + step, step * 4
        return best


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id",
                   text: str = "text", query: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores for each query: (query, ``rank``, doc_id, ``score``).

    A document's score adds up the parts of the query's distinct terms; all numbers but the weight's logarithm are
    whole. Only scores above 0 count, and equal ones go by the smaller key. Null and empty texts have no terms, and
    a query without terms, or with unknown ones alone, no rows. Rows of ``queries`` that share an id are one query.
    Documents without a key are left out; those that repeat one are ranked each on their own. Other columns are
    ignored. Without documents the result is empty.

    The terms of the queries are sent to the tasks in blocks of about ``BLOCK_BYTES``; each block reads the index.
    """
    folder = work_dir(spark, "ranking")
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    index, n_docs, n_terms = build_index(spark, rows, f"{folder}/index")
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    asked = queries.select(F.col(query).alias("query"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    asked = keep_as_table(spark, asked.distinct(), f"{folder}/queries")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0) // BLOCK_BYTES
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        with small_batches(spark, 1):  # a row is a shard
            found.append(keep_as_table(spark, _search_block(spark, index, n_docs, own, k), f"{folder}/found-{block}"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query), "rank", F.col("doc").alias("doc_id"), "score")


def _search_block(spark: SparkSession, index: DataFrame, n_docs: int, asked: DataFrame, k: int) -> DataFrame:
    terms_of = defaultdict(list)
    numbers: dict[str, int] = {}
    for row in asked.collect():
        terms_of[row["query"]].append(numbers.setdefault(row.term, len(numbers)))
    terms = pa.array([t.encode() for t in numbers], pa.binary())
    shared = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(shared.value), "i8")
        for batch in batches:
            for i in range(batch.num_rows):
                at = pc.index_in(batch.column("terms")[i].values, shared.value)
                n = np.diff(np.frombuffer(batch.column("ends")[i].as_buffer(), "i4"), prepend=0)
                known = at.is_valid().to_numpy(zero_copy_only=False)
                df[at.drop_null().to_numpy()] += n[known]
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(df), "df": df[df > 0]})

    df = dict(index.select("terms", "ends").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(terms))]
    known = spark.sparkContext.broadcast((list(terms_of.items()), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = known.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                shard = Shard(row, shared.value, weights)
                best = [shard.search(own, k, so_far) for (_, own), so_far in zip(queries, best)]
        yield pa.RecordBatch.from_pydict({
            "query": pa.array([q for (q, _), found in zip(queries, best) for _ in found], kind),
            "doc": pa.array([doc for found in best for _, doc in found], pa.int64()),
            "score": pa.array([-score for found in best for score, _ in found], pa.int64())})

    kind = to_arrow_type(asked.schema["query"].dataType)
    return index.mapInArrow(search, f"query {asked.schema['query'].dataType.simpleString()}, doc long, score long")
