"""Near-duplicate documents by SimHash, found with a Gray-ordered hierarchy of fingerprints.

A document's 64-bit fingerprint has the bits that most of its word shingles' hashes have, so similar
texts differ in few bits. Fingerprints are sorted by their rank in the Gray code, where neighbours
share most bits. A block of neighbours is summed up by a mask of the bits that all of them share and
those bits' values; within a block, smaller groups do the same with more bits. Two groups whose shared
bits already differ in more places than allowed hold no pair to find and are skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

HASH_SEED = 42
#: Fingerprints of one block; two blocks are compared in one step.
BLOCK = 16_384
#: Members of a group on each level of a block, upper level first.
GROUPS = (256, 16, 1)
#: Pairs of groups held in memory at once.
AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles; 0 without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, "u1") == 32), len(line))
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, "i8")
    for part in range(0, n, 200_000):  # bounds the memory for the bits of a very long text
        bits = np.unpackbits(hashes[part:part + 200_000].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    """(doc, print): each row's key and its fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(prints.view("i8"))], names=["doc", "print"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, f"doc {rows.schema['doc'].dataType.simpleString()}, print long")


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in the Gray sequence, moved so that it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def shared_bits(prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``size`` fingerprints: the mask of the bits that all share, and their values."""
    at = np.arange(0, len(prints), size)
    every, some = np.bitwise_and.reduceat(prints, at), np.bitwise_or.reduceat(prints, at)
    return ~(every ^ some), every


def near_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) with a[i] and b[j] at most ``distance`` bits apart, for Gray-sorted a and b."""
    def levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        # Filled up to whole groups with the last fingerprint; what is found there is left out below.
        full = np.append(prints, np.repeat(prints[-1:], -len(prints) % GROUPS[0]))
        return [shared_bits(full, size) for size in GROUPS]

    levels_a, levels_b = levels(a), levels(b)

    def down(level: int, i: np.ndarray, j: np.ndarray, fan_a: int, fan_b: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the members of group i with those of group j, for many pairs of groups."""
        (mask_a, bits_a), (mask_b, bits_b) = ([x.reshape(-1, fan) for x in side[level]]
                                              for side, fan in ((levels_a, fan_a), (levels_b, fan_b)))
        step = max(1, AT_ONCE // (fan_a * fan_b))
        for part in range(0, len(i), step):
            here_i, here_j = i[part:part + step], j[part:part + step]
            apart = bits_a[here_i][:, :, None] ^ bits_b[here_j][:, None]
            if GROUPS[level] > 1:
                apart &= mask_a[here_i][:, :, None]
                apart &= mask_b[here_j][:, None]
            pair, member = np.divmod(np.flatnonzero(np.bitwise_count(apart) <= distance), fan_a * fan_b)
            next_i, next_j = here_i[pair] * fan_a + member // fan_b, here_j[pair] * fan_b + member % fan_b
            if level + 1 < len(GROUPS):
                fan = GROUPS[level] // GROUPS[level + 1]
                yield from down(level + 1, next_i, next_j, fan, fan)
            elif len(next_i):
                there = (next_i < len(a)) & (next_j < len(b))
                yield next_i[there], next_j[there]

    top = np.zeros(1, "i8")
    yield from down(0, top, top, len(levels_a[0][0]), len(levels_b[0][0]))


def joined(nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest node that each node reaches over the pairs."""
    root = np.arange(nodes)
    for i, j in pairs:
        while True:
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low < high
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(root, high[apart], low[apart])
            while not np.array_equal(root, further := root[root]):
                root = further
    return root


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all of a task's fingerprints, with the bits that they share."""
    rows = [(b.column("print").to_numpy(), b.column("doc").to_numpy()) for b in batches if b.num_rows]
    if rows:
        prints, docs = (np.concatenate(x) for x in zip(*rows))
        mask, bits = shared_bits(prints.view("u8"), len(prints))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([TaskContext.get().partitionId()], pa.int64()), "mask": mask.view("i8"),
            "bits": bits.view("i8"), "prints": [prints.tobytes()], "docs": [docs.tobytes()]})


def _links(distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                a, b = np.frombuffer(cell["prints_a"], "u8"), np.frombuffer(cell["prints_b"], "u8")
                docs = np.frombuffer(cell["docs_a"], "i8")
                offset = 0
                if cell["a"] != cell["b"]:
                    offset, docs = len(a), np.append(docs, np.frombuffer(cell["docs_b"], "i8"))
                root = joined(len(docs), ((i, j + offset) for i, j in near_pairs(a, b, distance)))
                linked = np.flatnonzero(root != np.arange(len(root)))
                yield pa.RecordBatch.from_pydict({"a": docs[root[linked]], "b": docs[linked]})
    return compare


def close_blocks(summaries: list, distance: int) -> list[tuple[int, int]]:
    """Pairs of blocks whose shared bits allow a pair within ``distance``."""
    block = np.array([s.block for s in summaries], "i8")
    mask, bits = (np.array([s[c] for s in summaries], "i8").view("u8") for c in ("mask", "bits"))
    found = []
    for i in range(len(block)):
        apart = np.bitwise_count((bits[i] ^ bits[i:]) & mask[i] & mask[i:])
        found += [(int(block[i]), int(x)) for x in block[i:][apart <= distance]]
    return found


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, distance: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns (key, ``print``, ``component``): the fingerprint as a signed long and the smallest key in the
    document's group, its own if it is alone. ASCII case and the kind of white space do not matter. Texts
    shorter than a shingle are hashed whole. Null, empty and blank texts have fingerprint 0 and are linked
    like others. Equal fingerprints are compared once, however many documents have them. From each
    comparison of two blocks only the links that connect their groups are kept, so a group of n near
    copies gives no n * n pairs. Rows that repeat a key are one document with several fingerprints' groups:
    each row gets the group of its own. Rows without a key get no component unless a keyed document has the
    same fingerprint. The key must be an integer.
    """
    folder = work_dir(spark, "simhash")
    prints = keep_as_table(spark, with_fingerprints(docs, shingle, key, text), f"{folder}/prints")
    first = keep_as_table(spark, prints.groupBy("print").agg(F.min("doc").cast("long").alias("doc")), f"{folder}/first")
    distinct = first.where("doc is not null")
    rank = gray_rank(F.col("print"))
    blocks = (distinct.repartitionByRange(distinct.count() // BLOCK + 1, rank).sortWithinPartitions(rank)
              .mapInArrow(_as_blocks, "block long, mask long, bits long, prints binary, docs binary"))
    blocks = keep_as_table(spark, blocks, f"{folder}/blocks")
    # Three numbers for every 16,384 fingerprints.
    pairs = close_blocks(blocks.select("block", "mask", "bits").collect(), distance)
    sides = [blocks.select(F.col("block").alias(x), F.col("prints").alias(f"prints_{x}"), F.col("docs").alias(f"docs_{x}"))
             for x in "ab"]
    links = (spark.createDataFrame(pairs, "a long, b long").join(sides[0], "a").join(sides[1], "b")
             .repartition(min(len(pairs), len(pairs) // 8 + 64) or 1).mapInArrow(_links(distance), "a long, b long"))
    groups = connected_components(spark, links, folder).toDF("doc", "component")
    labels = (first.join(groups, "doc", "left")
              .select("print", F.coalesce("component", "doc").alias("component")))
    return prints.join(labels, "print").select(F.col("doc").alias(key), "print", "component")
