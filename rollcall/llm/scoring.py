"""Score texts with a backoff automaton of all word sequences of a corpus.

Texts are numbered in blocks of about ``BLOCK_BYTES``. Each block lists its word sequences with their counts
in training. The counts are summed over all blocks, and each block learns how often its sequences occur
elsewhere. So a block can build the part of the model that its own texts can reach, with exact counts, and no
task or driver ever holds the whole model. Nothing is dropped: the model grows with the corpus.

The automaton's states are word sequences. Reading a word follows the state's arc for it. Where there is none,
the failure arc leads to the sequence without its first word, at the price of that arc's weight.
"""

from __future__ import annotations

import io
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table, write_snapshot

#: The token after each text's last word. No word is empty.
END = b""
#: Text that a block gathers. A longer text is a block of its own.
BLOCK_BYTES = 4_000_000
#: Counts of sequences that are summed in one group.
GROUP_COUNTS = 4_000_000
#: The groups are summed in this many passes, so that only a part of all counts lies in shuffle files at a time.
PASSES = 2
#: Lets Spark delete a job's shuffle files as soon as it has written its table.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*(text or b"").lower().split(), END]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in their smallest type, compressed."""
    out = io.BytesIO()
    np.save(out, values.astype(np.min_scalar_type(int(values.max(initial=0)))))
    return len(out.getvalue()).to_bytes(8, "little") + pa.compress(out.getvalue(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.load(io.BytesIO(pa.decompress(data[8:], size, "zstd", asbytes=True)))


class Sequences:
    """The distinct word sequences of one block.

    ``place[s]`` has, for each token, the number of the sequence of ``s + 1`` words that starts there, or -1 where
    it would cross into the next text. ``keys`` and ``counts`` hold a 64-bit hash and the count in training texts
    of each sequence, single words first; ``first[s]`` is the number of the first sequence of ``s + 1`` words.
    The lowest bit of a key is 1 for single words alone.
    """

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, train: np.ndarray, order: int):
        ids = ids.astype("i8")
        text = np.repeat(np.arange(len(sizes)), sizes)
        learnt = train[text]
        self.place, self.first = [ids], [0, len(hashes)]
        keys, counts = [hashes | np.uint64(1)], [np.bincount(ids[learnt], minlength=len(hashes))]
        for size in range(2, order + 1):
            start = np.flatnonzero(text[:1 - size] == text[size - 1:])
            codes = (self.place[-1][start] - self.first[-2]) * len(hashes) + ids[start + size - 1]
            codes, found = np.unique(codes, return_inverse=True)
            before, last = np.divmod(codes, len(hashes))
            mixed = keys[-1][before] * np.uint64(0x9E3779B97F4A7C15) + hashes[last]
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            keys.append((mixed ^ mixed >> np.uint64(32)) & ~np.uint64(1))
            counts.append(np.bincount(found[learnt[start]], minlength=len(codes)))
            place = np.full(len(ids), -1)
            place[start] = found + self.first[-1]
            self.place.append(place)
            self.first.append(self.first[-1] + len(codes))
        self.keys, self.counts = np.concatenate(keys), np.concatenate(counts)

    def shares(self, groups: int) -> Iterator[tuple[int, np.ndarray]]:
        """Numbers of the sequences that are summed in each group."""
        group = (self.keys >> np.uint64(1)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        begin = np.flatnonzero(np.diff(group[order].astype("i8"), prepend=-1))
        for numbers in np.split(order, begin[1:]):
            yield int(group[numbers[0]]), numbers


def blocks(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of (doc, text, train) as blocks of numbered words.

    A block has its texts' keys, numbers of tokens and training flags, all tokens as numbers of words, and each
    word's hash.
    """
    def encode(docs: list, texts: list, train: list) -> pa.RecordBatch:
        words = [tokens(t) for t in texts]
        coded = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], "u8")
        sizes, train = np.array([len(w) for w in words]), np.array(train, bool)
        return pa.RecordBatch.from_pydict({
            "docs": pa.array([pa.concat_arrays(docs).to_pylist()], pa.list_(docs[0].type)), "sizes": [pack(sizes)], "train": [pack(train.astype("u1"))],
            "ids": [pack(coded.indices.to_numpy())], "hashes": [hashes.tobytes()],
            "n_tokens": [int(sizes.sum())], "n_train": [int(sizes[train].sum())]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, texts, train, held = [], [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                docs.append(batch.column("doc").slice(i, 1))
                texts.append(text)
                train.append(batch.column("train")[i].as_py())
                held += len(text or b"")
                if held >= BLOCK_BYTES:
                    yield encode(docs, texts, train)
                    docs, texts, train, held = [], [], [], 0
        if docs:
            yield encode(docs, texts, train)

    made = rows.select("doc", "text", "train").mapInArrow(
        gather, f"docs array<{kind}>, sizes binary, train binary, ids binary, hashes binary, n_tokens long, n_train long")
    return made.select(F.monotonically_increasing_id().alias("block"), "*")


def sequences(block: dict, order: int) -> Sequences:
    return Sequences(unpack(block["ids"]), np.frombuffer(block["hashes"], "u8"), unpack(block["sizes"]),
                     unpack(block["train"]).astype(bool), order)


def counts_elsewhere(table: DataFrame, order: int, groups: int, nth: int) -> DataFrame:
    """Per block and group of the ``nth`` pass, what other blocks add to the counts of its sequences, in the block's order.

    ``words`` is the number of distinct training words of the group, given once.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                found = sequences(block, order)
                for group, numbers in found.shares(groups):
                    if group % PASSES != nth:
                        continue
                    yield pa.RecordBatch.from_pydict({"group": [group], "block": [block["block"]], "keys": [found.keys[numbers].tobytes()],
                                                      "counts": [pack(found.counts[numbers])]})

    def total(parts: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, "u8") for k in parts["keys"].to_pylist()]
        own = [unpack(c).astype("i8") for c in parts["counts"].to_pylist()]
        distinct, number = np.unique(np.concatenate(keys), return_inverse=True)
        # Whole numbers as doubles are exact up to 2 ** 53.
        sums = np.bincount(number, np.concatenate(own), len(distinct)).astype("i8")
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        others = [pack(sums[n] - c) for n, c in zip(np.split(number, cuts), own)]
        words = np.count_nonzero((distinct & np.uint64(1) == 1) & (sums > 0))
        return pa.table({"group": parts["group"], "block": parts["block"], "others": pa.array(others, pa.binary()),
                         "words": pa.array([words] + [0] * (len(own) - 1), pa.int64())})

    sent = table.select("block", "sizes", "train", "ids", "hashes").mapInArrow(send, "group long, block long, keys binary, counts binary")
    return sent.groupBy("group").applyInArrow(total, "group long, block long, others binary, words long")


class Automaton:
    """The states, arcs and failure arcs that the texts of one block can reach.

    A word that follows the sequence h has the probability (c(h word) + prior * p) / (c(h) + prior), where p is its
    probability after h without its first word. Alone, it has (c + 1) / (N + V + 1). State -1 is the empty sequence.
    """

    def __init__(self, found: Sequences, counts: np.ndarray, tokens_and_words: int, prior: float):
        order, first, single = len(found.place), found.first, found.first[1]
        self.words = np.log10((counts[:single] + 1) / (tokens_and_words + 1))
        weight = np.log10(prior / (counts + prior))
        chance, shorter = np.empty(len(counts)), np.full(len(counts), -1)
        chance[:single] = 10 ** self.words
        self.arcs: dict[int, int] = {}
        for size in range(1, order):
            # Any place of a sequence tells the sequences that it is made of.
            where = np.empty(first[size + 1] - first[size], "i8")
            start = np.flatnonzero(found.place[size] >= 0)
            where[found.place[size][start] - first[size]] = start
            numbers = np.arange(first[size], first[size + 1])
            before, rest = found.place[size - 1][where], found.place[size - 1][where + 1]
            shorter[numbers] = rest
            chance[numbers] = (counts[numbers] + prior * chance[rest]) / (counts[before] + prior)
            known = counts[numbers] > 0
            arcs = before * single + found.place[0][where + size]
            self.arcs.update(zip(arcs[known].tolist(), numbers[known].tolist()))
        # After the longest sequences, and after words that training lacks, the next state is a shorter one.
        state = np.arange(len(counts))
        if order > 1:
            state[first[order - 1]:] = shorter[first[order - 1]:]
        else:
            state[:] = -1
        state[:single][counts[:single] == 0] = -1
        # Arrays take a quarter of the memory of lists, and the longest sequences are no states.
        states = first[max(order - 1, 1)]
        self.single, self.log, self.next = single, array("d", np.log10(chance).tobytes()), array("q", state.tobytes())
        self.failure, self.weight = array("q", shorter[:states].tobytes()), array("d", weight[:states].tobytes())

    def score(self, words: list[int]) -> float:
        """Log-probability of a text: one walk from left to right."""
        arcs, single, log, following, failure, weight = self.arcs, self.single, self.log, self.next, self.failure, self.weight
        state, total = -1, 0.0
        for word in words:
            arc = word
            while state >= 0:
                arc = arcs.get(state * single + word, -1)
                if arc >= 0:
                    break
                total += weight[state]
                state, arc = failure[state], word
            total += log[arc]
            state = following[arc]
        return total


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, order: int = 3, prior: float = 16.0,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row's whole text with a model of the rows where ``training`` holds.

    Returns (key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``). ``base_score``
    takes each token alone, with add-one smoothing over all training tokens. ``score`` also uses the words
    before it, up to ``order`` - 1 of them; ``prior`` is how many of their occurrences the estimate after one
    word less weighs.

    A null or empty text is its end alone. Rows with a null or repeated key are scored each on their own. A
    null condition counts as false. Without training rows every token has the probability 1, that of the one
    unknown token. Other columns are ignored. An empty table gives an empty one.

    Sequences are told apart by 63 bits of a hash: among a billion distinct ones, two are expected to share
    theirs in one corpus of about twenty.
    """
    folder = work_dir(spark, "scoring")
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    kind = rows.schema["doc"].dataType.simpleString()
    table = keep_as_table(spark, blocks(rows, kind), f"{folder}/blocks")
    every, total = table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_train")]).first()
    groups = every * order // GROUP_COUNTS + 1
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for nth in range(PASSES):
            write_snapshot(counts_elsewhere(table, order, groups, nth), f"{folder}/others/nth={nth}")
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    others = spark.read.parquet(f"{folder}/others").drop("nth")
    distinct = others.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        row = block.drop_columns(["docs"]).to_pylist()[0]
        found, sizes = sequences(row, order), unpack(row["sizes"])
        counts = found.counts.copy()
        reply = dict(zip(replies["group"].to_pylist(), replies["others"].to_pylist()))
        for group, numbers in found.shares(groups):
            counts[numbers] += unpack(reply[group]).astype("i8")
        automaton = Automaton(found, counts, total + distinct, prior)
        ends = np.cumsum(sizes.astype("i8"))
        begins = ends - sizes
        ids = found.place[0]
        return pa.table({
            "doc": pc.list_flatten(block["docs"]), "n_tokens": ends - begins,
            "n_known": np.add.reduceat((counts[ids] > 0).astype("i8"), begins),
            "base_score": np.add.reduceat(automaton.words[ids], begins),
            "score": [automaton.score(ids[a:b].tolist()) for a, b in zip(begins, ends)]})

    scored = table.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(
        score, f"doc {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("doc").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
