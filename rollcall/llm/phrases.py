"""Count phrases exactly with mergeable filters, and find those whose words belong together.

Frequent words get numbers, and a phrase of up to four words is packed into two 64-bit integers. A mix that
can be undone spreads the packed phrases evenly; its leading bits, the quotient, say which part of a filter a
phrase belongs to, and the filter keeps all the other bits as its remainder. So no two phrases share a counter,
and filters of different shards merge like sorted lists. Phrases are counted by length: a longer one can only be
frequent if both phrases of one word less in it are, so each shard learns which of its phrases stayed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

#: Words that a task gathers in a shard before it hands it on; the bits of a word's number.
GATHERED, WORD_BITS = 2_000_000, 32
#: Words for each part of a filter. Parts of all shards are merged in one task.
PART_WORDS = 2_000_000
#: The longest phrases that fit into a packed pair.
LONGEST = 4
#: Ends a piece. The byte occurs in no text.
CUT = b"\xff"
#: ASCII bytes as they are read: A-Z in lower case, tabs as blanks and stops as cuts.
READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + CUT * 10)
#: Multipliers of the mix, odd so that each can be undone.
MIX = [0xBF58476D1CE4E5B9, 0x94D049BB133111EB]


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Spread ``first`` evenly over 64 bits, with ``second`` in it. ``unmix`` takes it back."""
    x = first ^ (second * np.uint64(MIX[0]))
    for factor in MIX:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def unmix(mixed: np.ndarray, second: np.ndarray) -> np.ndarray:
    x = mixed ^ (mixed >> np.uint64(32))
    for factor in reversed(MIX):
        x = x * np.uint64(pow(factor, -1, 1 << 64))
        x ^= x >> np.uint64(32)
    return x ^ (second * np.uint64(MIX[0]))


def shards(docs: DataFrame) -> DataFrame:
    """Gather (lang, text) into shards of one language: distinct words, their counts and the words' places in order.

    ``places`` holds 32-bit numbers: 0 where a piece ends, else a word's place in ``words`` from 1. A text is
    never divided.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, defaultdict[bytes, int]] = {}
        texts: dict[str, list[np.ndarray]] = {}
        task, written, held = TaskContext.get().partitionId(), 0, 0

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal written, held
            places = np.concatenate(texts.pop(lang))
            words = list(numbers.pop(lang))
            held -= len(places)
            written += 1
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([(task << 32) + written]), "lang": [lang],
                "words": pa.array([words[1:]], pa.list_(pa.binary())),
                "counts": pa.array([np.bincount(places, minlength=len(words))[1:]], pa.list_(pa.int64())),
                "places": pa.array([places.tobytes()], pa.binary())})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                found = text.translate(READ_AS).replace(CUT, b" " + CUT + b" ").split(b" ")
                if lang not in numbers:
                    numbers[lang] = defaultdict()
                    numbers[lang].default_factory = numbers[lang].__len__
                    texts[lang] = [np.array([numbers[lang][CUT]], "i4")]
                    held += 1
                number = numbers[lang]
                found = np.fromiter((number[x] for x in found if x), "i4")
                texts[lang] += found, np.zeros(1, "i4")
                held += len(found) + 1
                if held > GATHERED:
                    yield shard(max(texts, key=lambda x: sum(map(len, texts[x]))))
        for lang in list(texts):
            yield shard(lang)

    return docs.select("lang", "text").mapInArrow(
        gather, "shard long, lang string, words array<binary>, counts array<long>, places binary")


def numbered(spark: SparkSession, rows: DataFrame, path: str, name: str) -> DataFrame:
    """``rows``, written to ``path``, with a dense number from 1."""
    rows = keep_as_table(spark, rows.select(F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"), "*"), path)
    # One number for each task that wrote rows.
    sizes = rows.groupBy("_task").agg(F.count("*").alias("n"), F.min("_row").alias("first")).orderBy("_task").collect()
    before, starts = 1, []
    for r in sizes:
        starts.append((r["_task"], before - r["first"]))
        before += r["n"]
    if before >> WORD_BITS:
        raise ValueError(f"{before} frequent words don't fit into {WORD_BITS} bits")
    starts = spark.createDataFrame(starts, "_task int, _start long")
    return rows.join(F.broadcast(starts), "_task").withColumn(name, F.col("_row") + F.col("_start")).drop("_task", "_row", "_start")


def _joined(parts: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), kind)


def _runs(numbers: np.ndarray, kept: dict[int, tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed phrases of ``size`` words of one shard and their counts.

    ``numbers`` has each place's word number, 0 for none. ``kept`` has the frequent phrases of the sizes before.
    """
    shift, low = np.uint64(WORD_BITS), np.uint64((1 << WORD_BITS) - 1)
    numbers = np.concatenate([numbers, np.zeros(LONGEST, "u8")])
    pairs = np.where((numbers[:-1] > 0) & (numbers[1:] > 0), numbers[:-1] << shift | numbers[1:], np.uint64(0))
    if size == 2:
        found, n = np.unique(pairs[pairs > 0], return_counts=True)
        return found, np.zeros_like(found), n

    def place(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the sorted ones from 1, 0 if it isn't there."""
        if not len(sorted_keys):
            return np.zeros(len(keys), "u8")
        at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return np.where(sorted_keys[at] == keys, at + 1, 0).astype("u8")

    two = np.sort(kept[2][0])
    here = place(two, pairs)
    for longer in range(3, size + 1):
        # A phrase is known by the two phrases of one word less in it.
        keys = np.where((here[:-1] > 0) & (here[1:] > 0), here[:-1] << shift | here[1:], np.uint64(0))
        if longer == size:
            break
        first, second = kept[longer]
        here = place(np.sort(place(two, first) << shift | place(two, (first & low) << shift | second >> shift)), keys)
    real = np.flatnonzero(keys)
    _, at, n = np.unique(keys[real], return_index=True, return_counts=True)
    at = real[at]
    return pairs[at], numbers[at + 2] << shift | (numbers[at + 3] if size == 4 else np.uint64(0)), n


def filters(rows: DataFrame, size: int, bits: int) -> DataFrame:
    """A filter for each shard: per quotient its sorted remainders, the second integers and the counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(batch.num_rows)):
                numbers = np.frombuffer(one.column("numbers")[0].as_buffer(), "u4").astype("u8")
                kept = {n: tuple(_joined(one.column(f"kept{n}").flatten().field(i), "u8") for i in (0, 1)) for n in range(2, size)}
                first, second, n = _runs(numbers, kept, size)
                mixed = mix(first, second)
                order = np.lexsort((second, mixed)) if size > 2 else np.argsort(mixed)
                mixed, second, n = mixed[order], second[order], n[order].astype("u4")
                quotient = (mixed >> np.uint64(64 - bits)).astype("i8") if bits else np.zeros(len(mixed), "i8")
                starts = np.flatnonzero(np.diff(quotient, prepend=-1))
                ends = np.append(starts, len(mixed))[1:]
                for a in range(0, len(starts), 1000):
                    cut = list(zip(starts[a:a + 1000].tolist(), ends[a:a + 1000].tolist()))
                    yield pa.RecordBatch.from_pydict({
                        "quotient": quotient[starts[a:a + 1000]], "shard": one.column("shard").to_pylist() * len(cut),
                        "remainders": pa.array([(mixed[i:j] << np.uint64(bits)).tobytes() for i, j in cut], pa.binary()),
                        "seconds": pa.array([second[i:j].tobytes() if size > 2 else b"" for i, j in cut], pa.binary()),
                        "n": pa.array([n[i:j].tobytes() for i, j in cut], pa.binary())})

    return rows.mapInArrow(count, "quotient long, shard long, remainders binary, seconds binary, n binary")


def merge(found: DataFrame, least: int, bits: int) -> DataFrame:
    """Merge the filters of all shards and keep the phrases found ``least`` times.

    Returns a row per quotient and shard with those of the shard's phrases that stay, and one without a shard
    with all of them and their counts.
    """

    def merged(table: pa.Table) -> pa.Table:
        owners, quotient = table.column("shard").to_pylist(), table.column("quotient")[0].as_py()
        mixed, second = _joined(table.column("remainders"), "u8"), _joined(table.column("seconds"), "u8")
        n = _joined(table.column("n"), "u4").astype("i8")
        if bits:
            mixed = mixed >> np.uint64(bits) | np.uint64(quotient << 64 - bits)
        second = second if len(second) else np.zeros(len(mixed), "u8")
        owner = np.repeat(np.arange(len(owners)), [len(x) // 4 for x in table.column("n").to_pylist()])
        order = np.lexsort((second, mixed))
        mixed, second, n, owner = mixed[order], second[order], n[order], owner[order]
        starts = np.flatnonzero(np.append(True, (mixed[1:] != mixed[:-1]) | (second[1:] != second[:-1])))
        total = np.add.reduceat(n, starts)
        frequent = np.repeat(total >= least, np.diff(np.append(starts, len(n))))
        first = unmix(mixed, second)
        kept = starts[total >= least]
        parts = [(None, first[kept], second[kept], total[total >= least])]
        stay = np.flatnonzero(frequent)
        stay = stay[np.argsort(owner[stay], kind="stable")]
        for group in np.split(stay, np.flatnonzero(np.diff(owner[stay])) + 1):
            if len(group):
                parts.append((owners[owner[group[0]]], first[group], second[group], total[:0]))
        return pa.table({
            "shard": pa.array([x[0] for x in parts], pa.int64()),
            **{name: pa.array([x[i].tobytes() for x in parts], pa.binary()) for i, name in ((1, "first"), (2, "second"), (3, "n"))}})

    return found.groupBy("quotient").applyInArrow(merged, "shard long, first binary, second binary, n binary")


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count all phrases of up to ``longest`` words in (lang, text), each language by itself.

    Returns the words (``id``, lang, word, n) and the phrases (``ids``, n) that occur ``least`` times, and the
    number of all words by language.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    folder = work_dir(spark, "phrases")
    found = keep_as_table(spark, shards(docs), f"{folder}/shards")
    each = found.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    each = each.select("shard", "lang", (F.col("place") + 1).alias("place"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    total = found.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    total = keep_as_table(spark, total, f"{folder}/total")
    words = each.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = keep_as_table(spark, numbered(spark, words, f"{folder}/frequent", "id"), f"{folder}/words")

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(batch.num_rows)):
                places = np.frombuffer(one.column("places")[0].as_buffer(), "i4")
                ids, known = np.zeros(places.max() + 1, "u4"), one.column("known").flatten()
                ids[known.field(0).to_numpy()] = known.field(1).to_numpy()
                yield pa.RecordBatch.from_pydict({"shard": one.column("shard"), "numbers": pa.array([ids[places].tobytes()], pa.binary())})

    known = each.join(words, ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    rows = found.select("shard", "places").join(known, "shard").mapInArrow(renumber, "shard long, numbers binary")
    rows = keep_as_table(spark, rows, f"{folder}/numbers")
    parts = (total.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]) // PART_WORDS
    phrases = words.select(F.array("id").alias("ids"), "n")
    for size in range(2, longest + 1):
        merged = keep_as_table(spark, merge(filters(rows, size, parts.bit_length()), least, parts.bit_length()), f"{folder}/merged{size}")
        phrases = phrases.unionAll(unpacked(merged.where("shard is null"), size))
        kept = merged.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("first", "second")).alias(f"kept{size}"))
        rows = rows.join(kept, "shard")  # a shard without frequent phrases has no longer ones either
    return words, keep_as_table(spark, phrases, f"{folder}/all"), total


def unpacked(merged: DataFrame, size: int) -> DataFrame:
    """The phrases of merged filters as rows of (ids, n)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, low = np.uint64(WORD_BITS), np.uint64((1 << WORD_BITS) - 1)
        for batch in batches:
            first, second = _joined(batch.column("first"), "u8"), _joined(batch.column("second"), "u8")
            ids = np.stack([first >> shift, first & low, second >> shift, second & low], axis=1)[:, :size].astype("i8")
            for a in range(0, len(ids), 10_000):
                part = ids[a:a + 10_000]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * size, pa.int32()), pa.array(part.ravel())),
                    "n": _joined(batch.column("n"), "i8")[a:a + 10_000]})

    return merged.select("first", "second", "n").mapInArrow(rows, "ids array<long>, n long")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80,
                 longest: int = LONGEST, lang: str = "lang", text: str = "text") -> DataFrame:
    """The phrases of 2 to ``longest`` words that stay together most, up to ``most`` for each language.

    Words are lower-cased in A-Z; a phrase crosses no stop, comma, colon or line end. A phrase that occurs ``a``
    times, at least ``least``, is cut after each of its words. With ``l`` and ``r`` the counts of both sides, a
    cut scores 2000000 * a / (l + r), rounded down, and the lowest one counts, the first of equals. Phrases that
    lie in a longer one which has at least ``covered`` percent of their count are left out.

    Returns (lang, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``), best first, ties by count and then
    by phrase; ``n`` is the number of all words of the language. Texts without a language form one of their own,
    ``und``. Null and empty texts have no phrases. Every row counts, also a repeated one. An empty table gives none.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words, phrases, total = frequent_phrases(spark, rows, least, longest)
    long = phrases.where(F.size("ids") > 1)

    def counted(part: str, name: str) -> DataFrame:
        return phrases.select(F.col("ids").alias(part), F.col("n").alias(name))

    cuts = (long.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
            .withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids")))
            .join(counted("left", "l"), "left").join(counted("right", "r"), "right"))
    # Decimals: the product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))")
    scored = (cuts.withColumn("score", score).groupBy("ids", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("ids", "a", "cut.score", "cut.l", "cut.r"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))
    around = (long.where(F.size("ids") > 2).select("n", F.explode(inner).alias("ids")).groupBy("ids").agg(F.max("n").alias("around")))
    left = scored.join(around, "ids", "left").where(F.expr(f"around is null or 100 * cast(around as decimal(20,0)) < {covered} * cast(a as decimal(20,0))"))

    spelled = (left.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("ids").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select("ids", "lang", F.array_join(F.transform("words", lambda x: x["word"].cast("string")), " ").alias("phrase")))

    def best(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), F.col("phrase").cast("binary"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # First within parts of a language, so that no task gets all of its phrases.
    ranked = best(best(left.join(spelled, "ids").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))), "lang", "part"), "lang")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
