"""Mix the sources of a corpus to target weights without sorting or sampling rows.

Every document has a fixed hash. Per source, the words are summed by hash range, the range in which
the source's budget runs out is found, and only that range is summed again, more finely. After five
such refinements a single threshold per source is left, and a plain comparison of each document's
hash with it decides how often the document is taken. The same documents are taken on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, LEVEL_BITS = 50, 10


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(key: Column) -> Column:
    """A document's fixed place in [0, 2^50), from its key alone; all null keys share one place."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order and null last, the ``weights`` in turn.

    ``sizes`` has one row per source, so the window without a partition ranks a short list.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(cycle, (rank - 1) % len(weights)))


def with_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The sources share ``share`` times all words by weight. None gets more than ``most`` times its own
    words; what a full source leaves goes to the others by weight, until none is above its limit.
    Each step asks Spark for four sums, so the number of sources does not matter to the driver.
    """
    limit = F.col("source_size") * float(most)
    total = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    budget, level, full = share * (total[0] or 0), 0.0, -1
    open_weight, spent = total[1] or 0.0, 0.0
    while open_weight > 0:
        level = (budget - spent) / open_weight
        is_full = limit <= F.col("weight") * level
        row = sizes.agg(F.count_if(is_full), F.sum(F.when(is_full, limit)),
                        F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full:
            break
        full, spent, open_weight = row[0], row[1] or 0.0, row[2] or 0.0
    target = limit if open_weight <= 0 else F.least(limit, F.col("weight") * level)
    return sizes.withColumn("target", target)


def _thresholds(spark: SparkSession, sized: DataFrame, goals: DataFrame, folder: str) -> DataFrame:
    """Per source, the hash below which its documents get one copy more than ``whole``.

    Each level's table has one row per source. It is written, so that the planner knows its size when
    it chooses how to join it with the documents.
    """
    edge = goals.where("rest > 0").select("source", "whole", F.col("rest"), F.lit(0).cast("long").alias("prefix"),
                        F.lit(0).cast("long").alias("words"))
    edge = keep_as_table(spark, edge, f"{folder}/level-0")
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        shift = HASH_BITS - LEVEL_BITS * level
        at = edge.withColumnRenamed("source", "at_source").drop("words")
        bucket = F.shiftright("place", shift)
        sums = (sized.join(at, F.col("source").eqNullSafe(F.col("at_source")))
                .where(F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix"))
                .groupBy("source", "whole", "rest", bucket.alias("bucket"))
                .agg(F.sum("size").alias("words")))
        run = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = (sums.withColumn("below", run - F.col("words"))
                .where((F.col("below") <= F.col("rest"))
                       & (F.col("rest") < F.col("below") + F.col("words")))
                .select("source", "whole", (F.col("rest") - F.col("below")).alias("rest"),
                        F.col("bucket").alias("prefix"), "words"))
        edge = keep_as_table(spark, edge, f"{folder}/level-{level}")
    nearer_with = F.col("rest") * 2 >= F.col("words")
    return edge.select("source", (F.col("prefix") + nearer_with.cast("long")).alias("cut"))


def mixture(spark: SparkSession, docs: DataFrame, weights: list[float], share: float = 1.0,
            most: int = 1, key: str = "doc_id", text: str = "text",
            source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken.

    Returns two tables. The first has a row per document: key, ``source``, ``size`` in words and its
    ``place``. The second has a row per source: ``source``, ``source_size``, ``target``, ``whole``
    (copies that every document of the source gets) and ``cut`` (documents placed below it get one
    more). ``with_copies`` joins them.

    A null source is a source of its own. Null and empty texts have no words; they follow the same
    rule as other documents and add nothing. Repeated rows count each time and share their fate. The
    words taken miss a source's target by half a document at most, or by half of a group of rows with
    one key. Other columns of ``docs`` are ignored. An empty table gives two empty tables.
    """
    folder = work_dir(spark, "mixture")
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"), position(F.col(key)).alias("place"))
    sized = keep_as_table(spark, sized, f"{folder}/sizes")
    sizes = keep_as_table(spark, sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                          f"{folder}/sources")
    goals = with_targets(keep_as_table(spark, cycled_weights(sizes, weights), f"{folder}/weights"),
                         share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    goals = (goals.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int"))
             .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    cuts = _thresholds(spark, sized, goals, folder).withColumnRenamed("source", "cut_source")
    goals = (goals.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
             .select("source", "source_size", "target", "whole",
                     F.coalesce("cut", F.lit(0)).alias("cut")))
    return sized, keep_as_table(spark, goals, f"{folder}/plan")


def with_copies(rows: DataFrame, plan: DataFrame, key: str = "key", source: str = "source") -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows that have a key and a source."""
    plan = plan.select(F.col("source").alias("_mix_source"), F.col("source_size"), F.col("target"),
                       F.col("whole").alias("_mix_whole"), F.col("cut").alias("_mix_cut"))
    more = (position(F.col(key)) < F.col("_mix_cut")).cast("int")
    return (rows.join(plan, F.col(source).eqNullSafe(F.col("_mix_source")))
            .withColumn("copies", F.col("_mix_whole") + more)
            .drop("_mix_source", "_mix_whole", "_mix_cut"))
