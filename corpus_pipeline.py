"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents; the last returns
packed sequences' pieces. ``run`` writes every stage's result to shared storage and reads it back, so a
lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import jobs, language, lines, mixing, packing, simhash
from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognisable language; drop null texts and texts without a letter.

    If no document has a language label, no language can be told from another, and all other texts stay.
    """
    model = language.learn(spark, docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.identify(docs.select(COLUMNS), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out long lines that many documents share, but for one copy. Documents left empty go."""
    kept = lines.dedup_lines(spark, docs.select(COLUMNS))
    changed = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return (kept.withColumn("n_chars", changed)
            .where((F.col("n_dropped") == 0) | (mixing.word_count(F.col("text")) > 0)).select(COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id. One without an id comes last.

    Rows are told apart by a number of their own, so ids may be missing or repeated.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS)
    rows = keep_as_table(spark, rows, f"{work_dir(spark, 'numbered')}/rows")
    found = simhash.near_duplicates(spark, rows, shingle=4, distance=4, key="row").select("row", "component")
    order = F.struct(F.col("doc_id").isNull().alias("keyless"), "doc_id", "row")
    first = rows.select("row", "doc_id").join(found, "row").groupBy("component").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares: a document comes out as often as the mix takes it."""
    _, plan = mixing.mixture(spark, docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES)
    taken = mixing.with_copies(docs.select(COLUMNS), plan, key="doc_id")
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and cut into full sequences; a row per piece with its ids."""
    return packing.pack(spark, docs, jobs.tokenizer_file(), jobs.END_ID, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{name}")
    return docs
