"""Drop lines that repeat across documents, keeping each in one document.

The index of lines is a set of sorted runs of line hashes on levels. Each batch of documents adds a run
of its own; when a level has ``fanout`` runs, they are merged into one run of the next level. A run
holds, per line, the number of documents with it and the largest document key, and both can be merged
in any order. Once all batches are in, the lines of all documents are joined with the index once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def line_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line without outer white space and ASCII case; null for a short line."""
    bare = F.btrim(line, F.lit(BLANKS))
    # For text in ASCII alone the quicker function does the same.
    lower = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.char_length(bare) >= min_chars, F.md5(lower.cast("binary")))


class LineRuns:
    """Levelled, sorted runs of (line, n_docs, last_doc) under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.union, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, hashes: DataFrame) -> None:
        """Add a batch of (doc, lines), where ``lines`` holds the hashes of a document's lines."""
        lines = hashes.select("doc", F.explode(F.array_distinct("lines")).alias("line"))
        self._write(lines.where("line is not null").groupBy("line")
                    .agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc")), 0)

    def repeated(self, min_docs: int) -> DataFrame:
        """The lines found in ``min_docs`` documents or more, with the last of those documents."""
        paths = [p for level in self.levels for p in level]
        return self._merged(paths).where(F.col("n_docs") >= min_docs).select("line", "last_doc")


def without_lines(text: Column, drop: Column) -> Column:
    """The text without the lines at the places in ``drop``, which are sorted and count from 0.

    What lies between two dropped lines is taken as one slice, so the work grows with the text alone.
    """
    starts = F.concat(F.array(F.lit(0)), F.transform(drop, lambda at: at + 1))
    # The outer transform splits the text once for all slices.
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.flatten(F.zip_with(
        starts, F.concat(drop, F.array(F.size(lines))), lambda start, end: F.slice(lines, start + 1, end - start))), "\n"))[0]


def dedup_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                batches: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share.

    Lines are compared without outer white space and ASCII case. Lines shorter than ``min_chars``
    characters always stay. A repeated line stays in the document with the largest key, as often as it
    occurs there. Adds ``n_lines`` (before) and ``n_dropped``; all other columns stay.

    A null text counts as one empty line and becomes an empty text. A document that loses every line
    keeps its row, with an empty text. Every row counts as a document, also one that repeats a key.
    Rows with a null key keep all their lines and count for nothing. ``batches`` only sets how many
    batches the index is built from; it is complete before the first line is dropped, since later
    documents decide about earlier ones.
    """
    folder = work_dir(spark, "lines")
    whole = F.coalesce(F.col(text), F.lit(""))
    hashes = docs.select(F.col(key).alias("doc"), F.xxhash64(whole).alias("version"),
                         F.transform(F.split(whole, "\n"), lambda x: line_hash(x, min_chars)).alias("lines"),
                         F.pmod(F.xxhash64(F.col(key)), F.lit(batches)).alias("batch"))
    (hashes.where(F.col("doc").isNotNull() & F.exists("lines", lambda x: x.isNotNull()))
     .write.partitionBy("batch").parquet(f"{folder}/hashes"))
    # The schema is declared: an empty table has no files to take it from.
    hashes = spark.read.schema(hashes.schema).parquet(f"{folder}/hashes")

    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        runs.add(hashes.where(F.col("batch") == batch))
    repeated = keep_as_table(spark, runs.repeated(min_docs), f"{folder}/repeated")

    places = (hashes.select("doc", "version", F.posexplode("lines").alias("place", "line"))
              .join(repeated, "line").where(F.col("doc") != F.col("last_doc"))
              .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
              .agg(F.sort_array(F.collect_set("place")).alias("_drop")))
    places = keep_as_table(spark, places, f"{folder}/places")
    joined = docs.join(places, (F.col(key) == F.col("_doc")) & (F.xxhash64(whole) == F.col("_version")), "left")
    cleaned = without_lines(whole, F.col("_drop"))
    return (joined.withColumn("n_lines", F.size(F.split(whole, "\n")).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.array_size("_drop"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("_drop").isNull(), whole).otherwise(cleaned))
            .drop("_doc", "_version", "_drop"))
