"""The corpus jobs: each applies one operator to a whole table of a corpus folder.

Every job takes a SparkSession and the folder of tables (``<root>/documents.parquet`` and so on) and
returns a DataFrame of ids, figures and digests. The operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (exact_search, graph_search, language, licenses, lines, mixing, packing, phrases, pieces,
                          ranking, scoring, simhash, warc)
from rollcall.session import work_dir
from rollcall.sources.ops import table_path

#: Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = [3, 1, 2]
#: The mix has this many words for each word of the corpus, and no document more often than MOST_COPIES.
MIX_SHARE, MOST_COPIES = 1.5, 2
#: The token that ends a document, and the length of a packed sequence.
END_ID, SEQUENCE_LENGTH = 2, 4096


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(table_path(root, table))


def fold(key: str, folds: int) -> Column:
    """A document's fold from the CRC-32 of its key's decimal text; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near copies."""
    found = simhash.near_duplicates(spark, read(spark, root, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = read(spark, root, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    model = language.learn(spark, docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document, how many were dropped as repeated, and a digest of what stays."""
    kept = lines.dedup_lines(spark, read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the pieces of every document lie in the packed sequences."""
    pieces = packing.pack(spark, read(spark, root, "documents"), tokenizer_file(), END_ID, SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document, with its source's size and target."""
    sized, plan = mixing.mixture(spark, read(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    taken = mixing.with_copies(sized, plan)
    return taken.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases of every document and the labels of all licence statements found."""
    return licenses.scan(spark, read(spark, root, "documents")).drop("places").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model that never saw the held-out seventh."""
    held_out = fold("doc_id", 7) == 2
    scored = scoring.score_texts(spark, read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read them back and list what each page's record holds."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write_archives(spark, read(spark, root, "pages"), path)
    records = warc.read_archives(spark, path).where("damage is null")
    header = F.col("headers")

    def number(name: str) -> Column:
        return F.nullif(F.regexp_extract(header[name], r"urn:page:(-?\d*)", 1), F.lit("")).cast("long")

    stored = header["warc-type"] == "response"
    return records.select(
        number("warc-record-id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(header["x-payload-length"].cast("long")).cast("long").alias("payload_bytes"),
        F.substring_index(header["warc-payload-digest"], ":", -1).alias("payload_digest"),
        header["warc-type"].alias("record_type"), number("warc-refers-to").alias("refers_to"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector, by inner product."""
    return graph_search.search(spark, read(spark, root, "embeddings"), F.col("id") % 20 == 0, k=20)


def nearest_integer_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The exact 5 nearest vectors of every 50th vector, after rounding components down to 1/256."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 256).cast("double")))
    rows = read(spark, root, "embeddings").select("vec_id", scaled.alias("embedding"))
    found = exact_search.search(spark, rows, F.col("id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each text of the benchmark, by the terms that they share."""
    return ranking.rank_documents(spark, read(spark, root, "documents"), read(spark, root, "benchmark"), k=10)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words stay together most."""
    return phrases.collocations(spark, read(spark, root, "documents"))


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of pieces, a digest of their ids and one of the text decoded from them."""
    vocabulary = pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode(read(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = pieces.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
