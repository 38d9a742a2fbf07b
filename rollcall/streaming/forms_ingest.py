"""Streaming ingestion of attendance form documents.

Documents arrive as Parquet files in a landing folder. A Structured
Streaming query reads them with the declared raw schema, flattens each
micro-batch with the same code as the batch jobs, and writes

* clean submissions (child and volunteer together), and
* quarantined documents with their reasons,

each as one Parquet partition per micro-batch (``batch_id=N``). A batch is
written with ``overwrite`` into its own partition, so a batch replayed
after a failure replaces its earlier output instead of duplicating it; the
checkpoint records which input files each batch consumed, so a restart
neither skips nor repeats input.

The current table is read with upsert semantics: per ``form_id`` the copy
loaded last wins, in whatever order the copies arrived (merge on read). ``compact`` materialises that
view as a new snapshot when the log of batches grows long.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators import dedup_latest
from rollcall.plans import forms
from rollcall.sources import OPS_SCHEMAS, write_snapshot

SUBMISSION_COLUMNS = ["form_id", "collection", "child_id", "volunteer_id", "school_id",
                      "scheduled_class_id", "attended", "week", "session_start", "entry_updated"]

BATCH = "batch_id"
LOADED = "_airbyte_extracted_at"


def parse_batch(raw: DataFrame) -> DataFrame:
    """The documents of one batch, parsed once (survey answers and feedback left out)."""
    parsed = forms.parse_forms(raw.where(F.col("collection").isin(*forms.COLLECTIONS)))
    return parsed.drop("answers", "feedback")


def clean_batch(raw: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean submissions and quarantined documents of one batch of raw documents.

    ``parsed`` is the batch already parsed by ``parse_batch``, when the caller holds it.
    """
    parsed = parse_batch(raw) if parsed is None else parsed
    child = forms.child_rows(parsed)
    vol = forms.volunteer_rows(parsed).withColumn("child_id", F.lit(None).cast("long"))
    clean = child.unionByName(vol).select(*SUBMISSION_COLUMNS, LOADED)
    clean = dedup_latest(clean, ["form_id"], [LOADED])
    latest = dedup_latest(parsed, ["form_id"], [LOADED])
    loaded = latest.select("form_id", LOADED)
    return clean, forms.quarantine(latest).join(loaded, "form_id")


def _writer(target: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from the same parsed documents: keep them for the two writes so
        # the JSON of a batch is parsed once (a lost block is recomputed from the batch files).
        parsed = parse_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean, bad = clean_batch(batch, parsed)
            write_snapshot(clean, os.path.join(target, f"{BATCH}={batch_id}"))
            write_snapshot(bad, os.path.join(quarantine, f"{BATCH}={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def start_forms_ingest(spark: SparkSession, landing: str, target: str, quarantine: str,
                       checkpoint: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``target`` and ``quarantine``.

    ``landing`` is a folder of Parquet files, or a single file.
    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps polling for new files.
    """
    reader = (spark.readStream.schema(OPS_SCHEMAS["attendance_forms"])
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern for its last letter, the path may name a folder or a file.
    stream = reader.parquet(f"{landing[:-1]}[{landing[-1]}]")
    writer = (stream.writeStream.foreachBatch(_writer(target, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, target: str, columns=None) -> DataFrame:
    """The upserted table: per id, the copy loaded last; ties as in the batch jobs."""
    cols = columns or SUBMISSION_COLUMNS
    log = spark.read.parquet(target).drop(BATCH)
    return dedup_latest(log, ["form_id"], [LOADED]).select(*cols)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined documents, latest batch per id."""
    log = spark.read.parquet(quarantine)
    return dedup_latest(log, ["form_id"], [LOADED, BATCH]).select("form_id", "collection", "reasons",
                                                          "n_reasons")


def compact(spark: SparkSession, target: str, out: str) -> DataFrame:
    """Write the current upserted view as a snapshot and return it read back."""
    path = write_snapshot(read_current(spark, target), out)
    return spark.read.parquet(path)


def ingest_available(spark: SparkSession, landing: str, work: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file now in ``landing`` and return the current table."""
    target = os.path.join(work, "submissions")
    q = start_forms_ingest(spark, landing, target, os.path.join(work, "quarantine"),
                           os.path.join(work, "checkpoint"), file_glob, max_files_per_trigger)
    q.awaitTermination()
    return read_current(spark, target)
