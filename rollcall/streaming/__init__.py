"""Structured Streaming jobs."""

from rollcall.streaming.forms_ingest import (clean_batch, compact, ingest_available,
                                             read_current, read_quarantine, start_forms_ingest)

__all__ = ["clean_batch", "compact", "ingest_available", "read_current", "read_quarantine",
           "start_forms_ingest"]
