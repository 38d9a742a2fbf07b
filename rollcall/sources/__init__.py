"""Declared schemas, readers and sinks."""

from rollcall.sources.ops import read_raw, scan_source, stage_table, table_path
from rollcall.sources.schemas import BUSINESS_KEYS, FEED_SCHEMAS, OPS_SCHEMAS, RAW_TABLES
from rollcall.sources.sinks import export_csv, keep_as_table, publish_view, write_snapshot, write_sorted

__all__ = ["read_raw", "scan_source", "stage_table", "table_path", "BUSINESS_KEYS",
           "FEED_SCHEMAS",
           "OPS_SCHEMAS", "RAW_TABLES", "export_csv", "keep_as_table", "publish_view",
           "write_snapshot", "write_sorted"]
