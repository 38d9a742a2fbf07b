"""Readers for the raw ops feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.sources.schemas import FEED_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def scan_source(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return scan_source(spark, table_path(root, name), FEED_SCHEMAS[name])


def stage_table(df: DataFrame, columns: list[tuple[str, str, str]],
                deleted_flag: str | None = None) -> DataFrame:
    """Rename and cast by a column spec ``(source, target, type)``; optionally drop deleted rows."""
    from pyspark.sql import functions as F
    if deleted_flag is not None:
        df = df.where(~F.coalesce(F.col(deleted_flag), F.lit(False)))
    return df.select(*[F.col(src).cast(typ).alias(dst) for src, dst, typ in columns])
