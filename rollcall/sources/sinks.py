"""Table sinks: full-rebuild snapshots, CSV exports and named views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with a full rebuild (Parquet, overwrite).

    Overwrite is idempotent: rerunning after a failure rewrites the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def keep_as_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a full snapshot at ``path`` and return it read back.

    Later steps then read compact Parquet instead of recomputing ``df``, and the
    lineage is cut at this point: a lost executor means re-reading the table.
    """
    return spark.read.parquet(write_snapshot(df, path))


def write_sorted(df: DataFrame, path: str, order: list[Column], files: int | None = None) -> str:
    """Write ``df`` in one order across all its files: read by name, one after another, they give sorted rows.

    ``order`` holds sort columns, each with its direction and place of NULLs, such as ``F.desc_nulls_last(c)``.
    Rows are dealt out by ranges of the order, so no task sorts the whole table. Rows equal in all of ``order``
    share a file; end it with a key to spread a very common value. Without ``files``, the session's number of
    shuffle partitions holds.
    """
    df.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Deliver a report as CSV files with a header row (overwrite)."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result under another name as a temporary view."""
    df.createOrReplaceTempView(name)
    return df
