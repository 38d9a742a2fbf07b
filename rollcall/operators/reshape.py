"""Reshaping and ranking operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_metrics(df: DataFrame, ids: list[str], columns: list[str],
                    name: str = "metric", value: str = "value",
                    labels: dict[str, str] | None = None) -> DataFrame:
    """Wide to long in one scan, keeping NULL values; optional display labels per column."""
    labels = labels or {}
    src = df.select(*ids, *[F.col(c).alias(labels.get(c, c)) for c in columns])
    return src.unpivot(ids, [labels.get(c, c) for c in columns], name, value)


def rank_top_k(df: DataFrame, score: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose ``score`` is among the ``k`` highest distinct values, ties included.

    The distinct scores are reduced to the top ``k`` with a global
    ``orderBy().limit()`` (a partial top-k per partition), so at most ``k``
    rows are broadcast back; ``rank`` is their dense rank, 1 highest.
    """
    top = (df.select(score).where(F.col(score).isNotNull()).distinct()
           .orderBy(F.col(score).desc()).limit(k))
    top = top.withColumn(rank, F.row_number().over(Window.orderBy(F.col(score).desc())))
    return df.join(F.broadcast(top), score, "inner")
