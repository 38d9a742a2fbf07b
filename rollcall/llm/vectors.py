"""What the vector searches share: usable vectors, matrices from Arrow and the merge of partial results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) of the rows that can be compared.

    Left out are null keys, null vectors, vectors with a null or non-finite component, and vectors that
    are not of the table's most common length.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.where(F.size("vector") == F.lit(length or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest score of each query, ranked from 1; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
