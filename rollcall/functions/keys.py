"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for NULL inside a surrogate key, so the key is never NULL.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """md5 of the columns' text joined by '-', NULL replaced by a sentinel."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
