"""Keep-the-latest-version operators.

``dedup_latest`` is written as a grouped ``max`` over a struct rather than a
``row_number`` window: the aggregation runs partially on the map side, so a
key holding a large share of the rows (or the NULL key) is reduced to one row
per input partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of versions in the raw ops feeds: newest modification, then newest load, then greatest id.
VERSION_ORDER = ["modified_date", "_airbyte_extracted_at", "_id"]


def _expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_latest(df: DataFrame, keys: list, order: list | None = None,
                 nulls_win: bool = False) -> DataFrame:
    """One whole row per key: the row with the greatest ``order`` values.

    ``keys`` may be column names or expressions; a NULL key forms one group.
    ``order`` lists columns or expressions compared in turn, greatest first;
    by default the ops version order. NULL sorts lowest unless ``nulls_win``.
    Remaining ties are broken by the whole row, so the result is deterministic.
    """
    order = VERSION_ORDER if order is None else order
    sort_fields = []
    for i, o in enumerate(order):
        e = _expr(o)
        if nulls_win:
            sort_fields.append(e.isNull().alias(f"_n{i}"))
        sort_fields.append(e.alias(f"_o{i}"))
    # Remaining ties are broken by every orderable column. Maps cannot be compared; without one, the
    # columns compared are the row itself, which is then carried once.
    comparable = [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    row = F.struct(*[F.col(f"`{c}`") for c in comparable]).alias("_row")
    keyed = df.groupBy(*[_expr(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    if len(comparable) == len(df.columns):
        return keyed.agg(F.max(F.struct(*sort_fields, row)).alias("_best")).select("_best._row.*")
    best = F.max_by(F.expr("struct(*)"), F.struct(*sort_fields, row))
    return keyed.agg(best.alias("_best")).select("_best.*")


def latest_version(df: DataFrame, keys: list[str], order: list | None = None) -> DataFrame:
    """One row per key, from the row with the greatest ``order`` values, reading only the columns used later.

    ``dedup_latest`` compares whole rows, so it has to read them whole. Here only ``order`` is compared, and Spark
    leaves out every column that the rest of a query doesn't need. Of rows that tie in ``order``, each column
    takes its greatest value, so that a value beats a missing one; maps, which can't be compared, take any.
    Each task keeps its newest rows of a key before the shuffle. NULL sorts lowest, and a NULL key forms a group.
    """
    order = VERSION_ORDER if order is None else order
    newest = Window.partitionBy(*keys).orderBy(*[_expr(o).desc_nulls_last() for o in order])
    top = df.withColumn("_place", F.rank().over(newest)).where("_place = 1")
    kept = [(f.name, F.first if "map<" in f.dataType.simpleString() else F.max) for f in df.schema if f.name not in keys]
    return top.groupBy(*keys).agg(*[pick(f"`{c}`").alias(c) for c, pick in kept]).select(*[f"`{c}`" for c in df.columns])


def flag_single_latest(df: DataFrame, order: list, flag: str) -> DataFrame:
    """Mark exactly one row of the whole table (greatest ``order``) with ``flag`` = true.

    The winner is found with a global aggregate (partial per partition, one
    row out) and joined back as a one-row broadcast, so no window ever runs
    over a single partition. Full ties are broken by a row id.

    The row id is derived from each row's partition and position, and the
    plan computes it twice (for the aggregate and for the join back), so
    ``df`` must come out the same on every evaluation: a table scan, or a
    table written and read back. Pass anything else through
    ``keep_as_table`` first.
    """
    rid = "_flag_rid"
    with_id = df.withColumn(rid, F.monotonically_increasing_id())
    top = with_id.agg(F.max(F.struct(*[_expr(o) for o in order], F.col(rid))).alias("_t"))
    top = top.select(F.col(f"_t.{rid}").alias("_top_rid"))
    return (with_id.join(F.broadcast(top), F.col(rid) == F.col("_top_rid"), "left")
            .withColumn(flag, F.col("_top_rid").isNotNull())
            .drop(rid, "_top_rid"))
