"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def agg_string(c, sep: str = "; ") -> Column:
    """Distinct non-NULL values sorted ascending and joined by ``sep``; NULL when there are none."""
    values = F.array_sort(F.collect_set(F.col(c) if isinstance(c, str) else c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def count_distinct_if(cond: Column, c) -> Column:
    """Exact distinct count of ``c`` over rows meeting ``cond``."""
    return F.count_distinct(F.when(cond, F.col(c) if isinstance(c, str) else c))


def majority_vote(entities: DataFrame, evidence: DataFrame, key: str, value: str,
                  out: str, count: str | None = None) -> DataFrame:
    """Attach to each entity the most common non-NULL ``value`` of its evidence rows.

    ``evidence`` holds (``key``, ``value``) rows, one per observation. Votes are counted per
    (key, value) with a grouped count, combined map-side, so an entity with a huge share of the
    evidence is reduced per partition before the shuffle; the winner per key (most votes,
    ties to the alphabetically first value) is then a second grouped ``max``. Entities
    without evidence get NULL. ``count``, when given, receives the winner's votes.
    """
    votes = (evidence.where(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, value).agg(F.count("*").alias("_votes")))
    win = votes.groupBy(F.col(key).alias("_mv_key")).agg(
        F.min(F.struct((-F.col("_votes")).alias("_neg"), F.col(value))).alias("_w"))
    cols = [F.col("_w")[value].alias(out)]
    if count:
        cols.append((-F.col("_w._neg")).alias(count))
    win = win.select("_mv_key", *cols)
    return entities.join(win, entities[key] == win["_mv_key"], "left").drop("_mv_key")


def with_group_size(df: DataFrame, keys: list[str], out: str = "group_size") -> DataFrame:
    """Every row with the number of rows sharing its ``keys`` (NULL keys form one group).

    A grouped count joined back on the keys rather than a window, so a large group is
    counted map-side and its rows stay spread over many tasks.
    """
    sizes = df.groupBy(*[F.col(k).alias(f"_gs_{k}") for k in keys]).agg(
        F.count("*").alias(out))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(sizes[f"_gs_{k}"])
        cond = c if cond is None else cond & c
    return df.join(sizes, cond, "left").drop(*[f"_gs_{k}" for k in keys])


def pivot_values(df: DataFrame, keys: list[str], category: str, measure: str,
                 values: list, prefix: str = "") -> DataFrame:
    """Long to wide: one row per ``keys`` and one column per listed category, holding the
    greatest ``measure`` of that category (NULL when absent).

    The categories are listed up front, so Spark makes one aggregation pass and never scans
    the data to discover them.
    """
    wide = df.groupBy(*keys).pivot(category, values).agg(F.max(measure))
    return wide.select(*keys, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def last_two(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per key the ``columns`` of its newest row, and those of the row before as ``previous_*``.

    ``order`` must tell rows of a key apart; rows equal in it count once. Two grouped maxima, the second over
    the rows below the first, so a key's rows are combined in each task and never sorted or gathered whole.
    """
    state = F.struct(*order, *[F.col(c).alias(f"_{c}") for c in columns])
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.struct(*order).alias("_at"), state.alias("_state"))
    newest = rows.groupBy("_key").agg(F.max("_state").alias("_newest"))
    below = rows.join(newest.select("_key", F.struct(*[F.col(f"_newest.{c}") for c in order]).alias("_top")), "_key").where("_at < _top")
    before = below.groupBy("_key").agg(F.max("_state").alias("_before"))
    return newest.join(before, "_key", "left").select(
        F.col("_key").alias(key), *[F.col(f"_newest._{c}").alias(c) for c in columns],
        *[F.col(f"_before._{c}").alias(f"previous_{c}") for c in columns])


def agg_map(df: DataFrame, keys: list[str], name: str, value: str, order: list[str], out: str = "answers") -> DataFrame:
    """Fold rows of names and values into one map per ``keys``.

    A name that repeats keeps the value of its newest row by ``order``, then the greatest; an older value stands
    in for a missing one. NULL names are left out, and a name without any value isn't in the map.
    """
    given = df.where(F.col(name).isNotNull() & F.col(value).isNotNull())
    single = given.groupBy(*keys, name).agg(F.max(F.struct(*order, F.col(value).alias("_value"))).alias("_newest"))
    return single.groupBy(*keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(name), F.col("_newest._value"))))).alias(out))
