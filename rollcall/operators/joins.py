"""Join building blocks: key resolution, spines, newest-child, as-of, fallback, normalized and parent joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.dedup import dedup_latest


def resolve_key(df: DataFrame, column: str, lookup: DataFrame, uid: str, value: str,
                out: str, how: str = "left") -> DataFrame:
    """Replace an opaque id by a value looked up in a two-column map.

    ``lookup`` holds ``uid`` (the opaque id) and ``value``. An unresolved id
    gives NULL (``how="left"``) or drops the row (``how="inner"``).
    """
    m = lookup.select(F.col(uid).alias("_rk_uid"), F.col(value).alias(out))
    return df.join(m, df[column] == m["_rk_uid"], how).drop("_rk_uid")


def join_onto_spine(spine: DataFrame, metrics: DataFrame, keys: list[str],
                    zero_fill: list[str] = ()) -> DataFrame:
    """Left-join pre-aggregated metrics onto a fixed row set; zero-fill only the named columns."""
    out = spine.join(metrics, keys, "left")
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return out


def join_latest(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                order: list, columns: list[str], prefix: str = "") -> DataFrame:
    """Attach the newest qualifying child row of each parent (left join, one row per parent)."""
    top = dedup_latest(child, [child_key], order)
    top = top.select(F.col(child_key).alias("_jl_key"),
                     *[F.col(c).alias(prefix + c) for c in columns])
    return parent.join(top, parent[parent_key] == top["_jl_key"], "left").drop("_jl_key")


def join_nearest_date(left: DataFrame, right: DataFrame, keys: list[str], left_date: str,
                      right_date: str, columns: list[str], tolerance: int = 1,
                      offset: str = "days_after") -> DataFrame:
    """Forward as-of join: each left row takes the right row of the same keys dated on its own
    date or up to ``tolerance`` days later, the nearest winning; unmatched left rows stay.

    The right side is widened to one row per (keys, left date it could serve, offset), at most
    ``tolerance + 1`` rows per right row, and reduced to the nearest candidate per (keys, date)
    with a grouped ``max`` (combined map-side). The left side then meets a table with one row
    per (keys, date) in a plain equi-join, so no left row is duplicated and no key group is
    gathered whole. Ties on one date go to the greatest ``columns``. ``offset`` receives the
    number of days from the left date to the matched right date.
    """
    k = F.explode(F.sequence(F.lit(0), F.lit(tolerance)))
    picked = list(dict.fromkeys([*keys, right_date, *columns]))
    cand = right.select(*picked).withColumn("_off", k)
    cand = cand.withColumn("_serves", F.date_sub(F.col(right_date), F.col("_off")))
    best = cand.groupBy(*[F.col(c).alias(f"_nk_{c}") for c in keys], "_serves").agg(
        F.max(F.struct((-F.col("_off")).alias("_neg"), *[F.col(c) for c in columns]))
        .alias("_b"))
    best = best.select(*[f"_nk_{c}" for c in keys], "_serves",
                       (-F.col("_b._neg")).alias(offset),
                       *[F.col(f"_b.{c}").alias(c) for c in columns])
    cond = F.col(left_date) == F.col("_serves")
    for c in keys:
        cond = cond & (left[c] == F.col(f"_nk_{c}"))
    return left.join(best, cond, "left").drop("_serves", *[f"_nk_{c}" for c in keys])


def join_with_fallback(df: DataFrame, lookup: DataFrame, direct: str, fallback: list[str],
                       lookup_key: str, lookup_fallback: list[str], columns: list[str],
                       out: str = "resolved_id") -> DataFrame:
    """Resolve a reference by its id, or, only where that id is NULL, by fallback attributes;
    then attach ``columns`` of the resolved ``lookup`` row.

    ``fallback`` columns of ``df`` are matched to ``lookup_fallback`` columns of ``lookup``
    (for example batch and weekday). Should several lookup rows share a fallback, the
    greatest id is taken, so no row is multiplied. Both steps are equi-joins.
    """
    fb = lookup.groupBy(*[F.col(c).alias(f"_fb{i}") for i, c in enumerate(lookup_fallback)]).agg(
        F.max(lookup_key).alias("_fb_id"))
    cond = F.col(direct).isNull()
    for i, c in enumerate(fallback):
        cond = cond & (df[c] == fb[f"_fb{i}"])
    step = df.join(fb, cond, "left").drop(*[f"_fb{i}" for i in range(len(fallback))])
    step = step.withColumn(out, F.coalesce(F.col(direct), F.col("_fb_id"))).drop("_fb_id")
    attrs = dedup_latest(lookup.select(lookup_key, *columns), [lookup_key], [lookup_key])
    attrs = attrs.select(F.col(lookup_key).alias("_lk"), *columns)
    return step.join(attrs, step[out] == attrs["_lk"], "left").drop("_lk")


def normalized_key(c) -> Column:
    """A join key compared trimmed and lower-cased; numbers and other types as text."""
    return F.lower(F.trim(F.col(c).cast("string")))


def join_normalized(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    how: str = "left") -> DataFrame:
    """Equi-join on keys compared trimmed and lower-cased (ids compared as text). The keys are
    projected first, so the join stays a hash or sort-merge equi-join."""
    lk = left.withColumn("_jn_l", normalized_key(left_key))
    rk = right.withColumn("_jn_r", normalized_key(right_key))
    return lk.join(rk, lk["_jn_l"] == rk["_jn_r"], how).drop("_jn_l", "_jn_r")


def join_parent(nodes: DataFrame, key: str, parent_key: str, columns: list[str],
                prefix: str = "parent_", order: list | None = None) -> DataFrame:
    """Attach to each row the ``columns`` of its parent row in the same table (user to
    manager, centre to city): a one-hop self-join on ``parent_key`` = ``key``.

    The parent side is reduced to one row per ``key`` (greatest ``order``, by default the key
    row itself), so a duplicated parent never multiplies children.
    """
    parents = dedup_latest(nodes.where(F.col(key).isNotNull()), [key], order or [key])
    parents = parents.select(F.col(key).alias("_jp_key"),
                             *[F.col(c).alias(prefix + c) for c in columns])
    return nodes.join(parents, nodes[parent_key] == parents["_jp_key"], "left").drop("_jp_key")
