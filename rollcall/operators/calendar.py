"""Weekly recurrences and holiday blackouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import count_recurrences, first_on_or_after


def expand_recurrences(df: DataFrame, start: str, end: str, dow: str,
                       out: str = "session_day", cap: int | None = None) -> DataFrame:
    """One row per weekday-``dow`` date from ``start`` to ``end`` inclusive, at most ``cap`` rows.

    Rows whose range holds no such date (or has a NULL input) produce nothing.
    The expansion is a generator inside the same stage: no shuffle.
    """
    n = count_recurrences(F.col(start), F.col(end), F.col(dow))
    if cap is not None:
        n = F.least(n, F.lit(cap).cast("long"))
    first = first_on_or_after(F.col(start), F.col(dow))
    steps = F.when(n > 0, F.sequence(F.lit(0), (n - 1).cast("int")))
    return (df.withColumn("_first", first)
            .withColumn("_k", F.explode(steps))
            .withColumn(out, F.date_add(F.col("_first"), (F.col("_k") * 7).cast("int")))
            .drop("_first", "_k"))


def range_days(df: DataFrame, start: str, end: str, out: str = "day") -> DataFrame:
    """One row per date of the inclusive ``[start, end]`` range; empty or NULL ranges give none."""
    days = F.when(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)),
                  F.sequence(F.col(start), F.col(end)))
    return df.withColumn(out, F.explode(days))


def blackout_dates(dates: DataFrame, ranges: DataFrame, keys: list[str], date: str,
                   start: str, end: str, reason: str, date_keys: list[str],
                   within: tuple[Column, Column] | None = None) -> DataFrame:
    """Dates falling inside a range of the same key, once each, with the alphabetically first reason.

    ``dates`` carries ``keys`` and ``date``; ``ranges`` carries ``keys``,
    ``start``, ``end`` and ``reason``. Ranges are expanded to days and joined
    on (keys, day), an equi-join whose key includes the date, so a key with
    many dates (a large school) does not concentrate in one task. ``within``
    (first, last), when given, bounds every date that can occur; ranges are
    clipped to it before expansion, so a range with a far-off end expands to
    at most that span. A NULL start or end still expands to nothing. Returns
    ``date_keys`` + ``date`` + ``reason`` for each blacked-out date.
    """
    r = ranges.select(*keys, start, end, reason)
    if within is not None:
        lo, hi = within
        r = r.select(*keys, F.when(F.col(start).isNotNull(), F.greatest(F.col(start), lo))
                     .alias(start),
                     F.when(F.col(end).isNotNull(), F.least(F.col(end), hi)).alias(end), reason)
    days = range_days(r, start, end, "_bd_day")
    days = days.select(*keys, F.col("_bd_day").alias(date), reason)
    hit = dates.select(*set(date_keys) | set(keys), date).join(days, keys + [date], "inner")
    return hit.groupBy(*date_keys, date).agg(F.min(reason).alias(reason))
