"""Calendar expressions: time zones, weekdays and weekly recurrences.

Instants (``TimestampType``) are converted with ``convert_timezone`` from the
session zone, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names with their numbers, Sunday = 0 (matched exactly).
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

LOCAL_ZONE = "Asia/Kolkata"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def local_wall_clock(ts, zone: str = LOCAL_ZONE) -> Column:
    """The wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def local_date(ts, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar date of an instant (18:30Z is the next day in Kolkata)."""
    return F.to_date(local_wall_clock(ts, zone))


def local_time_of_day(ts, zone: str = LOCAL_ZONE) -> Column:
    """Local time of day of an instant as ``HH:mm:ss`` text."""
    return F.date_format(local_wall_clock(ts, zone), "HH:mm:ss")


def local_weekday(ts, zone: str = LOCAL_ZONE) -> Column:
    """Lower-case English weekday name of an instant's local date."""
    return F.lower(F.date_format(local_wall_clock(ts, zone), "EEEE"))


def weekday_number(name) -> Column:
    """Sunday = 0 .. Saturday = 6 for a trimmed, exactly-cased English name; else NULL."""
    v = F.trim(_col(name))
    expr = None
    for i, day in enumerate(WEEKDAYS):
        expr = F.when(v == day, F.lit(i)) if expr is None else expr.when(v == day, F.lit(i))
    return expr


def _dow(d: Column) -> Column:
    return F.dayofweek(d) - 1


def snap_to_weekday(d, dow) -> Column:
    """Most recent date on or before ``d`` falling on weekday ``dow`` (Sunday = 0)."""
    d = _col(d)
    return F.date_sub(d, F.pmod(_dow(d) - _col(dow), F.lit(7)).cast("int"))


def first_on_or_after(d, dow) -> Column:
    """First date on or after ``d`` falling on weekday ``dow``."""
    d = _col(d)
    return F.date_add(d, F.pmod(_col(dow) - _dow(d), F.lit(7)).cast("int"))


def count_recurrences(start, end, dow) -> Column:
    """Number of weekday-``dow`` dates in ``[start, end]``; 0 when any input is NULL."""
    first = first_on_or_after(start, dow)
    n = F.floor(F.datediff(_col(end), first) / F.lit(7)) + 1
    return F.coalesce(F.greatest(n, F.lit(0)), F.lit(0)).cast("long")


def week_start(d) -> Column:
    """Monday on or before the date."""
    return snap_to_weekday(d, F.lit(1))


def year_bounds(label, start_month_day=(7, 15), end_month_day=(4, 30)):
    """Sessions start and year end of a ``Y1-Y2`` label: 15 July Y1 and 30 April Y2."""
    v = F.trim(_col(label))
    y1 = F.regexp_extract(v, r"^(\d{4})-(\d{4})$", 1)
    y2 = F.regexp_extract(v, r"^(\d{4})-(\d{4})$", 2)
    start = F.make_date(F.nullif(y1, F.lit("")).cast("int"), F.lit(start_month_day[0]),
                        F.lit(start_month_day[1]))
    end = F.make_date(F.nullif(y2, F.lit("")).cast("int"), F.lit(end_month_day[0]),
                      F.lit(end_month_day[1]))
    return start, end


def as_date(d) -> Column:
    """A literal date column from a ``date`` or ISO text."""
    return _lit_date(d)
