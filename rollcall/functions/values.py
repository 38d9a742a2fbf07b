"""Value recoding: range buckets, priority choice, flags, guarded casts, names, lists, epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.dates import local_wall_clock

# Default buckets of a non-negative measure (years of experience, for example):
# exactly 0, then the half-open ranges (0,1], (1,2], (2,3], (3,5], then above 5.
DEFAULT_BOUNDS = [0, 1, 2, 3, 5]
DEFAULT_LABELS = ["0", "0-1", "1-2", "2-3", "3-5", "5+"]

# Text read as true by ``to_flag`` (compared trimmed and lower-cased).
TRUE_WORDS = ["true", "yes", "1", "t"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, bounds=DEFAULT_BOUNDS, labels=DEFAULT_LABELS) -> Column:
    """Label a number by range: equal to ``bounds[0]``, then up to but not including each next
    bound, then from the last bound on. Values below the first bound, and NULL, give NULL.

    ``labels`` has one more entry than ``bounds``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels needs one entry more than bounds")
    v = _col(c)
    expr = F.when(v < F.lit(bounds[0]), F.lit(None).cast("string")) \
        .when(v == F.lit(bounds[0]), F.lit(labels[0]))
    for hi, label in zip(bounds[1:], labels[1:]):
        expr = expr.when(v < F.lit(hi), F.lit(label))
    return expr.when(v >= F.lit(bounds[-1]), F.lit(labels[-1]))


def first_available(*cols) -> Column:
    """The first non-NULL value, sources taken in priority order."""
    return F.coalesce(*[_col(c) for c in cols])


def to_flag(c) -> Column:
    """true / yes / 1 / t (any case, padded) is true, any other text false; NULL stays NULL."""
    return F.lower(F.trim(_col(c))).isin(*TRUE_WORDS)


def cast_guarded(c, to: str = "long") -> Column:
    """Cast text made only of digits (after trimming); anything else gives NULL."""
    v = F.trim(_col(c))
    return F.when(v.rlike(r"^[0-9]+$"), v.try_cast(to))


def full_name(first, last, skip_blanks: bool = False) -> Column:
    """``first last``. By default a NULL first name gives NULL and a NULL last name leaves a
    trailing space; with ``skip_blanks`` NULL or blank parts are left out."""
    f, last_ = _col(first), _col(last)
    if skip_blanks:
        return F.nullif(F.concat_ws(" ", F.nullif(F.trim(f), F.lit("")),
                                    F.nullif(F.trim(last_), F.lit(""))), F.lit(""))
    return F.concat(f, F.lit(" "), F.coalesce(last_, F.lit("")))


def array_from_text(c) -> Column:
    """A list held as text: a JSON array when it starts with ``[``, else comma-separated
    (items kept as written). Empty text and ``[]`` give NULL."""
    v = _col(c)
    arr = F.when(F.ltrim(v).startswith("["), F.from_json(v, "array<string>")) \
        .otherwise(F.split(v, ","))
    return F.when((F.trim(v) != F.lit("")) & (F.size(arr) > 0), arr)


def ts_epoch_or_iso(c, zone: str = "Asia/Kolkata") -> Column:
    """Ten or more digits are epoch milliseconds, given as wall-clock time in ``zone``;
    other text is read as a timestamp (NULL when it is not one)."""
    v = F.trim(_col(c))
    wall = local_wall_clock(F.timestamp_millis(v.try_cast("long")), zone)
    return F.when(v.rlike(r"^[0-9]{10,}$"), wall).otherwise(v.try_cast("timestamp_ntz"))


# Timestamp text forms, tried in order: ISO date-time, ISO date, day-first date-time, day-first date.
TIMESTAMP_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}(:\d{2})?$", "dd/MM/yyyy HH:mm[:ss]"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}(:\d{2})?$", "dd-MM-yyyy HH:mm[:ss]"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
]


def ts_multi_format(c, formats=TIMESTAMP_FORMATS) -> Column:
    """Read text as a wall-clock timestamp using the first format whose pattern it matches.

    ISO text may use a space or ``T`` and may carry fractions or a zone suffix, which are
    dropped. Text matching no pattern, or naming an impossible date, gives NULL.
    """
    v = F.trim(_col(c))
    iso = F.regexp_replace(F.substring(v, 1, 19), " ", "T")
    expr = None
    for pattern, fmt in formats:
        text = iso if fmt.startswith("yyyy-MM-dd'T'") else v
        parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
        expr = F.when(v.rlike(pattern), parsed) if expr is None else expr.when(v.rlike(pattern), parsed)
    return expr
