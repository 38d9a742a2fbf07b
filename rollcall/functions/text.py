"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One leading enum namespace: two or more of A-Z, 0-9 or underscore, then a dot.
ENUM_PREFIX = r"^[A-Z0-9_]{2,}\."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; inner runs stay as stored."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """Trim surrounding spaces; empty text becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_text(c) -> Column:
    """Trim all surrounding white space (tabs and newlines too); empty becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def strip_prefix(c) -> Column:
    """Remove one leading enum namespace, so ``ROLE_CODE.CO`` gives ``CO``."""
    return F.regexp_replace(_col(c), ENUM_PREFIX, "")


def text_flag(c, true_values=("TRUE",), false_values=("FALSE",)) -> Column:
    """Map trimmed, upper-cased text to a boolean; anything else is NULL."""
    v = F.upper(F.trim(_col(c)))
    return (F.when(v.isin(*true_values), F.lit(True))
            .when(v.isin(*false_values), F.lit(False)))


def recode_prefix(c, mapping: list[tuple[tuple[str, ...], str]],
                  default: str | None) -> Column:
    """Recode trimmed, upper-cased text by the first matching list of prefixes.

    ``mapping`` is an ordered list of (prefixes, label). Text matching no
    prefix, and NULL or empty text, give ``default``.
    """
    v = F.upper(F.trim(_col(c)))
    expr = None
    for prefixes, label in mapping:
        cond = None
        for p in prefixes:
            one = v.startswith(p)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
