"""Projection, filtering, recoding and stacking operators shared by the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns added by the loader, never tested as required fields.
AUDIT_COLUMNS = ("_airbyte_extracted_at",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_contract(df: DataFrame, columns: list[tuple[str, object, str]]) -> DataFrame:
    """Select exactly the target columns in order: ``(target, source, type)`` where ``source``
    is a column name, a Column, or None for a typed NULL the source does not have."""
    out = []
    for target, source, typ in columns:
        value = F.lit(None) if source is None else _col(source)
        out.append(value.cast(typ).alias(target))
    return df.select(*out)


def require_fields(df: DataFrame, columns: list[str] | None = None,
                   exclude: tuple[str, ...] = AUDIT_COLUMNS) -> DataFrame:
    """Keep rows whose required fields are all present: not NULL and, for text, not blank.

    With no list, every column except ``exclude`` is required.
    """
    names = columns if columns is not None else [c for c in df.columns if c not in exclude]
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in names:
        ok = F.col(c).isNotNull()
        if types[c] == "string":
            ok = ok & (F.trim(F.col(c)) != F.lit(""))
        cond = cond & ok
    return df.where(cond)


def recode(c, mapping: dict, default=None, match: str = "exact", keep: bool = False) -> Column:
    """Map values through ``mapping``. ``match`` is ``exact``, ``casefold`` (trimmed, lower-cased
    keys and values) or ``prefix`` (the value starts with a key, first listed key wins).
    Unmatched values give ``default``, or themselves when ``keep``."""
    v = _col(c)
    probe = F.lower(F.trim(v)) if match == "casefold" else v
    expr = None
    for key, label in mapping.items():
        if match == "prefix":
            cond = probe.startswith(key)
        elif match == "casefold":
            cond = probe == F.lit(str(key).strip().lower())
        else:
            cond = probe == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = v if keep else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack DataFrames by column name; a column missing from one side is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_spine(dfs: list[DataFrame], keys: list[str], flags: list[str] | None = None,
                measures: list[Column] = ()) -> DataFrame:
    """Every combination of ``keys`` that any of the tables has, once; NULL is a value like others.

    With ``flags``, a name for each table, also whether that table has it, and ``measures`` over the rows of all
    tables. Both come from one grouped pass instead of a join for each table.
    """
    if flags is None:
        return union_all(*[df.select(*keys) for df in dfs]).distinct()
    rows = union_all(*[df.withColumn("_table", F.lit(i)) for i, df in enumerate(dfs)])
    return rows.groupBy(*keys).agg(*[F.bool_or(F.col("_table") == i).alias(flag) for i, flag in enumerate(flags)], *measures)


def split_rows(df: DataFrame, column: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """One row per item of a delimited text list, items trimmed; other columns repeat.
    NULL or empty text gives no row."""
    items = F.split(F.col(column), sep)
    exploded = df.withColumn("_item", F.explode(F.when(F.trim(F.col(column)) != "", items)))
    return exploded.withColumn(out or column, F.trim(F.col("_item"))).drop("_item")


def inline_values(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A literal lookup relation (report weeks, weekday names) to join to a fact.

    Its size is fixed by the caller, so it is safe to broadcast.
    """
    return F.broadcast(spark.createDataFrame(rows, schema))
