"""Joins that compare more than keys: text inside text, the newest state of a day, exclusion, and rules in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.shape import union_all

#: Length of the character sequences that texts are looked up by.
GRAM = 3


def _folded(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def _grams(text: str, size: Column) -> Column:
    """Distinct sequences of ``size`` characters in a text; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, size))))


def join_contains(df: DataFrame, lookup: DataFrame, text: str, needle: str) -> DataFrame:
    """Every row of ``df`` with every row of ``lookup`` whose ``needle`` lies inside its ``text``.

    Case and outer blanks don't count; NULL and blank needles match nothing. Pairs aren't compared one by one:
    each distinct needle is looked up by its rarest sequence of three characters (or by itself, if shorter)
    among the texts, and only texts with that sequence are searched.
    """
    texts = df.select(_folded(text).alias("_text")).where(F.length("_text") > 0).distinct()
    needles = lookup.select(_folded(needle).alias("_needle")).where(F.length("_needle") > 0).distinct()
    sizes = F.array(*[F.lit(i) for i in range(1, GRAM + 1)])
    inside = texts.select("_text", F.explode(F.flatten(F.filter(F.transform(
        sizes, lambda n: _grams("_text", n)), lambda x: x.isNotNull()))).alias("_gram"))
    asked = needles.select("_needle", F.explode(_grams("_needle", F.least(F.lit(GRAM), F.length("_needle")))).alias("_gram"))
    wanted = inside.join(asked.select("_gram").distinct(), "_gram")
    common = wanted.groupBy("_gram").agg(F.count("*").alias("_n"))
    # A needle with a sequence that no text has is found nowhere; its NULL count sorts first and joins nothing.
    rarest = (asked.join(common, "_gram", "left").groupBy("_needle")
              .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_gram")).alias("_r"))
              .select("_needle", F.col("_r._gram").alias("_gram")))
    pairs = wanted.join(rarest, "_gram").where(F.contains("_text", "_needle")).select("_text", "_needle")
    left = df.withColumn("_lt", _folded(text))
    right = lookup.withColumn("_rn", _folded(needle))
    return (left.join(pairs, left["_lt"] == pairs["_text"]).join(right, F.col("_needle") == right["_rn"])
            .drop("_lt", "_rn", "_text", "_needle"))


def join_not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows whose value is not in ``other``, as SQL's NOT IN has it.

    One NULL in ``other`` leaves no row, and a row with a NULL stays only if ``other`` is empty. Unlike the SQL
    form, neither side has to fit into memory: the NULLs are counted on the side, and the rest is an anti-join.
    """
    nulls = other.select(F.struct(F.count("*").alias("rows"), F.count_if(F.col(other_column).isNull()).alias("nulls"))).scalar()
    keys = other.select(F.col(other_column).alias("_other")).distinct()
    rows = df.where((nulls["nulls"] == 0) & (F.col(column).isNotNull() | (nulls["rows"] == 0)))
    return rows.join(keys, rows[column] == keys["_other"], "left_anti")


def join_as_of(df: DataFrame, states: DataFrame, keys: list[str], day: str, since: str, columns: list[str]) -> DataFrame:
    """Attach to each row the newest state of its keys that began on its ``day`` or before, however long ago.

    Adds ``since`` and ``columns`` of ``states``; they are NULL where no state had begun. Of states that begin
    on one day, the greatest ``columns`` count. Rows are reduced to their distinct days first, so a key with
    very many rows brings no more than one row a day to the window that carries states forward.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    value = F.struct(F.col(since).alias("since"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    begun = (states.where(F.col(since).isNotNull()).groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(since).alias("_day"))
             .agg(F.max(value).alias("_state")))
    days = df.where(F.col(day).isNotNull()).select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(day).alias("_day")).distinct()
    both = union_all(begun, days.withColumn("_asked", F.lit(True)))
    order = Window.partitionBy(*names).orderBy("_day", F.col("_asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("_held", F.last("_state", ignorenulls=True).over(order)).where("_asked").select(*names, "_day", "_held")
    match = df[day] == held["_day"]
    for k, n in zip(keys, names):
        match = match & (df[k] == held[n])
    return df.join(held, match, "left").select(
        df["*"], F.col("_held.since").alias(since), *[F.col(f"_held.c{i}").alias(c) for i, c in enumerate(columns)])


def first_rule(df: DataFrame, key: str, rules: list[tuple[str, DataFrame]], columns: list[str], rule: str = "rule") -> DataFrame:
    """Give each row the ``columns`` of the first rule that has its ``key``, and that rule's name.

    Each rule is a name and a table of (``key``, ``columns``). The rules are stacked and reduced to the first
    fitting one per key, the least ``columns`` of several rows, so the rows themselves are joined only once and
    never multiplied. Rows that no rule fits, also those without a key, get NULLs.
    """
    stacked = union_all(*[t.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.struct(F.lit(i).alias("place"), F.lit(name).alias("name"), *columns).alias("_found"))
        for i, (name, t) in enumerate(rules)])
    first = stacked.groupBy("_key").agg(F.min("_found").alias("_found"))
    return df.join(first, df[key] == first["_key"], "left").select(
        df["*"], *[F.col(f"_found.{c}").alias(c) for c in columns], F.col("_found.name").alias(rule))
