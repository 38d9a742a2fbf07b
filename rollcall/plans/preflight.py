"""Check the migration feeds against the new application's keys, required fields and references before the load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.plans import migration
from rollcall.plans.entities import Ops

FEEDS = {
    "academic_years": migration.migrate_academic_years, "school_years": migration.migrate_school_years,
    "children": migration.migrate_children, "sections": migration.migrate_sections, "slots": migration.migrate_slots,
    "scheduled_classes": migration.migrate_scheduled_classes, "stints": migration.migrate_stints,
    "child_section_links": migration.migrate_child_section_links, "removals": migration.migrate_removals,
}
#: Beside each feed's first column, its key, which is unique and never missing.
UNIQUE = {"academic_years": [["label"]], "school_years": [["school_id", "academic_year_id"]]}
NOT_NULL = {
    "school_years": ["school_id", "academic_year_id"], "children": ["school_id", "last_name", "gender"], "sections": ["school_id"],
    "slots": ["school_id"], "removals": ["school_id", "child_id", "co_id"],
}
#: Columns that name a row of another feed, by its key.
PARENTS = {
    "school_years": {"academic_year_id": "academic_years"}, "slots": {"school_year_id": "school_years"},
    "scheduled_classes": {"slot_id": "slots", "section_id": "sections", "school_year_id": "school_years"},
    "stints": {"scheduled_class_id": "scheduled_classes"}, "child_section_links": {"child_id": "children", "section_id": "sections"},
    "removals": {"child_id": "children"},
}


def _uniques(feed: str, key: str) -> list[list[str]]:
    return [[key], *UNIQUE.get(feed, [])]


def _checks(feed: str, key: str) -> list[tuple[str, str]]:
    """(rule, column) of a feed."""
    return [*[("unique", ", ".join(columns)) for columns in _uniques(feed, key)], *[("not_null", c) for c in (key, *NOT_NULL.get(feed, []))],
            *[("parent", c) for c in PARENTS.get(feed, {})]]


def rejected_rows(feeds: dict[str, DataFrame], feed: str) -> DataFrame:
    """The rows of a feed that break a rule, once for each: (feed, rule, column_name, row as JSON).

    Rows that share a value of a unique column are all rejected, also verbatim repeats. Several columns are unique
    together, and only among rows that aren't removed.
    """
    df = feeds[feed]
    key = df.columns[0]
    rows, broken = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("_row"), "*"), []

    def lookup(rows: DataFrame, found: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
        """Mark the rows whose ``columns`` are in ``found``."""
        mark = f"_m{len(broken)}"
        names = [f"{mark}_{i}" for i in range(len(columns))]
        found = found.toDF(*names).withColumn(mark, F.lit(True))
        match = reduce(Column.__and__, [rows[c] == found[n] for c, n in zip(columns, names)])
        return rows.join(found, match, "left").drop(*names), F.col(mark).isNotNull()

    for columns in _uniques(feed, key):
        counts = F.lit(True) if len(columns) == 1 else F.col("is_removed").eqNullSafe(False)
        present = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
        repeated = df.where(counts & present).groupBy(*columns).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
        rows, hit = lookup(rows, repeated, columns)
        broken.append(("unique", ", ".join(columns), hit & counts))
    broken += [("not_null", c, F.col(c).isNull()) for c in (key, *NOT_NULL.get(feed, []))]
    for column, parent in PARENTS.get(feed, {}).items():
        keys = feeds[parent].select(feeds[parent].columns[0]).dropna().distinct()
        rows, hit = lookup(rows, keys, [column])
        broken.append(("parent", column, F.col(column).isNotNull() & ~hit))
    each = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))) for rule, column, bad in broken]))
    return rows.select("_row", F.inline(each)).select(F.lit(feed).alias("feed"), "rule", "column_name", F.col("_row").alias("row"))


def count_rejected(rejected: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of each rule, rules without any included: (feed, rule, column_name, violations)."""
    rules = [(feed, *check) for feed, df in feeds.items() for check in _checks(feed, df.columns[0])]
    rules = rejected.sparkSession.createDataFrame(rules, "feed string, rule string, column_name string")
    counts = rejected.groupBy("feed", "rule", "column_name").agg(F.count("*").alias("violations"))
    return rules.join(counts, ["feed", "rule", "column_name"], "left").fillna(0, ["violations"])


def build_feeds(ops: Ops) -> dict[str, DataFrame]:
    """The migration feeds that are checked, by name."""
    return {name: build(ops) for name, build in FEEDS.items()}
