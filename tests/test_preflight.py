"""The checks before the migration, on small feeds made up for the tests and on the tables."""

from __future__ import annotations

import os

from rollcall import jobs
from rollcall.plans import preflight


def test_each_rule_finds_its_rows(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    feeds = {
        "academic_years": table([(1, "a"), (2, "a"), (None, "b")], "year_id long, label string"),
        "school_years": table([(1, 5, 1, False), (2, 5, 1, False), (3, 5, 1, True), (3, 5, 9, None), (4, None, 1, False)],
                              "school_year_id long, school_id long, academic_year_id long, is_removed boolean")}
    rejected = preflight.rejected_rows(feeds, "academic_years").unionAll(preflight.rejected_rows(feeds, "school_years"))
    assert {tuple(r) for r in preflight.count_rejected(rejected, feeds).collect()} == {
        ("academic_years", "unique", "year_id", 0), ("academic_years", "unique", "label", 2), ("academic_years", "not_null", "year_id", 1),
        ("school_years", "unique", "school_year_id", 2), ("school_years", "unique", "school_id, academic_year_id", 2),
        ("school_years", "not_null", "school_year_id", 0), ("school_years", "not_null", "school_id", 1), ("school_years", "not_null", "academic_year_id", 0),
        ("school_years", "parent", "academic_year_id", 1)}
    aside = [r.row for r in rejected.where("rule = 'parent'").collect()]
    assert aside == ['{"school_year_id":3,"school_id":5,"academic_year_id":9,"is_removed":null}']


def test_rejected_rows_are_set_aside(spark, small_dir, tmp_path):
    counts = jobs.migration_preflight(spark, small_dir, out_dir=str(tmp_path)).collect()
    rejected = spark.read.parquet(os.path.join(str(tmp_path), "rejected"))
    assert len(counts) == 39 and sum(r.violations for r in counts) == rejected.count() > 0
    links = jobs.migrate_children(spark, small_dir).where("last_name is null").count()
    assert {r.violations for r in counts if (r.feed, r.rule, r.column_name) == ("children", "not_null", "last_name")} == {links}
