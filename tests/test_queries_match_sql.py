"""Every job with reference SQL returns the same multiset of rows as DuckDB.

The SQL in ``rollcall/plans/sql`` is written independently of the Spark
code, over the raw tables registered as views, so agreement checks the
job's semantics: latest-version choice, key resolution, calendars,
holidays, rates and bands. Both the smallest scale and the copy of the
tables with NULLs and repeated rows and keys are checked.
"""

from __future__ import annotations

import pytest

from oracle import compare, duck_connection
from rollcall import jobs
from rollcall.plans.sql import oracle_queries

SQL = oracle_queries()


def test_every_sql_names_a_job():
    assert set(SQL) <= set(jobs.JOBS)


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, small_dir, small_con, name):
    ok, msg = compare(jobs.JOBS[name](spark, small_dir), small_con, SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    ok, msg = compare(jobs.JOBS[name](spark, odd_dir), odd_con, SQL[name])
    assert ok, msg


# Date-heavy jobs: local dates, UTC days, weekday snapping, holiday ranges and run-date ages.
ZONE_SENSITIVE = ["latest_holidays", "migrate_children", "migrate_holidays", "migrate_slots",
                  "session_calendar", "cancellations", "volunteer_attendance_by_date",
                  "mou_terms", "check_freshness", "late_submissions"]
