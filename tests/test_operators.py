"""Hand-built cases for the domain-free operators and column functions.

Each case includes awkward rows: NULL keys and flags, exact ties, padded and
mixed-case text, empty ranges and zero denominators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import (count_recurrences, local_date,
                                recode_prefix, snap_to_weekday, strip_prefix,
                                strip_ws, text_flag, week_start)
from rollcall.operators import (blackout_dates, dedup_latest,
                                expand_recurrences, flag_single_latest, rank_top_k,
                                )

T = dt.datetime


def _versions(spark):
    return spark.createDataFrame(
        [("a1", 1, T(2024, 1, 1), T(2024, 1, 2), "old"),
         ("a2", 1, T(2024, 2, 1), T(2024, 2, 2), "new"),
         # same modification time: the later load wins
         ("b1", 2, T(2024, 3, 1), T(2024, 3, 1), "first load"),
         ("b2", 2, T(2024, 3, 1), T(2024, 3, 9), "second load"),
         # full tie on time and load: the greater opaque id wins
         ("c1", 3, T(2024, 4, 1), T(2024, 4, 1), "c1"),
         ("c2", 3, T(2024, 4, 1), T(2024, 4, 1), "c2"),
         # NULL business ids form one group of their own
         ("n1", None, T(2024, 5, 1), T(2024, 5, 1), "null one"),
         ("n2", None, T(2024, 6, 1), T(2024, 6, 1), "null two"),
         # a row loaded twice verbatim
         ("d1", 4, T(2024, 7, 1), T(2024, 7, 1), "dup"),
         ("d1", 4, T(2024, 7, 1), T(2024, 7, 1), "dup")],
        "_id string, bid int, modified_date timestamp, _airbyte_extracted_at timestamp, v string")


def test_dedup_latest_picks_newest_version(spark):
    got = {r.bid: r.v for r in dedup_latest(_versions(spark), ["bid"]).collect()}
    assert got == {1: "new", 2: "second load", 3: "c2", None: "null two", 4: "dup"}


def test_dedup_latest_is_idempotent_and_partition_independent(spark):
    df = _versions(spark)
    once = sorted(dedup_latest(df, ["bid"]).collect())
    assert sorted(dedup_latest(dedup_latest(df, ["bid"]), ["bid"]).collect()) == once
    assert sorted(dedup_latest(df.repartition(7), ["bid"]).collect()) == once
    assert sorted(dedup_latest(df.coalesce(1), ["bid"]).collect()) == once


def test_dedup_latest_nulls_win(spark):
    df = spark.createDataFrame([(1, None, "open"), (1, T(2024, 1, 1), "closed")],
                               "k int, ended timestamp, v string")
    assert dedup_latest(df, ["k"], ["ended"], nulls_win=True).first().v == "open"
    assert dedup_latest(df, ["k"], ["ended"]).first().v == "closed"


def test_flag_single_latest_marks_exactly_one(spark):
    df = spark.createDataFrame([(i, T(2024, 1, 1 + i % 3)) for i in range(9)],
                               "id int, m timestamp").repartition(4)
    rows = flag_single_latest(df, ["m", "id"], "current").collect()
    assert len(rows) == 9
    assert [r.id for r in rows if r.current] == [8]


def test_expand_recurrences_weekdays_and_counts(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 7, 15), dt.date(2024, 8, 15), 3),
         (2, dt.date(2024, 7, 17), dt.date(2024, 7, 17), 3),   # a one-day range on the weekday
         (3, dt.date(2024, 7, 18), dt.date(2024, 7, 23), 3),   # no Wednesday inside
         (4, dt.date(2024, 8, 1), dt.date(2024, 7, 1), 1),     # end before start
         (5, None, dt.date(2024, 7, 1), 1),
         (6, dt.date(2024, 1, 1), dt.date(2025, 12, 31), 0)],
        "id int, s date, e date, dow int")
    out = expand_recurrences(df, "s", "e", "dow", cap=53)
    rows = out.collect()
    for r in rows:
        assert r.s <= r.session_day <= r.e
        assert (r.session_day.isoweekday() % 7) == r.dow
    per = {}
    for r in rows:
        per[r.id] = per.get(r.id, 0) + 1
    assert per == {1: 5, 2: 1, 6: 53}
    expected = {r.id: r.n for r in df.select(
        "id", F.least(count_recurrences(F.col("s"), F.col("e"), F.col("dow")),
                      F.lit(53)).alias("n")).collect()}
    assert all(per.get(i, 0) == n for i, n in expected.items())


def test_snap_to_weekday_goes_back_zero_to_six_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    df = spark.createDataFrame([(d, w) for d in days for w in range(7)], "d date, w int")
    for r in df.select("d", "w", snap_to_weekday(F.col("d"), F.col("w")).alias("s"),
                       week_start(F.col("d")).alias("mon")).collect():
        assert 0 <= (r.d - r.s).days <= 6
        assert r.s.isoweekday() % 7 == r.w
        assert r.mon.isoweekday() == 1 and 0 <= (r.d - r.mon).days <= 6


def test_local_date_crosses_midnight_at_1830_utc(spark):
    df = spark.createDataFrame([(T(2024, 3, 4, 18, 30),), (T(2024, 3, 4, 18, 29),)], "t timestamp")
    got = [r.d for r in df.select(local_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 4)]


def test_blackout_dates_overlapping_ranges_count_once(spark):
    dates = spark.createDataFrame(
        [(1, 10, dt.date(2024, 8, 7)), (1, 10, dt.date(2024, 8, 14)), (2, 20, dt.date(2024, 8, 7))],
        "school int, cls int, day date")
    ranges = spark.createDataFrame(
        [(1, dt.date(2024, 8, 5), dt.date(2024, 8, 9), "Rain"),
         (1, dt.date(2024, 8, 6), dt.date(2024, 8, 8), "Exam"),      # overlaps the first
         (1, dt.date(2024, 8, 20), None, "Open ended"),
         (3, dt.date(2024, 8, 1), dt.date(2024, 8, 31), "Other school")],
        "school int, s date, e date, reason string")
    rows = blackout_dates(dates, ranges, ["school"], "day", "s", "e", "reason",
                          ["school", "cls"]).collect()
    assert [(r.cls, r.day, r.reason) for r in rows] == [(10, dt.date(2024, 8, 7), "Exam")]


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("ROLE_CODE.CO", "  true ", "  Ms  Rao \t"), ("A.b", "FALSE", ""), ("plain text", "", None),
         ("HOLIDAY_REASON.EXAM", "yes", "x")],
        "code string, flag string, name string")
    rows = df.select(strip_prefix("code").alias("c"), text_flag("flag").alias("f"),
                     strip_ws("name").alias("n")).collect()
    assert [r.c for r in rows] == ["CO", "A.b", "plain text", "EXAM"]
    assert [r.f for r in rows] == [True, False, None, None]
    assert [r.n for r in rows] == ["Ms  Rao", "", None, "x"]


def test_recode_prefix(spark):
    df = spark.createDataFrame([("Festival week",), (" exam",), ("other",), (None,)], "r string")
    m = [(("FEST",), "festival"), (("EXAM", "TEST"), "exams")]
    got = [r.x for r in df.select(recode_prefix("r", m, "other").alias("x")).collect()]
    assert got == ["festival", "exams", "other", "other"]


def test_rank_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", 3), ("f", None)],
                               "k string, s int")
    rows = sorted((r.k, r.rank) for r in rank_top_k(df, "s", 3).collect())
    assert rows == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_blackout_dates_clipped_window_gives_same_hits(spark):
    dates = spark.createDataFrame(
        [(1, 10, dt.date(2024, 8, 7)), (1, 10, dt.date(2025, 4, 30)), (2, 20, dt.date(2024, 8, 7))],
        "school int, cls int, day date")
    ranges = spark.createDataFrame(
        [(1, dt.date(2024, 8, 1), dt.date(2199, 12, 31), "Typo end"),   # decades of days unclipped
         (1, dt.date(2000, 1, 1), dt.date(2024, 8, 7), "Early start"),
         (2, dt.date(2024, 8, 1), None, "Open ended"),                  # NULL end: never expands
         (2, dt.date(2030, 1, 1), dt.date(2030, 2, 1), "Outside")],
        "school int, s date, e date, reason string")
    within = (F.lit(dt.date(2024, 7, 15)), F.lit(dt.date(2025, 4, 30)))
    args = (dates, ranges, ["school"], "day", "s", "e", "reason", ["school", "cls"])
    plain = sorted(tuple(r) for r in blackout_dates(*args).collect())
    clipped = sorted(tuple(r) for r in blackout_dates(*args, within=within).collect())
    assert clipped == plain == [(1, 10, dt.date(2024, 8, 7), "Early start"),
                                (1, 10, dt.date(2025, 4, 30), "Typo end")]
