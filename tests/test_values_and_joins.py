"""Value functions and the as-of join, majority vote, group size and pivot operators.

The operators are checked against brute-force Python over the same small rows.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from rollcall.functions import (array_from_text, bucketize, cast_guarded, first_available,
                                full_name, to_flag, ts_epoch_or_iso)
from rollcall.operators import join_nearest_date, majority_vote, pivot_values, with_group_size

D = dt.date


def test_bucketize_default_ranges(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.5, 1.0, 1.5, 3.0, 4.9, 5.0, 5.1, -1.0, None]],
                               "v double")
    got = [r.b for r in df.select(bucketize("v").alias("b")).collect()]
    assert got == ["0", "0-1", "1-2", "1-2", "3-5", "3-5", "5+", "5+", None, None]


def test_first_available_and_to_flag(spark):
    df = spark.createDataFrame([(None, "b", "c", " Yes "), (None, None, "c", "0"), ("a", "b", None, None),
                                (None, None, None, "T")], "x string, y string, z string, f string")
    rows = df.select(first_available("x", "y", "z").alias("v"), to_flag("f").alias("t")).collect()
    assert [r.v for r in rows] == ["b", "c", "a", None]
    assert [r.t for r in rows] == [True, False, None, True]


def test_cast_guarded(spark):
    df = spark.createDataFrame([("123",), (" 42 ",), ("12a",), ("-5",), ("",), (None,), ("1.5",)], "s string")
    assert [r.v for r in df.select(cast_guarded("s").alias("v")).collect()] == \
        [123, 42, None, None, None, None, None]


def test_full_name_forms(spark):
    df = spark.createDataFrame([("Asha", "Rao"), ("Asha", None), (None, "Rao"), (" ", "Rao")],
                               "f string, l string")
    rows = df.select(full_name("f", "l").alias("a"), full_name("f", "l", True).alias("b")).collect()
    assert [r.a for r in rows] == ["Asha Rao", "Asha ", None, "  Rao"]
    assert [r.b for r in rows] == ["Asha Rao", "Asha", "Rao", "Rao"]


def test_array_from_text(spark):
    df = spark.createDataFrame([('["a", "b c"]',), ("a, b,c",), ("",), ("[]",), (None,), ("solo",)],
                               "s string")
    got = [r.a for r in df.select(array_from_text("s").alias("a")).collect()]
    assert got == [["a", "b c"], ["a", " b", "c"], None, None, None, ["solo"]]


def test_ts_epoch_or_iso(spark):
    df = spark.createDataFrame([("1700000000000",), ("2024-03-04T10:00:00",), ("12345",), ("junk",)],
                               "s string")
    rows = df.select(ts_epoch_or_iso("s").alias("t")).select(
        F.when(F.year("t") < 10000, F.col("t")).alias("t"), F.year("t").alias("y")).collect()
    # 1700000000000 ms is 2023-11-14 22:13:20 UTC, 2023-11-15 03:43:20 in Kolkata.
    assert rows[0].t == dt.datetime(2023, 11, 15, 3, 43, 20)
    assert rows[1].t == dt.datetime(2024, 3, 4, 10, 0, 0)
    # Fewer than ten digits is not an epoch: the text is cast as it is (here, a year).
    assert rows[2].y == 12345
    assert rows[3].t is None


def _brute_nearest(left, right, tol):
    out = []
    for k, d, tag in left:
        best = None
        for rk, rd, label in right:
            same_key = k is not None and rk == k
            off = (rd - d).days if (same_key and d is not None and rd is not None) else None
            if off is not None and 0 <= off <= tol:
                cand = (off, tuple(-ord(ch) for ch in label))
                if best is None or cand < best[0]:
                    best = (cand, off, label)
        out.append((k, d, tag, best[1] if best else None, best[2] if best else None))
    return sorted(out, key=repr)


def test_join_nearest_date_matches_brute_force(spark):
    rnd = random.Random(7)
    base = D(2024, 1, 1)
    left = [(rnd.choice([1, 2, 3, None]), base + dt.timedelta(days=rnd.randrange(12)), f"l{i}")
            for i in range(60)]
    left += [(1, None, "no date"), (1, D(2024, 1, 3), "repeat"), (1, D(2024, 1, 3), "repeat")]
    right = [(rnd.choice([1, 2, 3]), base + dt.timedelta(days=rnd.randrange(12)), rnd.choice("abc"))
             for _ in range(25)]
    right += [(None, D(2024, 1, 3), "z")]
    ldf = spark.createDataFrame(left, "k int, d date, tag string")
    rdf = spark.createDataFrame(right, "k int, rd date, label string")
    for tol in (0, 1, 3):
        got = join_nearest_date(ldf, rdf, ["k"], "d", "rd", ["label"], tol).select(
            "k", "d", "tag", "days_after", "label").collect()
        assert sorted([tuple(r) for r in got], key=repr) == _brute_nearest(left, right, tol)


def test_majority_vote_matches_brute_force(spark):
    ents = spark.createDataFrame([(1,), (2,), (3,), (None,)], "school int")
    ev = [(1, "Pune"), (1, "Pune"), (1, "Agra"), (2, "Agra"), (2, "Delhi"), (2, None),
          (None, "Pune"), (4, "Goa")]
    evdf = spark.createDataFrame(ev, "school int, city string")
    got = {r.school: (r.city, r.votes) for r in
           majority_vote(ents, evdf, "school", "city", "city", "votes").collect()}
    assert got == {1: ("Pune", 2), 2: ("Agra", 1), 3: (None, None), None: (None, None)}


def test_with_group_size_counts_null_group(spark):
    rows = [("a", 1), ("a", 2), (None, 3), (None, 4), (None, 5), ("b", 6)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted((r.k or "", r.v, r.group_size) for r in with_group_size(df, ["k"]).collect())
    want = Counter(k for k, _ in rows)
    assert got == sorted((k or "", v, want[k]) for k, v in rows)


def test_pivot_values_fixed_columns(spark):
    df = spark.createDataFrame([(1, "happened", 5), (1, "cancelled", 2), (2, "happened", 1),
                                (2, "other", 9)], "id int, cat string, n int")
    rows = {r.id: r for r in pivot_values(df, ["id"], "cat", "n",
                                          ["happened", "cancelled", "absent"], "n_").collect()}
    assert (rows[1].n_happened, rows[1].n_cancelled, rows[1].n_absent) == (5, 2, None)
    assert (rows[2].n_happened, rows[2].n_cancelled) == (1, None)
