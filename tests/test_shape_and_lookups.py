"""Contract projection, required fields, recoding, stacking, list splitting, literal lookups,
multi-format timestamps, and the fallback, normalized and parent joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import ts_multi_format
from rollcall.operators import (inline_values, join_normalized, join_parent, join_with_fallback,
                                project_contract, recode, require_fields, split_rows, union_all,
                                union_spine)


def test_project_contract_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("7", "x", 1.5)], "a string, b string, c double")
    out = project_contract(df, [("id", "a", "long"), ("missing", None, "timestamp"),
                                ("name", F.upper("b"), "string")])
    assert out.columns == ["id", "missing", "name"]
    assert dict(out.dtypes) == {"id": "bigint", "missing": "timestamp", "name": "string"}
    assert tuple(out.first()) == (7, None, "X")


def test_require_fields_blank_text_and_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "  ", dt.datetime(2024, 1, 1)),
                                (None, "b", None), (4, "c", dt.datetime(2024, 1, 1))],
                               "id int, name string, _airbyte_extracted_at timestamp")
    assert [r.id for r in require_fields(df).collect()] == [1, 4]
    assert [r.id for r in require_fields(df, ["id"]).collect()] == [1, 2, 4]


def test_recode_match_modes(spark):
    df = spark.createDataFrame([("Male",), (" m ",), ("F",), ("other",), (None,)], "g string")
    exact = recode("g", {"Male": "male", "F": "female"}, "unknown")
    folded = recode("g", {"male": "male", "m": "male", "f": "female"}, "unknown", "casefold")
    prefix = recode("g", {"M": "male", "F": "female"}, keep=True, match="prefix")
    rows = df.select(exact.alias("e"), folded.alias("c"), prefix.alias("p")).collect()
    assert [r.e for r in rows] == ["male", "unknown", "female", "unknown", "unknown"]
    assert [r.c for r in rows] == ["male", "male", "female", "unknown", "unknown"]
    assert [r.p for r in rows] == ["male", " m ", "female", "other", None]


def test_union_all_pads_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.0)], "id int, b double")
    rows = sorted(union_all(a, b).collect())
    assert [tuple(r) for r in rows] == [(1, "x", None), (2, None, 3.0)]


def test_union_spine_has_each_key_once(spark):
    a = spark.createDataFrame([(1, "x", 5), (1, "x", 6), (None, "y", 7)], "id int, term string, n int")
    b = spark.createDataFrame([("x", 1), ("z", 2), ("y", None)], "term string, id int")
    rows = union_spine([a, b], ["id", "term"]).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "x"), (2, "z"), (None, "y")]


def test_split_rows_trims_and_skips_empty(spark):
    df = spark.createDataFrame([(1, "a, b ,c"), (2, ""), (3, None), (4, "solo")], "id int, roles string")
    rows = [(r.id, r.roles) for r in split_rows(df, "roles").collect()]
    assert rows == [(1, "a"), (1, "b"), (1, "c"), (4, "solo")]


def test_inline_values_joins_small_lookup(spark):
    days = inline_values(spark, [(0, "Sunday"), (1, "Monday")], "dow int, name string")
    fact = spark.createDataFrame([(1,), (0,), (5,)], "dow int")
    got = sorted((r.dow, r.name) for r in fact.join(days, "dow", "left").collect())
    assert got == [(0, "Sunday"), (1, "Monday"), (5, None)]


def test_ts_multi_format(spark):
    df = spark.createDataFrame([("2024-03-04T10:20:30",), ("2024-03-04 10:20:30.123Z",),
                                ("2024-03-04",), ("04/03/2024 10:20",), ("04/03/2024",),
                                ("04-03-2024 10:20",), ("04-03-2024",),
                                ("31/02/2024",), ("March 4",), (None,)], "s string")
    got = [r.t for r in df.select(ts_multi_format("s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 3, 4, 10, 20, 30), dt.datetime(2024, 3, 4, 10, 20, 30),
                   dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4, 10, 20),
                   dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4, 10, 20), dt.datetime(2024, 3, 4),
                   None, None, None]


def test_join_with_fallback_uses_fallback_only_without_id(spark):
    sessions = spark.createDataFrame(
        [(10, "b1", 1, "math"), (11, "b1", 2, "art"), (12, "b2", 1, "music"), (13, "b2", 1, "music2")],
        "session_id int, batch string, dow int, subject string")
    marks = spark.createDataFrame(
        [("m1", 11, "b1", 1),      # direct id wins over the fallback
         ("m2", None, "b1", 2),    # fallback by batch and weekday
         ("m3", None, "b2", 1),    # two sessions share the fallback: the greater id
         ("m4", None, "b9", 1),    # nothing matches
         ("m5", 99, None, None)],  # an id with no session
        "mark string, session_id int, batch string, dow int")
    out = join_with_fallback(marks, sessions, "session_id", ["batch", "dow"], "session_id",
                             ["batch", "dow"], ["subject"])
    got = {r.mark: (r.resolved_id, r.subject) for r in out.collect()}
    assert got == {"m1": (11, "art"), "m2": (11, "art"), "m3": (13, "music2"),
                   "m4": (None, None), "m5": (99, None)}


def test_join_normalized_matches_case_space_and_type(spark):
    left = spark.createDataFrame([(" Pune ",), ("AGRA",), ("42",), (None,)], "city string")
    right = spark.createDataFrame([("pune", 1), ("agra", 2), ("42", 3)], "name string, n int")
    right_ids = spark.createDataFrame([(42, "id")], "num long, tag string")
    got = sorted((r.city or "", r.n) for r in join_normalized(left, right, "city", "name").collect())
    assert got == [("", None), (" Pune ", 1), ("42", 3), ("AGRA", 2)]
    by_id = join_normalized(left, right_ids, "city", "num", "inner").collect()
    assert [(r.city, r.tag) for r in by_id] == [("42", "id")]


def test_join_parent_one_hop_without_multiplying(spark):
    users = spark.createDataFrame(
        [("u1", 1, "Asha", None, 1), ("u2", 2, "Ravi", 1, 1), ("u3", 3, "Mina", 2, 1),
         ("u4", 4, "Omar", 9, 1),                       # manager id matches nobody
         ("u5", 1, "Asha (new)", None, 2)],             # a second record for manager 1
        "uid string, id int, name string, boss int, version int")
    out = join_parent(users, "id", "boss", ["name"], "boss_", ["version"])
    got = sorted((r.uid, r.boss_name) for r in out.collect())
    assert got == [("u1", None), ("u2", "Asha (new)"), ("u3", "Ravi"), ("u4", None), ("u5", None)]
