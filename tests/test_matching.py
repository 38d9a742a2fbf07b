"""Text, as-of, exclusion and rule joins, folded maps, last states and one-scan checks, on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators import (agg_map, first_rule, join_as_of, join_contains, join_not_in,
                                last_two, union_spine)
from rollcall.sources import write_sorted


def day(n):
    return dt.date(2026, 1, n)


def plan_of(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_join_contains_equals_brute_force(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("abAB é-", k=draw.randrange(14))) for _ in range(150)] + [None, "", "  ", "ab", "x" * 50]
    needles = ["".join(draw.choices("abA é", k=draw.randrange(6))) for _ in range(60)] + [None, "", " ", "zzz", "x", "xx"]
    left = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    right = spark.createDataFrame(list(enumerate(needles)), "j int, needle string")
    found = join_contains(left, right, "text", "needle")
    want = [(i, j) for i, t in enumerate(texts) for j, n in enumerate(needles)
            if t is not None and n is not None and n.strip(" ") and n.strip(" ").lower() in t.strip(" ").lower()]
    assert sorted((r.i, r.j) for r in found.collect()) == want and want
    assert "NestedLoop" not in plan_of(found) and "Cartesian" not in plan_of(found)


@pytest.mark.parametrize("others", [[2, 3], [2, None], [], [None]])
def test_join_not_in_equals_sql(spark, others):
    left = spark.createDataFrame([(1,), (2,), (2,), (None,), (4,)], "a int")
    right = spark.createDataFrame([(x,) for x in others], "b int")
    left.createOrReplaceTempView("not_in_left")
    right.createOrReplaceTempView("not_in_right")
    want = spark.sql("select a from not_in_left where a not in (select b from not_in_right)").collect()
    found = join_not_in(left, "a", right, "b")
    key = lambda r: (r.a is None, r.a)
    assert sorted(found.collect(), key=key) == sorted(want, key=key)
    assert "BroadcastNestedLoop" not in plan_of(found)


def test_join_as_of_takes_the_state_that_held(spark):
    rows = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(9)), ("a", day(9)), ("a", None), ("b", day(9)), (None, day(9))], "k string, day date")
    states = spark.createDataFrame([("a", day(5), "new"), ("a", day(3), "old"), ("a", day(5), "also new"), ("a", day(10), "late"),
                                    ("c", day(1), "other"), ("a", None, "undated")], "k string, since date, state string")
    found = join_as_of(rows, states, ["k"], "day", "since", ["state"])
    want = [("a", None, None, None), ("a", day(1), None, None), ("a", day(5), day(5), "new"), ("a", day(9), day(5), "new"),
            ("a", day(9), day(5), "new"), ("b", day(9), None, None), (None, day(9), None, None)]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))


def test_join_as_of_equals_brute_force(spark):
    draw = random.Random(6)
    rows = [(draw.randrange(5), day(draw.randrange(1, 29))) for _ in range(200)]
    states = [(draw.randrange(5), day(draw.randrange(1, 29)), draw.randrange(99)) for _ in range(30)]
    found = join_as_of(spark.createDataFrame(rows, "k int, day date"), spark.createDataFrame(states, "k int, since date, s int"), ["k"], "day", "since", ["s"])
    want = [(k, d, *max(((b, s) for j, b, s in states if j == k and b <= d), default=(None, None))) for k, d in rows]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_first_rule_credits_each_row_once(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, "x"), (None, "x")], "id int, note string")
    first = spark.createDataFrame([(1, "A"), (1, "B")], "id int, label string")
    second = spark.createDataFrame([(1, "C"), (2, "D"), (None, "E")], "id int, label string")
    found = first_rule(rows, "id", [("first", first), ("second", second)], ["label"])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, "x", "A", "first"), (1, "y", "A", "first"), (2, "x", "D", "second"), (3, "x", None, None), (None, "x", None, None)]))


def test_last_two_states(spark):
    rows = [("a", 1, 7, "x"), ("a", 3, 1, "z"), ("a", 3, 2, "y"), ("b", 1, 1, None), ("a", 3, 2, "y"), (None, 9, 9, "q")]
    found = last_two(spark.createDataFrame(rows, "k string, t int, id int, s string"), "k", ["t", "id"], ["s", "t"])
    assert sorted(map(tuple, found.collect())) == [("a", "y", 3, "z", 3), ("b", None, 1, None, None)]
    assert "Window" not in plan_of(found) and "partial_max" in plan_of(found)


def test_agg_map_keeps_the_newest_answer(spark):
    rows = [(1, "q1", "old", 1), (1, "q1", "new", 2), (1, "q1", None, 3), (1, "q2", "b", 1), (1, "q2", "c", 1), (1, None, "x", 1), (2, "q3", None, 1), (None, "q1", "n", 1)]
    found = agg_map(spark.createDataFrame(rows, "k int, q string, a string, t int"), ["k"], "q", "a", ["t"])
    assert {r.k: r.answers for r in found.collect()} == {1: {"q1": "new", "q2": "c"}, None: {"q1": "n"}}


def test_union_spine_tells_which_table_has_a_key(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 5)], "k int, j int")
    b = spark.createDataFrame([(1, None, 10), (3, 5, 20), (3, 5, 30)], "k int, j int, n int")
    found = union_spine([a, b], ["k", "j"], ["in_a", "in_b"], [F.sum("n").alias("n")])
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(1, None, True, True, 10), (2, 5, True, False, None), (3, 5, False, True, 50)]))
    assert union_spine([a, b], ["k", "j"]).count() == 3


def test_files_read_in_order_give_sorted_rows(spark, tmp_path):
    draw = random.Random(4)
    rows = [(draw.choice([None, 1, 2, 2, 2, 3, 9]), draw.randrange(50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, i int").repartition(7)
    for order, key in (([F.desc_nulls_last("a"), F.asc("b"), F.asc("i")], lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2])),
                       ([F.asc_nulls_first("a"), F.desc("b"), F.asc("i")], lambda r: (r[0] is not None, r[0] or 0, -r[1], r[2]))):
        path = write_sorted(df, str(tmp_path / "sorted"), order, 4)
        files = sorted(p for p in (tmp_path / "sorted").iterdir() if p.suffix == ".parquet")
        assert len(files) > 1 and path
        assert [tuple(r) for f in files for r in spark.read.parquet(str(f)).collect()] == sorted(rows, key=key)
