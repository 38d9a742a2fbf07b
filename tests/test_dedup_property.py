"""Randomized check of latest-version selection against a brute-force pick in Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.operators import dedup_latest

DAY = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),                       # opaque id
        st.one_of(st.none(), st.integers(1, 3)),                     # business id (NULL allowed)
        st.one_of(st.none(), st.integers(0, 3)),                     # modified day offset
        st.integers(0, 2),                                           # load day offset
        st.one_of(st.none(), st.booleans()),                         # flag
    ),
    min_size=1, max_size=25)


def _brute(rows):
    def order_key(r):
        mod = r[2]
        # Greatest modification, then load, then id, then the whole row; NULL sorts lowest.
        return ((mod is not None, mod if mod is not None else 0), r[3], r[0],
                (r[4] is not None, r[4] if r[4] is not None else False))
    best = {}
    for r in rows:
        k = r[1]
        if k not in best or order_key(r) > order_key(best[k]):
            best[k] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_dedup_latest_matches_brute_force(spark, rows):
    data = [(uid, bid, None if m is None else DAY + dt.timedelta(days=m),
             DAY + dt.timedelta(days=ld), flag) for uid, bid, m, ld, flag in rows]
    df = spark.createDataFrame(
        data, "_id string, bid int, modified_date timestamp, _airbyte_extracted_at timestamp, "
              "flag boolean").repartition(3)
    got = sorted(((r._id, r.bid, None if r.modified_date is None else (r.modified_date - DAY).days,
                   (r._airbyte_extracted_at - DAY).days, r.flag)
                  for r in dedup_latest(df, ["bid"]).collect()), key=repr)
    assert got == _brute(rows)
