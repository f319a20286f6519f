"""Event operators against brute-force definitions, on generated histories.

Histories have few distinct times per key (so ties are common), undated rows, and one key that
owns a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_metrics.operators.events import (
    earliest_time_groups, first_per_group, flag_initial, latest_per_group, with_previous)

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("key", T.LongType()),
    T.StructField("at", T.TimestampNTZType()), T.StructField("label", T.StringType())])

BASE = dt.datetime(2015, 3, 8, 1, 30)
times = st.one_of(st.none(), st.integers(0, 40).map(lambda m: BASE + dt.timedelta(minutes=30 * m)))
row = st.tuples(st.sampled_from([1, 1, 1, 2, 3, 4]), times, st.sampled_from(["a", "b", None]))
histories = st.lists(row, min_size=1, max_size=60).map(
    lambda rows: [(i + 1, k, t, s) for i, (k, t, s) in enumerate(rows)])

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_previous(rows):
    out = {}
    for rid, key, at, _ in rows:
        earlier = [r for r in rows if r[1] == key and r[2] is not None and at is not None
                   and r[2] < at]
        best = max(earlier, key=lambda r: (r[2], r[0])) if earlier else None
        out[rid] = (best[2], best[0], best[3]) if best else (None, None, None)
    return out


@SETTINGS
@given(histories)
def test_with_previous_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["id"]: (r["prev_at"], r["prev_id"], r["prev_label"])
           for r in with_previous(df, "key", "at", "id", ["label"]).collect()}
    assert got == brute_previous(rows)


@SETTINGS
@given(histories)
def test_flag_initial_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["is_initial"] for r in flag_initial(df, "key", "at").collect()}
    expected = {rid: all(not (r[1] == key and r[2] is not None and at is not None and r[2] < at)
                         for r in rows)
                for rid, key, at, _ in rows}
    assert got == expected


@SETTINGS
@given(histories)
def test_first_and_latest_per_group(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    first = {r["key"]: r["id"] for r in first_per_group(df, "key", "at", "id", ["id"]).collect()}
    latest = {r["key"]: r["id"] for r in latest_per_group(df, "key", "at", "id", ["id"]).collect()}
    for key in {r[1] for r in rows}:
        group = [r for r in rows if r[1] == key]
        # Undated rows first, then by time, then the smallest id.
        assert first[key] == min(group, key=lambda r: (r[2] is not None, r[2] or BASE, r[0]))[0]
        # Undated rows last, then by time, then the largest id.
        assert latest[key] == max(group, key=lambda r: (r[2] is not None, r[2] or BASE, r[0]))[0]


@SETTINGS
@given(histories)
def test_earliest_time_groups_count_initial_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    groups = earliest_time_groups(df, "key", "at", {"n": F.count(F.lit(1))})
    got = sum(r["n"] for r in groups.collect())
    flags = flag_initial(df, "key", "at").where("is_initial").count()
    assert got == flags


def test_previous_ignores_session_time_zone(spark):
    # 02:30 on 2015-03-08 does not exist in US Central time; wall-clock order must still hold.
    rows = [(1, 1, dt.datetime(2015, 3, 8, 2, 30), "x"), (2, 1, dt.datetime(2015, 3, 8, 3, 10), "y"),
            (3, 1, dt.datetime(2015, 3, 8, 1, 59), "z")]
    df = spark.createDataFrame(rows, SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Chicago", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in with_previous(
                df, "key", "at", "id", ["label"]).select("id", "prev_id").collect()))
        assert results[0] == results[1] == results[2] == [(1, 3), (2, 1), (3, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
