"""Ranking, exclusion, monthly adjustment, de-duplication and text predicates on small rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civic_metrics.functions.text import (
    address_key, canonical_label, equals_ci, matches_any, not_test_record)
from civic_metrics.operators.dedupe import count_copies
from civic_metrics.operators.joins import add_monthly_series, exclude_having
from civic_metrics.operators.ranking import top_k


def test_top_k_breaks_ties_by_the_given_order(spark):
    rows = [(f"k{i:02d}", n) for i, n in enumerate([5, 3, 5, 1, 3, 3, 2, 5])]
    df = spark.createDataFrame(rows, "key STRING, n BIGINT").repartition(4)
    got = [(r["key"], r["rank"]) for r in top_k(df, 4, [F.col("n").desc(), F.col("key").asc()])
           .orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:4]
    assert got == [(k, i + 1) for i, (k, _) in enumerate(expected)]


def test_exclude_having_ignores_null_keys_and_non_matching_children(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,), (None,)], "id BIGINT")
    children = spark.createDataFrame([(1, 0), (2, 1), (None, 0)], "id BIGINT, is_deleted INT")
    kept = exclude_having(parents, children, "id", F.col("is_deleted") == 0)
    assert sorted(r["id"] for r in kept.collect() if r["id"] is not None) == [2, 3]
    assert kept.where("id IS NULL").count() == 1


def test_monthly_series_inner_full_and_strict_sum(spark):
    d = dt.date
    monthly = spark.createDataFrame([(d(2015, 1, 1), 3), (d(2015, 2, 1), 4), (d(2015, 7, 1), 1)],
                                    "month DATE, n BIGINT")
    series = spark.createDataFrame([(d(2015, 1, 1), 10), (d(2015, 3, 1), 5), (d(2015, 7, 1), None)],
                                   "month DATE, amount INT")
    inner = {r["yearqtr"]: r["value"] for r in add_monthly_series(monthly, series, "n", "amount").collect()}
    # July's amount is missing, so its quarter's total is unknown rather than too small.
    assert inner == {"2015 Q1": 13, "2015 Q3": None}
    full = {r["yearqtr"]: r["value"]
            for r in add_monthly_series(monthly, series, "n", "amount", how="full").collect()}
    assert full == {"2015 Q1": 22, "2015 Q3": 1}


def test_count_copies_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, None)], "id BIGINT, s STRING")
    got = {(r["id"], r["s"]): r["copies"] for r in count_copies(df).collect()}
    assert got == {(1, None): 2, (1, "a"): 1, (2, None): 1}


def test_text_predicates(spark):
    # Made-up descriptions and judgments, including a NULL.
    df = spark.createDataFrame(
        [("a ###test### b", "HDLC  ", " In  Compliance\t", "  12  Main\tSt "),
         ("ok ###TEST###$", " HDLC", "Non-compliant", "12 main st"),
         (None, None, None, None)], "descr STRING, division STRING, status STRING, loc STRING")
    rows = df.select(
        not_test_record("descr").alias("keep"),
        not_test_record("descr", "%###TEST###$").alias("keep_dollar"),
        equals_ci("division", "HDLC").alias("hdlc"),
        matches_any("status", ["compli", "abate"]).alias("complied"),
        canonical_label("status").alias("canon"),
        address_key("loc").alias("key")).collect()
    assert [r["keep"] for r in rows] == [False, False, None]
    assert [r["keep_dollar"] for r in rows] == [True, False, None]
    assert [r["hdlc"] for r in rows] == [True, False, None]
    assert [r["complied"] for r in rows] == [True, True, False]
    assert [r["canon"] for r in rows] == ["IN COMPLIANCE", "NON-COMPLIANT", None]
    assert [r["key"] for r in rows] == ["12 MAIN ST", "12 MAIN ST", None]
