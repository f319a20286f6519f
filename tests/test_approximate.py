"""Approximate answers stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civic_metrics import jobs
from civic_metrics.plans import analyses, enforcement, measures
from civic_metrics.sources.tables import Tables

FOLDERS = ["odd", "sf0.01"]


def _rank_ok(values: list[int], returned: int, q: float) -> bool:
    """Some rank of ``returned`` among ``values`` lies within 1% of n of the target rank."""
    values = sorted(values)
    n = len(values)
    below = sum(v < returned for v in values)
    upto = sum(v <= returned for v in values)
    target = q * n
    slack = 0.01 * n + 1
    return upto > 0 and below + 1 - slack <= target <= upto + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_inspection_age_quantiles(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    t = Tables(spark, path)
    ages = defaultdict(list)
    for r in measures.first_inspection_ages(t.cases, t.inspections, jobs.DEFAULT_START,
                                            jobs.DEFAULT_AS_OF).select("yearqtr", "age").collect():
        ages[r["yearqtr"]].append(r["age"])
    for r in jobs.first_inspection_age_quantiles(spark, path).collect():
        assert r["cases"] == len(ages[r["yearqtr"]])
        assert _rank_ok(ages[r["yearqtr"]], r["p50"], 0.5)
        assert _rank_ok(ages[r["yearqtr"]], r["p90"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hearing_gap_quantiles(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    gaps = defaultdict(list)
    pairs = jobs.previous_hearing_asof(spark, path).where("prev_event_at IS NOT NULL")
    for r in pairs.select(F.year("event_at").alias("year"),
                          F.datediff(F.col("event_at").cast("date"),
                                     F.col("prev_event_at").cast("date")).alias("gap")).collect():
        gaps[r["year"]].append(r["gap"])
    for r in jobs.hearing_gap_quantiles(spark, path).collect():
        assert r["pairs"] == len(gaps[r["year"]])
        assert _rank_ok(gaps[r["year"]], r["p50"], 0.5)
        assert _rank_ok(gaps[r["year"]], r["p90"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_cases(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    t = Tables(spark, path)
    records = enforcement.hearing_records(t.cases, t.case_grid, t.case_events, t.event_types)
    exact = {r["month"]: r["n"] for r in records.where("hearingdate IS NOT NULL").groupBy(
        F.trunc("hearingdate", "month").alias("month")).agg(
        F.countDistinct("case_id").alias("n")).collect()}
    got = {r["month"]: r["approx_cases"]
           for r in analyses.approx_distinct_cases_at_hearing(records).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert math.isclose(got[month], n, rel_tol=0.05)


def test_approx_distinct_large_counts(spark):
    # Sketch accuracy on counts far above the exact range: 20 groups of 5,000 to 100,000 ids.
    df = spark.range(0, 1_050_000).select(
        (F.col("id") % 20).alias("g"), F.col("id")).where(F.col("id") < (F.col("g") + 1) * 100_000)
    sketches = df.groupBy("g").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", analyses.HLL_LG_K)).alias("approx"),
        F.countDistinct("id").alias("exact")).collect()
    for r in sketches:
        assert math.isclose(r["approx"], r["exact"], rel_tol=0.05)


def test_monthly_sketches_merge_into_yearly_counts(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, path)
    records = enforcement.hearing_records(t.cases, t.case_grid, t.case_events, t.event_types)
    yearly = {r["year"]: r["approx"] for r in analyses.case_sketches_by_month(records).groupBy(
        F.year("month").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("cases_sketch")).alias("approx")).collect()}
    exact = {r["year"]: r["n"] for r in records.where("hearingdate IS NOT NULL").groupBy(
        F.year("hearingdate").alias("year")).agg(F.countDistinct("case_id").alias("n")).collect()}
    assert set(yearly) == set(exact)
    for year, n in exact.items():
        assert yearly[year] == n if n < 100 else math.isclose(yearly[year], n, rel_tol=0.05)
