"""Code-enforcement analyses built on the datasets: timelines, distributions and hearing profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.aggregates import sum_or_zero
from civic_metrics.functions.periods import (
    as_date, date_lit, days_between, month_start, quarter_label)
from civic_metrics.functions.text import address_key, matches_any
from civic_metrics.operators.components import connected_components
from civic_metrics.operators.dedupe import drop_repeats
from civic_metrics.operators.events import (
    first_per_group, flag_initial, latest_per_group, with_previous)
from civic_metrics.operators.ranking import top_k
from civic_metrics.plans.enforcement import (
    HEARING_TYPE, completed_inspections, hearing_events, live, reported_cases)
from civic_metrics.plans.measures import COMPLIANCE_FRAGMENTS, first_inspection_ages
from civic_metrics.sources.open_data import type_demolitions

# Percentile sketches keep rank errors below 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Size of the HyperLogLog sketches behind approximate distinct counts: 2^14 registers give a
# relative standard error near 0.8%; small counts are kept exactly in the sketch's list mode.
HLL_LG_K = 14
# Age bands of open cases, in days since filing.
AGE_BANDS = [(90, "0-90"), (365, "91-365"), (730, "366-730")]
OLDEST_BAND = "731+"


def district_key(c) -> F.Column:
    """Council district with white space trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


# ---------------------------------------------------------------------------------------------
# First inspections
# ---------------------------------------------------------------------------------------------

def first_inspection_age_by_division(cases, inspections, start, as_of) -> DataFrame:
    """Days to first inspection per division and quarter (every division, NULL its own group)."""
    rows = first_inspection_ages(cases, inspections, start, as_of, division=None)
    return rows.groupBy("division_id", "yearqtr").agg(
        F.count(F.lit(1)).alias("cases"), F.avg("age").alias("avg_age"))


def first_inspection_age_quantiles(cases, inspections, start, as_of) -> DataFrame:
    """Approximate median and 90th percentile of first-inspection age per quarter."""
    rows = first_inspection_ages(cases, inspections, start, as_of)
    q = F.percentile_approx("age", [0.5, 0.9], PERCENTILE_ACCURACY)
    return rows.groupBy("yearqtr").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q")).select(
        "yearqtr", "cases", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))


def first_inspection_age_median(cases, inspections, start, as_of) -> DataFrame:
    """Exact median per quarter. The exact percentile keeps one counter per distinct age, which
    is bounded by the number of days in the reporting window, and merges partial results."""
    rows = first_inspection_ages(cases, inspections, start, as_of)
    return rows.groupBy("yearqtr").agg(
        F.count(F.lit(1)).alias("cases"), F.median("age").cast("double").alias("median_age"))


def first_inspection_per_case(cases, inspections) -> DataFrame:
    """Every case (no filter) with its earliest live completed inspection, or NULLs."""
    firsts = first_per_group(completed_inspections(inspections), "case_id", "inspected_at",
                             "inspection_id", ["inspection_id", "inspected_at"])
    return cases.select("case_id").join(firsts, "case_id", "left")


def inspections_per_case_distribution(cases, inspections) -> DataFrame:
    """Reported cases per number of live completed inspections, zero included."""
    counts = completed_inspections(inspections).groupBy("case_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_case = reported_cases(cases).select("case_id").join(counts, "case_id", "left")
    return per_case.groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("inspections")).agg(
        F.count(F.lit(1)).alias("cases"))


# ---------------------------------------------------------------------------------------------
# Cases
# ---------------------------------------------------------------------------------------------

def open_case_backlog(cases, as_of) -> DataFrame:
    """Open reported cases at ``as_of`` by quarter filed and age band."""
    report_day = date_lit(as_of)
    open_cases = reported_cases(cases).where(
        (F.col("is_closed") == 0) & F.col("filed_at").isNotNull()
        & (as_date("filed_at") <= report_day))
    age = F.datediff(report_day, as_date("filed_at"))
    band = F.lit(OLDEST_BAND)
    for limit, label in reversed(AGE_BANDS):
        band = F.when(age <= limit, label).otherwise(band)
    return open_cases.groupBy(quarter_label("filed_at").alias("yearqtr"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("open_cases"))


def case_timeline(cases, inspections, case_events, event_types) -> DataFrame:
    """One row per live case from a single aggregation over its inspections and events.

    Inspections and distinct live events are stacked into one narrow table and aggregated once
    per case (partial aggregation absorbs cases with huge histories), then joined to the cases.
    """
    hearing_types = (
        event_types.where(F.col("type") == HEARING_TYPE).select(
            "event_type_id", F.lit(True).alias("_hearing")))
    events = drop_repeats(live(case_events).select(
        "event_id", "case_id", "event_type_id", "event_at", "is_complete"), "event_id")
    events = events.join(hearing_types, "event_type_id", "left").select(
        "case_id", F.lit(False).alias("is_insp"),
        (F.coalesce("_hearing", F.lit(False)) & (F.col("is_complete") == 1)).alias("is_hearing"),
        F.col("event_at").alias("at"))
    insp = completed_inspections(inspections).select(
        "case_id", F.lit(True).alias("is_insp"), F.lit(False).alias("is_hearing"),
        F.col("inspected_at").alias("at"))
    stacked = insp.unionByName(events)
    per_case = stacked.groupBy("case_id").agg(
        F.min(F.when(F.col("is_insp"), F.col("at"))).alias("first_inspection_at"),
        F.count_if(F.col("is_insp")).alias("inspections"),
        F.count_if(F.col("is_hearing")).alias("hearings"),
        F.min(F.when(F.col("is_hearing"), F.col("at"))).alias("first_hearing_at"),
        F.max(F.when(F.col("is_hearing"), F.col("at"))).alias("last_hearing_at"),
        F.count_if(~F.col("is_insp")).alias("events"))
    joined = live(cases).select("case_id", "filed_at").join(per_case, "case_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "case_id", "filed_at", "first_inspection_at",
        F.coalesce("inspections", zero).alias("inspections"),
        F.coalesce("hearings", zero).alias("hearings"),
        "first_hearing_at", "last_hearing_at",
        F.coalesce("events", zero).alias("events"))


def top_locations_by_cases(cases, k: int = 20) -> DataFrame:
    """The ``k`` address keys with the most live cases, ties by key, with their rank."""
    keyed = live(cases).where(F.col("location").isNotNull()).withColumn(
        "location_key", address_key("location"))
    per_key = keyed.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("cases"), F.countDistinct("division_id").alias("divisions"))
    return top_k(per_key, k, [F.col("cases").desc(), F.col("location_key").asc()]).select(
        "location_key", "cases", "divisions", F.col("rank").cast("int").alias("rank"))


def inspection_result_mix(cases, case_grid) -> DataFrame:
    """Reported cases with a summary row, by quarter and outcome of the initial inspection."""
    rows = reported_cases(cases).select("case_id").join(
        case_grid.select("case_id", "init_inspection_at", "init_inspection_status"), "case_id")
    return rows.groupBy(quarter_label("init_inspection_at").alias("yearqtr"),
                        "init_inspection_status").agg(F.count(F.lit(1)).alias("cases"))


# ---------------------------------------------------------------------------------------------
# Hearings of all cases
# ---------------------------------------------------------------------------------------------

def latest_hearing_per_case(case_events, event_types) -> DataFrame:
    """Each case's latest hearing (undated oldest, ties to the largest id) and hearing count."""
    hearings = hearing_events(case_events, event_types)
    return latest_per_group(hearings, "case_id", "event_at", "event_id",
                            ["event_id", "event_at", "status"],
                            [F.count(F.lit(1)).alias("hearings")])


def previous_hearing_asof(case_events, event_types) -> DataFrame:
    """Every hearing with its case's latest strictly earlier hearing (all cases)."""
    hearings = hearing_events(case_events, event_types).select(
        "event_id", "case_id", "event_at", "status")
    history = hearing_events(case_events, event_types, distinct=False)
    return with_previous(hearings, "case_id", "event_at", "event_id", ["status"],
                         history=history).select(
        "event_id", "case_id", "event_at", "prev_event_id", "prev_event_at", "prev_status")


def hearing_is_initial(case_events, event_types) -> DataFrame:
    """Every hearing with whether its case has a strictly earlier hearing."""
    hearings = hearing_events(case_events, event_types).select("event_id", "case_id", "event_at")
    return flag_initial(hearings, "case_id", "event_at").select("event_id", "case_id", "is_initial")


def hearing_gap_quantiles(case_events, event_types) -> DataFrame:
    """Approximate median and 90th percentile of days since the previous hearing, per year."""
    pairs = previous_hearing_asof(case_events, event_types).where(
        F.col("prev_event_at").isNotNull())
    gaps = pairs.select(F.year(as_date("event_at")).alias("year"),
                        days_between("prev_event_at", "event_at").alias("gap"))
    q = F.percentile_approx("gap", [0.5, 0.9], PERCENTILE_ACCURACY)
    return gaps.groupBy("year").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "year", "pairs", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"))


# ---------------------------------------------------------------------------------------------
# Hearings of reported cases (from the hearing records)
# ---------------------------------------------------------------------------------------------

def days_to_hearing_by_quarter(records: DataFrame) -> DataFrame:
    """Mean and largest wait before hearings per quarter and hearing kind."""
    rows = records.where(F.col("daystohearing").isNotNull())
    return rows.groupBy(quarter_label("hearingdate").alias("yearqtr"), "casehistory").agg(
        F.count(F.lit(1)).alias("hearings"), F.avg("daystohearing").alias("avg_days"),
        F.max("daystohearing").alias("max_days"))


def hearings_by_council_district(records: DataFrame) -> DataFrame:
    """Initial and reset hearings per normalised district and quarter."""
    initial = F.col("casehistory") == "Initial Hearing"
    return records.groupBy(district_key("councildistrict").alias("district"),
                           quarter_label("hearingdate").alias("yearqtr")).agg(
        F.count_if(initial).alias("initial"), F.count_if(~initial).alias("reset"))


def case_sketches_by_month(records: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch of the cases at hearing per month (undated left out).

    Dashboards keep these rather than counts: ``hll_union_agg`` over any set of months gives the
    distinct cases of that period without rescanning the hearings.
    """
    dated = records.where(F.col("hearingdate").isNotNull())
    return dated.groupBy(month_start("hearingdate").alias("month")).agg(
        F.hll_sketch_agg("case_id", HLL_LG_K).alias("cases_sketch"))


def approx_distinct_cases_at_hearing(records: DataFrame) -> DataFrame:
    """Approximate number of distinct cases at hearing per month, from the monthly sketches."""
    return case_sketches_by_month(records).select(
        "month", F.hll_sketch_estimate("cases_sketch").alias("approx_cases"))


def reset_chain_per_case(records: DataFrame) -> DataFrame:
    """Hearings, resets and first/last hearing date per case brought to hearing."""
    is_reset = F.lower(F.col("judgment")).rlike(r"^\s*reset")
    return records.groupBy("case_id", "casenumber").agg(
        F.count(F.lit(1)).alias("hearings"), F.count_if(is_reset).alias("resets"),
        F.min("hearingdate").alias("first_hearing"), F.max("hearingdate").alias("last_hearing"),
    ).drop("case_id")


def compliance_rate_by_district(records: DataFrame,
                                fragments: list[str] = COMPLIANCE_FRAGMENTS) -> DataFrame:
    """Share of dated hearings judged compliant per normalised district and year."""
    dated = records.where(F.col("hearingdate").isNotNull())
    agg = dated.groupBy(district_key("councildistrict").alias("district"),
                        F.year("hearingdate").alias("year")).agg(
        F.count(F.lit(1)).alias("hearings"),
        F.count_if(matches_any("judgment", fragments)).alias("compliant"))
    return agg.withColumn("rate", F.col("compliant") / F.col("hearings"))


def hearing_calendar_load(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest hearing days with the number of distinct time slots."""
    per_day = records.where(F.col("hearingdate").isNotNull()).groupBy("hearingdate").agg(
        F.count(F.lit(1)).alias("hearings"), F.countDistinct("hearingtime").alias("slots"))
    return top_k(per_day, k, [F.col("hearings").desc(), F.col("hearingdate").asc()]).select(
        "hearingdate", "hearings", "slots", F.col("rank").cast("int").alias("rank"))


def hearing_time_profile(records: DataFrame) -> DataFrame:
    """Dated hearings per year and wall-clock time of day."""
    dated = records.where(F.col("hearingdate").isNotNull())
    return dated.groupBy(F.year("hearingdate").alias("year"), "hearingtime").agg(
        F.count(F.lit(1)).alias("hearings"))


def days_filed_to_first_hearing(hearings: DataFrame, cases: DataFrame) -> DataFrame:
    """``hearings`` are the distinct hearings of reported cases with a summary row."""
    firsts = hearings.where(F.col("event_at").isNotNull()).groupBy("case_id").agg(
        F.min("event_at").alias("first_hearing_at"))
    rows = reported_cases(cases).where(F.col("filed_at").isNotNull()).select(
        "case_id", "filed_at").join(firsts, "case_id")
    return rows.groupBy(quarter_label("filed_at").alias("yearqtr")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(days_between("filed_at", "first_hearing_at")).alias("avg_days"))


def distinct_cases_at_hearing(summary: DataFrame) -> DataFrame:
    """Distinct cases and initial hearings per quarter, from the initial-hearing summary."""
    return summary.select("yearqtr", "cases", F.col("n").alias("hearings"))


def reset_percent(summary: DataFrame, reasons: list[str]) -> DataFrame:
    """Matched, total and percent of initial hearings per reset reason and quarter."""
    parts = [summary.select(F.lit(reason).alias("reason"), "yearqtr",
                            F.col(f"m{i}").alias("matched"), F.col("n").alias("count"))
             for i, reason in enumerate(reasons)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("percent", F.lit(100.0) * F.col("matched") / F.col("count"))


# ---------------------------------------------------------------------------------------------
# Properties
# ---------------------------------------------------------------------------------------------

def property_links(cases: DataFrame) -> DataFrame:
    """``(case_id, key)`` pairs linking live cases: the address key, and the coordinate pair
    unless it is missing or (0.0, 0.0)."""
    live_cases = live(cases)
    by_address = live_cases.where(F.col("location").isNotNull()).select(
        "case_id", F.concat(F.lit("a:"), address_key("location")).alias("key"))
    has_point = (F.col("x").isNotNull() & F.col("y").isNotNull()
                 & ~((F.col("x") == 0.0) & (F.col("y") == 0.0)))
    by_point = live_cases.where(has_point).select(
        "case_id", F.concat(F.lit("p:"), F.col("x").cast("string"), F.lit(","),
                            F.col("y").cast("string")).alias("key"))
    return by_address.unionByName(by_point)


def property_groups(spark, cases: DataFrame) -> DataFrame:
    """Each live case with its property (smallest case id of its linked group) and group size."""
    live_ids = live(cases).select("case_id").distinct()
    groups = connected_components(spark, live_ids, property_links(cases), entity="case_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "case_id", F.col("component").alias("property_id"), "group_size")


# ---------------------------------------------------------------------------------------------
# Demolitions
# ---------------------------------------------------------------------------------------------

def demolitions_by_month(demolitions_raw: DataFrame) -> DataFrame:
    """Demolitions and units per month of the parsed start (NULL month kept) and program."""
    typed = type_demolitions(demolitions_raw)
    return typed.groupBy(month_start("demolition_start").alias("month"), "program").agg(
        F.count(F.lit(1)).alias("demolitions"), sum_or_zero("units").cast("bigint").alias("units"))
