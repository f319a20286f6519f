"""The eight quarterly performance measures.

Each measure returns one row per calendar quarter that has data (``yearqtr`` as ``'YYYY Qn'``;
undated records form a NULL quarter where the measure keeps them). Parameters that the published
measures fix - the reporting floor, the division, labels and patterns - are keyword arguments.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics import reporting
from civic_metrics.functions.aggregates import sum_or_zero
from civic_metrics.functions.periods import as_date, at_midnight, date_lit, month_start, quarter_label
from civic_metrics.functions.text import TEST_PATTERN, canonical_label, equals_ci, matches_any
from civic_metrics.operators.events import earliest_time_groups, latest_per_group
from civic_metrics.operators.joins import add_monthly_series
from civic_metrics.plans.enforcement import (
    first_inspections, hearings_of_reported_cases, inspection_events)
from civic_metrics.plans.permits import approved_records, dataset_staff_permits
from civic_metrics.sources.monthly import type_monthly_series
from civic_metrics.sources.open_data import type_demolitions

DEFAULT_START = reporting.DEFAULT_START

# Measure labels, in measure order 6-1 to 6-7, then 19-1.
NAME_DAYS_TO_FIRST_INSPECTION = "Avg. days to complete a new, initial inspection request"
NAME_INSPECTIONS = "Number of inspections"
NAME_INITIAL_HEARINGS = "Number of properties brought to hearing"
NAME_RESET_NOTICE = "Percent of hearings reset due to failure to properly notify the owner"
NAME_RESET_REINSPECTION = "Percent of hearings reset due to failure to re-inspect the property"
NAME_UNITS_DEMOLISHED = "Number of blighted units demolished"
NAME_OWNER_COMPLIANCE = "Number of blighted properties brought into compliance by property owners"
NAME_DAYS_TO_APPROVE = "Avg. days to review staff approvable applications"

# Hearing judgments counted by the reset measures (compared exactly).
RESET_NOTICE = "Reset: Insufficient Notice"
RESET_REINSPECTION = "Reset: Not Re-Inspected"
RESET_REASONS = [RESET_NOTICE, RESET_REINSPECTION]
# Fragments of a judgment that mean the owner complied (case ignored, substring match).
COMPLIANCE_FRAGMENTS = ["compli", "abate"]

# Tags of the permit-approval measure.
APPROVAL_TAGS = {"dept": "19", "measure_number": "1", "index": "19-1",
                 "org": "historic_district_landmarks_commission"}


def _as_of(as_of) -> Column:
    return F.current_date() if as_of is None else date_lit(as_of)


# ---------------------------------------------------------------------------------------------
# 6-1 Days to first inspection
# ---------------------------------------------------------------------------------------------

def first_inspection_ages(cases: DataFrame, inspections: DataFrame, start=DEFAULT_START,
                          as_of=None, division: int | None = 3) -> DataFrame:
    """First-inspection rows kept by the measure: age >= 0, filed on or after ``start``,
    inspected on or before ``as_of``. The first inspection is picked before filtering, so a
    negative or undated first inspection is never replaced by a later one."""
    rows = first_inspections(cases, inspections, division=division, test_pattern=TEST_PATTERN)
    return rows.where((F.col("age") >= 0)
                      & (as_date("filed_at") >= date_lit(start))
                      & (as_date("inspected_at") <= _as_of(as_of))) \
        .withColumn("yearqtr", quarter_label("inspected_at"))


def days_to_first_inspection(cases: DataFrame, inspections: DataFrame, start=DEFAULT_START,
                             as_of=None) -> DataFrame:
    """Mean days from filing to first completed inspection, per quarter of the inspection."""
    rows = first_inspection_ages(cases, inspections, start, as_of)
    return (rows.groupBy("yearqtr")
            .agg(F.avg("age").alias("value"), F.count(F.lit(1)).alias("count"))
            .withColumn("kpi_name", F.lit(NAME_DAYS_TO_FIRST_INSPECTION)))


# ---------------------------------------------------------------------------------------------
# 6-2 Inspections
# ---------------------------------------------------------------------------------------------

def monthly_inspection_counts(cases: DataFrame, inspections: DataFrame, case_events: DataFrame,
                              start=DEFAULT_START, as_of=None) -> DataFrame:
    """Inspection-spawned events per month of the inspection, from ``start`` 00:00 to
    ``as_of`` 00:00 inclusive. Columns: ``month, inspections``."""
    rows = inspection_events(cases, inspections, case_events)
    upper = at_midnight(str(as_of)) if as_of is not None else F.current_date().cast("timestamp_ntz")
    kept = rows.where((F.col("d_insp") >= at_midnight(str(start))) & (F.col("d_insp") <= upper))
    return kept.groupBy(month_start("d_insp").alias("month")).agg(
        F.count(F.lit(1)).alias("inspections"))


def typed_monthly_series(series: DataFrame) -> DataFrame:
    """A hand-kept monthly series (month text, count) as ``month DATE, amount INT``."""
    return type_monthly_series(series)


def inspections_measure(cases: DataFrame, inspections: DataFrame, case_events: DataFrame,
                        demo_inspections: DataFrame, start=DEFAULT_START, as_of=None,
                        how: str = "inner") -> DataFrame:
    """Monthly inspection counts plus monthly demolition inspections, summed per quarter."""
    monthly = monthly_inspection_counts(cases, inspections, case_events, start, as_of)
    series = typed_monthly_series(demo_inspections)
    return (add_monthly_series(monthly, series, "inspections", "amount", how)
            .withColumn("kpi_name", F.lit(NAME_INSPECTIONS)))


# ---------------------------------------------------------------------------------------------
# 6-3, 6-4, 6-5 Initial hearings and resets
# ---------------------------------------------------------------------------------------------

def initial_hearing_summary(hearings: DataFrame, reasons: list[str] = RESET_REASONS) -> DataFrame:
    """Per quarter of the hearing date: initial hearings, distinct cases, NULL judgments and
    judgments equal to each reason (``m0``, ``m1``, ...).

    Computed from per-(case, time) counts and each case's earliest time, with no join back to the
    hearing rows, so a case with a huge hearing history costs no more than partial aggregates.
    """
    aggs = {"n": F.count(F.lit(1)), "n_null": F.count_if(F.col("status").isNull())}
    for i, reason in enumerate(reasons):
        aggs[f"m{i}"] = F.count_if(F.col("status") == F.lit(reason))
    groups = earliest_time_groups(hearings, "case_id", "event_at", aggs)
    sums = [F.sum(name).alias(name) for name in aggs]
    return groups.groupBy(quarter_label("event_at").alias("yearqtr")).agg(
        *sums, F.count(F.lit(1)).alias("cases"))


def initial_hearings_measure(summary: DataFrame) -> DataFrame:
    return summary.select("yearqtr", F.col("n").alias("value"),
                          F.lit(NAME_INITIAL_HEARINGS).alias("kpi_name"))


def reset_measure(summary: DataFrame, reason_index: int, name: str, skip_nulls: bool = False,
                  with_percent: bool = False) -> DataFrame:
    """Initial hearings with one reset judgment beside all initial hearings.

    By default ``value`` is NULL when any judgment of the quarter is NULL and no percentage is
    computed, as the published measure does. ``skip_nulls`` counts NULL judgments as not
    matching; ``with_percent`` adds ``percent = 100 * value / count``.
    """
    matched = F.col(f"m{reason_index}")
    value = matched if skip_nulls else F.when(F.col("n_null") == 0, matched)
    out = summary.select("yearqtr", value.alias("value"), F.col("n").alias("count"),
                         F.lit(name).alias("kpi_name"))
    if with_percent:
        out = out.withColumn("percent", F.try_divide(F.lit(100.0) * F.col("value"), F.col("count")))
    return out


# ---------------------------------------------------------------------------------------------
# 6-6 Units demolished
# ---------------------------------------------------------------------------------------------

def units_demolished(demolitions_raw: DataFrame) -> DataFrame:
    """Units demolished per quarter of the demolition start (NULL quarter kept; all-NULL -> 0)."""
    typed = type_demolitions(demolitions_raw)
    return (typed.groupBy(quarter_label("demolition_start").alias("yearqtr"))
            .agg(sum_or_zero("units").alias("value"))
            .withColumn("kpi_name", F.lit(NAME_UNITS_DEMOLISHED)))


# ---------------------------------------------------------------------------------------------
# 6-7 Owner compliance
# ---------------------------------------------------------------------------------------------

def monthly_compliance_counts(hearings: DataFrame,
                              fragments: list[str] = COMPLIANCE_FRAGMENTS) -> DataFrame:
    """Hearings whose judgment contains a compliance fragment, per month (undated dropped)."""
    kept = hearings.where(matches_any("status", fragments) & F.col("event_at").isNotNull())
    return kept.groupBy(month_start("event_at").alias("month")).agg(
        F.count(F.lit(1)).alias("compliance"))


def owner_compliance_measure(hearings: DataFrame, lien_waivers: DataFrame,
                             how: str = "inner") -> DataFrame:
    monthly = monthly_compliance_counts(hearings)
    series = typed_monthly_series(lien_waivers)
    return (add_monthly_series(monthly, series, "compliance", "amount", how)
            .withColumn("kpi_name", F.lit(NAME_OWNER_COMPLIANCE)))


# ---------------------------------------------------------------------------------------------
# 19-1 Days to approve
# ---------------------------------------------------------------------------------------------

def days_to_approve(records: DataFrame) -> DataFrame:
    """Mean days to approve (one decimal, halves to even) per quarter of issue, with tags."""
    agg = records.groupBy(quarter_label("issuedate").alias("yearqtr")).agg(
        F.bround(F.avg("daystoapprove"), 1).alias("value"), F.count(F.lit(1)).alias("count"))
    tags = [F.lit(APPROVAL_TAGS[k]).alias(k) for k in ("dept", "measure_number", "index", "org")]
    return agg.select(*tags, F.lit(NAME_DAYS_TO_APPROVE).alias("measure_name"),
                      "yearqtr", "value", "count")


def staff_approval_records(permits: DataFrame, permit_grid: DataFrame, permit_events: DataFrame,
                           permit_meetings: DataFrame) -> DataFrame:
    return approved_records(dataset_staff_permits(permits, permit_grid, permit_events,
                                                  permit_meetings))


# ---------------------------------------------------------------------------------------------
# 19-2 Voluntary compliance
# ---------------------------------------------------------------------------------------------

NAME_VOLUNTARY_COMPLIANCE = "Percent of closed enforcement cases closed due to voluntary compliance"
VOLUNTARY_TAGS = {"dept": "19", "measure_number": "2", "index": "19-2",
                  "org": "historic_district_landmarks_commission"}
# The department whose closed cases count, and the closing reason of those brought into compliance.
HISTORIC_DEPARTMENT = "HDLC"
VOLUNTARY_REASON = "VOLUNTARY COMPLIANCE"


def voluntary_compliance(cases: DataFrame, case_closures: DataFrame) -> DataFrame:
    """Share of closed historic-district cases that were closed for voluntary compliance.

    A case counts as closed while it has a live closure by the department that was not reopened;
    the latest such closure gives its reason and, as the period, the quarter of closing (NULL when
    undated). Reasons are compared without regard to case and spacing. ``value`` is the percent,
    ``count`` the closed cases.
    """
    standing = case_closures.where((F.col("is_deleted") == 0) & F.col("reopened_at").isNull()
                                   & equals_ci("department", HISTORIC_DEPARTMENT))
    latest = latest_per_group(standing, "case_id", "closed_at", "closure_id", ["closed_at", "reason"])
    rows = latest.join(cases.where(F.col("is_deleted") == 0).select("case_id"), "case_id", "left_semi")
    agg = rows.groupBy(quarter_label("closed_at").alias("yearqtr")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(canonical_label("reason") == VOLUNTARY_REASON).alias("_voluntary"))
    tags = [F.lit(VOLUNTARY_TAGS[k]).alias(k) for k in ("dept", "measure_number", "index", "org")]
    return agg.select(*tags, F.lit(NAME_VOLUNTARY_COMPLIANCE).alias("measure_name"), "yearqtr",
                      (F.lit(100.0) * F.col("_voluntary") / F.col("count")).alias("value"),
                      "count")


__all__ = [
    "days_to_first_inspection", "first_inspection_ages", "monthly_inspection_counts",
    "inspections_measure", "initial_hearing_summary", "initial_hearings_measure", "reset_measure",
    "units_demolished", "monthly_compliance_counts", "owner_compliance_measure", "days_to_approve",
    "staff_approval_records", "voluntary_compliance", "typed_monthly_series",
    "hearings_of_reported_cases",
]
