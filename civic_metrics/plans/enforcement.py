"""Record-level code-enforcement datasets: first inspections, inspection events, hearings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date, days_between, time_of_day
from civic_metrics.functions.text import TEST_PATTERN, TEST_PATTERN_DOLLAR_SUFFIX, not_test_record
from civic_metrics.operators.dedupe import drop_repeats
from civic_metrics.operators.events import first_per_group, with_previous
from civic_metrics.operators.joins import join_spread
from civic_metrics.operators.ordering import number_in_order

# The division whose cases are reported, and the event-type class that marks a hearing.
REPORTED_DIVISION = 3
HEARING_TYPE = 3
# Spawn type linking an event to the inspection that spawned it.
SPAWNED_BY_INSPECTION = 1


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.where(F.col("is_deleted") == 0)


def reported_cases(cases: DataFrame, division: int | None = REPORTED_DIVISION,
                   test_pattern: str | None = None) -> DataFrame:
    """Live cases of the reported division, optionally without test records.

    With a ``test_pattern`` a NULL description also drops the case, as the database's
    ``NOT LIKE`` does.
    """
    out = live(cases)
    if division is not None:
        out = out.where(F.col("division_id") == division)
    if test_pattern is not None:
        out = out.where(not_test_record("descr", test_pattern))
    return out


def completed_inspections(inspections: DataFrame) -> DataFrame:
    """Live inspections that took place."""
    return live(inspections).where(F.col("is_complete") == 1)


def hearing_events(case_events: DataFrame, event_types: DataFrame,
                   hearing_type: int = HEARING_TYPE, distinct: bool = True) -> DataFrame:
    """Live, complete events whose type marks a hearing (all cases), exact repeats once.

    With ``distinct=False`` repeats are kept, for consumers that are insensitive to them.
    """
    types = (
        event_types.where(F.col("type") == hearing_type).select("event_type_id"))
    events = (live(case_events).where(F.col("is_complete") == 1)
              .join(types, "event_type_id", "left_semi"))
    return drop_repeats(events, "event_id") if distinct else events


def first_inspections(cases: DataFrame, inspections: DataFrame, division: int | None = REPORTED_DIVISION,
                      test_pattern: str | None = TEST_PATTERN) -> DataFrame:
    """Reported cases with their earliest live, complete inspection (undated ones first).

    Cases without such an inspection drop out. Columns: ``case_id, division_id, filed_at,
    inspected_at, inspection_id, case_number, location, is_closed, age`` where ``age`` counts
    midnights from filing to the inspection.
    """
    firsts = first_per_group(completed_inspections(inspections), "case_id", "inspected_at",
                             "inspection_id", ["inspection_id", "inspected_at"])
    picked = reported_cases(cases, division, test_pattern).select(
        "case_id", "division_id", "filed_at", "case_number", "location", "is_closed")
    return (picked.join(firsts, "case_id")
            .withColumn("age", days_between("filed_at", "inspected_at")))


def dataset_first_inspections(cases: DataFrame, inspections: DataFrame) -> DataFrame:
    """Record-level first inspections in the reference column layout."""
    return first_inspections(cases, inspections).select(
        as_date("inspected_at").alias("inspection.completed"),
        as_date("filed_at").alias("case.established"),
        F.col("case_number").alias("numstring"),
        "location",
        F.col("is_closed").alias("isclosed"),
        F.col("age").alias("ageindays"))


def spawned_inspections(cases: DataFrame, inspections: DataFrame, case_events: DataFrame,
                        test_pattern: str = TEST_PATTERN_DOLLAR_SUFFIX) -> DataFrame:
    """Completed inspections of reported cases joined to each live event they spawned."""
    spawned = drop_repeats(
        live(case_events).where(F.col("spawn_type") == SPAWNED_BY_INSPECTION)
        .select("event_id", "spawn_id", "event_name"), "event_id")
    insp = completed_inspections(inspections).select("inspection_id", "case_id", "inspected_at")
    picked = reported_cases(cases, REPORTED_DIVISION, test_pattern).select(
        "case_id", "case_number", "location")
    linked = insp.join(spawned, insp.inspection_id == spawned.spawn_id)
    return linked.join(picked, "case_id")


def inspection_events(cases: DataFrame, inspections: DataFrame, case_events: DataFrame) -> DataFrame:
    """Completed inspections of reported cases, once per live event they spawned.

    An inspection with two spawned events appears twice; the event need not be complete.
    Columns: ``numstring, location, d_insp, eventname``.
    """
    return spawned_inspections(cases, inspections, case_events).select(
        F.col("case_number").alias("numstring"), "location",
        F.col("inspected_at").alias("d_insp"), F.col("event_name").alias("eventname"))


def hearings_of_reported_cases(cases: DataFrame, case_grid: DataFrame, case_events: DataFrame,
                               event_types: DataFrame, distinct: bool = True) -> DataFrame:
    """Hearings of live reported cases that have a case summary row, exact repeats once.

    Columns: ``event_id, case_id, event_at, status``. No test-record filter applies to hearings.
    """
    eligible = (reported_cases(cases).select("case_id")
                .join(case_grid.select("case_id"), "case_id", "left_semi"))
    hearings = hearing_events(case_events, event_types, distinct=distinct).select(
        "event_id", "case_id", "event_at", "status")
    return join_spread(hearings, eligible, "case_id", "event_id", "left_semi",
                       population=hearing_events(case_events, event_types, distinct=False))


def hearing_list(cases: DataFrame, case_grid: DataFrame, case_events: DataFrame,
                 event_types: DataFrame) -> DataFrame:
    """Hearings of reported cases as the department receives them, in case-number order.

    Within a case undated hearings come first, then the earliest; ``position`` counts from 1.
    """
    details = (reported_cases(cases).select("case_id", "case_number", "location")
               .join(case_grid.select("case_id"), "case_id", "left_semi"))
    hearings = join_spread(hearing_events(case_events, event_types).select("event_id", "case_id", "event_at", "status"),
                           details, "case_id", "event_id",
                           population=hearing_events(case_events, event_types, distinct=False))
    rows = hearings.select("event_id", F.col("case_number").alias("casenumber"),
                           F.col("location").alias("streetaddress"), F.col("event_at").alias("hearing_at"),
                           F.col("status").alias("judgment"))
    ordered = number_in_order(rows, "casenumber", F.col("hearing_at").asc_nulls_first(), "event_id")
    return ordered.select("position", *rows.columns)


def hearing_records(cases: DataFrame, case_grid: DataFrame, case_events: DataFrame,
                    event_types: DataFrame) -> DataFrame:
    """Every hearing of a reported case with its previous hearing and case details.

    The previous hearing is the latest hearing of the same case strictly earlier in time; a
    hearing without one is an initial hearing. Keeps ``case_id``, ``event_id`` and ``event_at``
    beside the published columns for downstream analyses.
    """
    hearings = hearing_events(case_events, event_types).select(
        "event_id", "case_id", "event_at", "status")
    # Predecessors are found among the same hearings; repeats need no removal on that side.
    history = hearing_events(case_events, event_types, distinct=False)
    sequenced = with_previous(hearings, "case_id", "event_at", "event_id", ["status"],
                              history=history)
    case_cols = reported_cases(cases).select(
        "case_id", "is_closed", "case_number", "location", "created_at", "x", "y")
    grid = case_grid.select("case_id", "init_inspection_at", "init_inspection_status",
                            "first_inspection_at", "council_district")
    # Other cases' hearings drop out here, where each hearing meets the details of its case.
    rows = join_spread(sequenced, case_cols.join(grid, "case_id"), "case_id", "event_id",
                       population=history)
    start = F.coalesce("prev_event_at", "first_inspection_at", "created_at")
    return rows.select(
        "case_id", "event_id", "event_at",
        F.when(F.col("is_closed") == 0, "Open").otherwise("Closed").alias("o/c"),
        F.col("case_number").alias("casenumber"),
        F.col("location").alias("streetaddress"),
        F.when(F.col("prev_event_at").isNull(), "Initial Hearing")
        .otherwise("Reset Hearing").alias("casehistory"),
        as_date("event_at").alias("hearingdate"),
        time_of_day("event_at").alias("hearingtime"),
        F.col("status").alias("judgment"),
        as_date("created_at").alias("caseestablished"),
        as_date("init_inspection_at").alias("inspected"),
        F.col("init_inspection_status").alias("inspectionresult"),
        as_date("prev_event_at").alias("lasthearing"),
        F.col("prev_status").alias("lasthearingstat"),
        days_between(start, "event_at").alias("daystohearing"),
        F.col("council_district").alias("councildistrict"),
        "x", "y")


HEARING_COLUMNS = ["o/c", "casenumber", "streetaddress", "casehistory", "hearingdate",
                   "hearingtime", "judgment", "caseestablished", "inspected", "inspectionresult",
                   "lasthearing", "lasthearingstat", "daystohearing", "councildistrict", "x", "y"]


def dataset_hearings(cases: DataFrame, case_grid: DataFrame, case_events: DataFrame,
                     event_types: DataFrame) -> DataFrame:
    """Record-level hearings in the published 16-column layout."""
    return hearing_records(cases, case_grid, case_events, event_types).select(
        *[F.col(f"`{c}`") for c in HEARING_COLUMNS])
