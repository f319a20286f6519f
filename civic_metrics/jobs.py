"""Job entry points: each takes ``(spark, folder)`` where ``folder`` holds the source tables.

The reporting window comes from keyword arguments, else from the session settings
``civic_metrics.start`` and ``civic_metrics.as_of``, else from the defaults in
``civic_metrics.reporting`` (the extract's reporting date). Jobs that write do so under ``session.output_root(spark)`` and return a DataFrame
over what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from civic_metrics import reporting
from civic_metrics.operators.dedupe import count_copies
from civic_metrics.plans import (
    analyses, case_flow, enforcement, measures, permits, places, publish, quality, risk)
from civic_metrics.plans.forecast import measure_forecast as forecast
from civic_metrics.plans.ingest import monthly_series, snapshot_tables
from civic_metrics.plans.records import measure_records
from civic_metrics.schemas import (
    DEMOLITIONS, ENFORCEMENT_TABLES, MEASURE_SOURCES, PERMIT_TABLES, SOURCE_TABLES)
from civic_metrics.session import checkpoint_dir, output_path
from civic_metrics.sources.jdbc import read_jdbc_table
from civic_metrics.sources.monthly import load_monthly_files
from civic_metrics.sources.open_data import type_demolitions
from civic_metrics.sources.sinks import export_records_csv, read_records_csv, write_table
from civic_metrics.sources.tables import Tables, read_table, table_path
from civic_metrics.sources.versions import read_partitions, replace_partitions
from civic_metrics.streaming.jobs import (
    stream_case_event_ingest, stream_initial_hearings, stream_monthly_inspections,
    stream_permit_issuance)

DEFAULT_START = reporting.DEFAULT_START
DEFAULT_AS_OF = reporting.DEFAULT_AS_OF
window = reporting.reporting_window


# ---------------------------------------------------------------------------------------------
# Record-level datasets
# ---------------------------------------------------------------------------------------------

def dataset_first_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Reported non-test cases with their first completed inspection and its age in days: the rows
    behind measure 6-1."""
    t = Tables(spark, folder)
    return enforcement.dataset_first_inspections(t.cases, t.inspections)


def dataset_inspection_events(spark: SparkSession, folder: str) -> DataFrame:
    """Completed inspections of reported cases, once per live event they spawned: the rows behind
    measure 6-2."""
    t = Tables(spark, folder)
    return enforcement.inspection_events(t.cases, t.inspections, t.case_events)


def dataset_hearings(spark: SparkSession, folder: str) -> DataFrame:
    """Hearings of reported cases with their previous hearing, wait and case details: the rows
    behind measures 6-3 to 6-5 and 6-7."""
    t = Tables(spark, folder)
    return enforcement.dataset_hearings(t.cases, t.case_grid, t.case_events, t.event_types)


def dataset_staff_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Historic-district permits approved by staff, once per issue event: the rows behind measure
    19-1."""
    t = Tables(spark, folder)
    return permits.dataset_staff_permits(t.permits, t.permit_grid, t.permit_events,
                                         t.permit_meetings)


# ---------------------------------------------------------------------------------------------
# The eight measures
# ---------------------------------------------------------------------------------------------

def kpi_days_to_first_inspection(spark: SparkSession, folder: str, start=None,
                                 as_of=None) -> DataFrame:
    """Measure 6-1: mean days from filing to the first completed inspection, per quarter of the
    inspection."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return measures.days_to_first_inspection(t.cases, t.inspections, start, as_of)


def kpi_inspections(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Measure 6-2: inspections per quarter, monthly counts plus hand-kept demolition inspections
    for months on both sides."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return measures.inspections_measure(t.cases, t.inspections, t.case_events,
                                        t.demo_inspections, start, as_of)


def kpi_inspections_all_months(spark: SparkSession, folder: str, start=None,
                               as_of=None) -> DataFrame:
    """Measure 6-2 keeping months present on one side only, the missing side counting zero."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return measures.inspections_measure(t.cases, t.inspections, t.case_events,
                                        t.demo_inspections, start, as_of, how="full")


def _hearings(t: Tables) -> DataFrame:
    return enforcement.hearings_of_reported_cases(t.cases, t.case_grid, t.case_events,
                                                  t.event_types)


def _initial_summary(t: Tables) -> DataFrame:
    return measures.initial_hearing_summary(_hearings(t))


def kpi_initial_hearings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-3: initial hearings of reported cases per quarter of the hearing."""
    return measures.initial_hearings_measure(_initial_summary(Tables(spark, folder)))


def kpi_reset_notice(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-4: initial hearings reset for insufficient notice, beside all initial hearings, per
    quarter."""
    return measures.reset_measure(_initial_summary(Tables(spark, folder)), 0,
                                  measures.NAME_RESET_NOTICE)


def kpi_reset_reinspection(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-5: initial hearings reset because the property was not re-inspected, beside all
    initial hearings."""
    return measures.reset_measure(_initial_summary(Tables(spark, folder)), 1,
                                  measures.NAME_RESET_REINSPECTION)


def kpi_units_demolished(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-6: units demolished per quarter of the demolition start, from the published list."""
    return measures.units_demolished(Tables(spark, folder).demolitions)


def kpi_owner_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-7: compliance judgments per month plus approved lien waivers, per quarter, months
    on both sides."""
    t = Tables(spark, folder)
    return measures.owner_compliance_measure(_hearings(t), t.lien_waivers)


def kpi_owner_compliance_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 6-7 keeping months present on one side only, the missing side counting zero."""
    t = Tables(spark, folder)
    return measures.owner_compliance_measure(_hearings(t), t.lien_waivers, how="full")


def kpi_days_to_approve(spark: SparkSession, folder: str, as_of=None,
                        export: bool = True) -> DataFrame:
    """The approval measure; also exports its cleaned records as the dated CSV."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    records = measures.staff_approval_records(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)
    if export:
        export_records_csv(records, output_path(spark, f"{measures.APPROVAL_TAGS['index']}_{as_of}"))
    return measures.days_to_approve(records)


# ---------------------------------------------------------------------------------------------
# Monthly building blocks and variants
# ---------------------------------------------------------------------------------------------

def monthly_inspection_counts(spark: SparkSession, folder: str, start=None,
                              as_of=None) -> DataFrame:
    """Inspection-spawned events of reported cases per month inside the reporting window."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return measures.monthly_inspection_counts(t.cases, t.inspections, t.case_events, start, as_of)


def monthly_compliance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hearings of reported cases judged compliant or abated, per month."""
    return measures.monthly_compliance_counts(_hearings(Tables(spark, folder)))


def kpi_reset_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of initial hearings per quarter judged with each reset reason, as true percentages."""
    return analyses.reset_percent(_initial_summary(Tables(spark, folder)), measures.RESET_REASONS)


# ---------------------------------------------------------------------------------------------
# Code-enforcement analyses
# ---------------------------------------------------------------------------------------------

def first_inspection_age_by_division(spark: SparkSession, folder: str, start=None,
                                     as_of=None) -> DataFrame:
    """Days to first inspection per division and quarter, to compare divisions with the reported
    one."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return analyses.first_inspection_age_by_division(t.cases, t.inspections, start, as_of)


def first_inspection_age_quantiles(spark: SparkSession, folder: str, start=None,
                                   as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of days to first inspection per quarter, beside the
    mean."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return analyses.first_inspection_age_quantiles(t.cases, t.inspections, start, as_of)


def first_inspection_age_median(spark: SparkSession, folder: str, start=None,
                                as_of=None) -> DataFrame:
    """Exact median days to first inspection per quarter."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return analyses.first_inspection_age_median(t.cases, t.inspections, start, as_of)


def first_inspection_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Every case with its earliest live completed inspection, or none."""
    t = Tables(spark, folder)
    return analyses.first_inspection_per_case(t.cases, t.inspections)


def inspections_per_case_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of reported cases per count of completed inspections."""
    t = Tables(spark, folder)
    return analyses.inspections_per_case_distribution(t.cases, t.inspections)


def open_case_backlog(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Open reported cases at the reporting date by quarter filed and age band."""
    _, as_of = window(spark, None, as_of)
    return analyses.open_case_backlog(Tables(spark, folder).cases, as_of)


def case_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per live case: filing, first inspection, hearings and event counts."""
    t = Tables(spark, folder)
    return analyses.case_timeline(t.cases, t.inspections, t.case_events, t.event_types)


def top_locations_by_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty addresses with the most live cases, for repeat-property follow-up."""
    return analyses.top_locations_by_cases(Tables(spark, folder).cases)


def inspection_result_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of the initial inspection of reported cases per quarter, from the case summary."""
    t = Tables(spark, folder)
    return analyses.inspection_result_mix(t.cases, t.case_grid)


def latest_hearing_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's most recent dated hearing, its judgment and the number of hearings."""
    t = Tables(spark, folder)
    return analyses.latest_hearing_per_case(t.case_events, t.event_types)


def previous_hearing_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every hearing with the latest strictly earlier hearing of its case."""
    t = Tables(spark, folder)
    return analyses.previous_hearing_asof(t.case_events, t.event_types)


def hearing_is_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Every hearing labelled initial or reset."""
    t = Tables(spark, folder)
    return analyses.hearing_is_initial(t.case_events, t.event_types)


def hearing_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days between consecutive hearings per year."""
    t = Tables(spark, folder)
    return analyses.hearing_gap_quantiles(t.case_events, t.event_types)


def _records(t: Tables) -> DataFrame:
    return enforcement.hearing_records(t.cases, t.case_grid, t.case_events, t.event_types)


def days_to_hearing_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest wait before hearings per quarter and hearing kind."""
    return analyses.days_to_hearing_by_quarter(_records(Tables(spark, folder)))


def hearings_by_council_district(spark: SparkSession, folder: str) -> DataFrame:
    """Initial and reset hearings per council district and quarter."""
    return analyses.hearings_by_council_district(_records(Tables(spark, folder)))


def approx_distinct_cases_at_hearing(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct cases at hearing per month, from mergeable sketches."""
    return analyses.approx_distinct_cases_at_hearing(_records(Tables(spark, folder)))


def reset_chain_per_case(spark: SparkSession, folder: str) -> DataFrame:
    """Per case brought to hearing: hearings, resets and first and last hearing dates."""
    return analyses.reset_chain_per_case(_records(Tables(spark, folder)))


def compliance_rate_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Share of hearings ending in compliance per council district and year."""
    return analyses.compliance_rate_by_district(_records(Tables(spark, folder)))


def hearing_calendar_load(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest hearing days, with the number of time slots used."""
    return analyses.hearing_calendar_load(_records(Tables(spark, folder)))


def hearing_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hearings per year and time of day."""
    return analyses.hearing_time_profile(_records(Tables(spark, folder)))


def days_filed_to_first_hearing(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days from filing to the first dated hearing, per quarter filed."""
    t = Tables(spark, folder)
    return analyses.days_filed_to_first_hearing(_hearings(t), t.cases)


def distinct_cases_at_hearing(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cases and initial hearings per quarter, counting properties rather than rows."""
    return analyses.distinct_cases_at_hearing(_initial_summary(Tables(spark, folder)))


def case_backlog_history(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Open cases and their mean age at every month end, per division, with reopened cases."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    return case_flow.case_backlog_history(t.cases, t.case_closures, start, as_of)


def case_closing_times(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Share of cases still open after each number of days, per division."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    return case_flow.case_closing_times(t.cases, t.case_closures, as_of)


def workflow_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Which workflow step follows which in reported cases, and the usual days between them."""
    t = Tables(spark, folder)
    return case_flow.workflow_bottlenecks(t.cases, t.case_events, t.event_types)


def hearing_readiness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Upcoming hearings with the notice and inspection since the case's last hearing."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    return case_flow.hearing_readiness(t.cases, t.case_events, t.event_types, t.inspections, as_of)


def relapse_after_closure(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """How often a property is in trouble again within a year of a closed case, per reason and year."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    checkpoint_dir(spark)
    properties = analyses.property_groups(spark, t.cases).checkpoint()
    return case_flow.relapse_after_closure(t.cases, t.case_closures, properties, as_of)


def blight_hotspots(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Areas where new cases lie close together and have at least doubled within a year."""
    _, as_of = window(spark, None, as_of)
    return places.blight_hotspots(Tables(spark, folder).cases, as_of)


def cases_around_demolitions(spark: SparkSession, folder: str) -> DataFrame:
    """New cases near each demolition in the year before and the year after it."""
    t = Tables(spark, folder)
    return places.cases_around_demolitions(t.demolitions, t.cases)


# ---------------------------------------------------------------------------------------------
# Permit analyses
# ---------------------------------------------------------------------------------------------

def permits_without_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """Permits never reviewed in a live meeting and never returned for revision."""
    t = Tables(spark, folder)
    return permits.permits_without_meetings(t.permits, t.permit_events, t.permit_meetings)


def permit_days_to_approve_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Staff-approval turnaround per permit type and quarter of issue, with its spread."""
    return permits.permit_days_to_approve_by_type(dataset_staff_permits(spark, folder))


def permit_exclusion_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Historic-district permits by the first approval rule they fail, to explain measure 19-1."""
    t = Tables(spark, folder)
    return permits.permit_exclusion_breakdown(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)


def staff_approval_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of issued historic-district permits approved by staff, per quarter of issue."""
    t = Tables(spark, folder)
    return permits.staff_approval_share(t.permits, t.permit_grid, t.permit_events,
                                        t.permit_meetings)


def permit_expiry_backlog(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Open historic-district permits past their expiry at the reporting date, per quarter of
    expiry."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    return permits.permit_expiry_backlog(t.permits, t.permit_grid, as_of)


# ---------------------------------------------------------------------------------------------
# Source checks
# ---------------------------------------------------------------------------------------------

def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known defects in each source table, to judge a run before publishing."""
    t = Tables(spark, folder)
    return quality.data_quality_summary(t.cases, t.inspections, t.case_events, t.event_types,
                                        t.case_grid, t.permits, t.permit_grid, t.permit_events)


def test_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Test records by marker variant and table, and how many are live."""
    t = Tables(spark, folder)
    return quality.test_record_audit(t.cases, t.permits)


def judgment_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hearing judgment texts with their canonical form and whether variants of it exist."""
    t = Tables(spark, folder)
    return quality.judgment_label_audit(t.case_events, t.event_types)


# ---------------------------------------------------------------------------------------------
# Jobs that write
# ---------------------------------------------------------------------------------------------

def _out(spark: SparkSession, *parts: str) -> str:
    return output_path(spark, *parts)


def export_staff_permits_csv(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Export the cleaned staff-approved permit records to ``19-1_<as_of>`` and read them back."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    records = measures.staff_approval_records(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)
    target = _out(spark, f"{measures.APPROVAL_TAGS['index']}_{as_of}")
    export_records_csv(records, target)
    return read_records_csv(spark, target, records.schema)


def export_hearings_csv(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Export the hearings of reported cases to ``hearings_<as_of>``, in case-number order, and read
    them back."""
    _, as_of = window(spark, None, as_of)
    t = Tables(spark, folder)
    rows = enforcement.hearing_list(t.cases, t.case_grid, t.case_events, t.event_types)
    target = _out(spark, f"hearings_{as_of}")
    export_records_csv(rows, target)
    return read_records_csv(spark, target, rows.schema)


def publish_measures(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Compute all measures, publish them partitioned by index, export the approval records."""
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    records = measures.staff_approval_records(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)
    export_records_csv(records, _out(spark, f"{measures.APPROVAL_TAGS['index']}_{as_of}"))
    table = publish.measure_table(t, start, as_of, records)
    return publish.publish(spark, table, _out(spark, "measures"))


def publish_measure_records(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Publish the records behind every measure value, separated by index, in place of earlier ones."""
    start, as_of = window(spark, start, as_of)
    checkpoint_dir(spark)
    rows = measure_records(Tables(spark, folder), start, as_of).checkpoint()
    target = _out(spark, "measure_records")
    replace_partitions(spark, target, rows, "index", keep={})
    return read_partitions(spark, target, rows.schema, "index")


def refresh_measures_incremental(spark: SparkSession, folder: str, start=None,
                                 as_of=None) -> DataFrame:
    """Bring the published measure table up to date, rewriting only indexes that changed."""
    return publish.refresh(spark, _measure_rows(spark, folder, start, as_of),
                           _out(spark, "measures"))


def _measure_rows(spark: SparkSession, folder: str, start, as_of) -> DataFrame:
    start, as_of = window(spark, start, as_of)
    t = Tables(spark, folder)
    records = measures.staff_approval_records(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)
    return publish.measure_table(t, start, as_of, records)


def measures_quarter_change(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Quarter-over-quarter change of every published measure value."""
    return publish.quarter_change(_measure_rows(spark, folder, start, as_of))


def measures_trailing_year(spark: SparkSession, folder: str, start=None, as_of=None) -> DataFrame:
    """Trailing four-quarter totals of the count-type measures."""
    return publish.trailing_year(_measure_rows(spark, folder, start, as_of))


def dedupe_case_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the case-event extract without exact repeats (with a copy count) and read it back."""
    target = _out(spark, "case_events_deduplicated")
    write_table(count_copies(Tables(spark, folder).case_events), target)
    return spark.read.parquet(target)


def dedupe_permit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the permit-event extract without exact repeats (with a copy count) and read it back."""
    target = _out(spark, "permit_events_deduplicated")
    write_table(count_copies(Tables(spark, folder).permit_events), target)
    return spark.read.parquet(target)


def quarantine_case_events(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct case events into the validated table and the quarantine table."""


    t = Tables(spark, folder)
    classified = quality.classify_case_events(t.case_events, t.cases, t.inspections,
                                              t.event_types).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(classified.where("reason IS NULL").drop("reason"),
                    _out(spark, "case_events_validated"))
        write_table(classified.where("reason IS NOT NULL").select(
            *t.case_events.columns, "reason"), _out(spark, "case_events_quarantined"))
    finally:
        classified.unpersist()
    return spark.read.parquet(_out(spark, "case_events_quarantined")).select("event_id", "reason")


def ingest_demolitions(spark: SparkSession, folder: str) -> DataFrame:
    """Type the published demolition list and write it as a table."""
    target = _out(spark, "demolitions_typed")
    write_table(type_demolitions(Tables(spark, folder).demolitions), target)
    return spark.read.schema(DEMOLITIONS).parquet(target)


def ingest_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Both hand-kept monthly series with names and types set by position."""
    series = monthly_series(read_table(spark, folder, "demo_inspections"),
                            read_table(spark, folder, "lien_waivers"))
    checkpoint_dir(spark)
    return series.checkpoint()  # types every value now, so that a malformed one fails the load


def load_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files ``demo_inspections.csv`` and ``lien_waivers.csv`` of a folder, as the departments
    keep them, into one table; a single bad row fails the load."""
    return load_monthly_files(spark, {name: f"{folder.rstrip('/')}/{name}.csv" for name in
                                      ("demo_inspections", "lien_waivers")}, _out(spark, "monthly_series"))


def _snapshot(spark: SparkSession, folder: str, names: list[str], jdbc_url: str | None,
              num_partitions: int | None, jdbc_properties: dict[str, str] | None,
              table_names: dict[str, str] | None) -> DataFrame:
    if jdbc_url:
        def read(name):
            return read_jdbc_table(spark, jdbc_url, (table_names or {}).get(name, name), SOURCE_TABLES[name][1],
                                   num_partitions, jdbc_properties)
    else:
        def read(name):
            return spark.read.parquet(table_path(folder, name))
    return snapshot_tables(spark, read, names, _out(spark, "snapshots"))


def ingest_enforcement_snapshot(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                                num_partitions: int | None = None, jdbc_properties: dict[str, str] | None = None,
                                table_names: dict[str, str] | None = None) -> DataFrame:
    """Snapshot the code-enforcement tables (from ``jdbc_url`` when given, else from ``folder``).

    ``jdbc_properties`` holds the login, ``table_names`` the tables' names in the database where
    they differ from ours.
    """
    return _snapshot(spark, folder, ENFORCEMENT_TABLES, jdbc_url, num_partitions, jdbc_properties, table_names)


def ingest_permit_snapshot(spark: SparkSession, folder: str, jdbc_url: str | None = None,
                           num_partitions: int | None = None, jdbc_properties: dict[str, str] | None = None,
                           table_names: dict[str, str] | None = None) -> DataFrame:
    """Snapshot the historic-district permit tables, like ``ingest_enforcement_snapshot``."""
    return _snapshot(spark, folder, PERMIT_TABLES, jdbc_url, num_partitions, jdbc_properties, table_names)


def publish_measures_with_voluntary_compliance(
        spark: SparkSession, folder: str, start=None, as_of=None, jdbc_url: str | None = None,
        jdbc_properties: dict[str, str] | None = None, table_names: dict[str, str] | None = None) -> DataFrame:
    """Publish all nine measures and write them as a report, with the approval records beside it.

    With ``jdbc_url`` all source tables are first copied from the database, so every measure sees
    the same rows and each table is read once. The report, ``measures_<as_of>``, is a CSV export in
    order of index and quarter, undated rows last.
    """
    start, as_of = window(spark, start, as_of)
    if jdbc_url:
        _snapshot(spark, folder, MEASURE_SOURCES, jdbc_url, None, jdbc_properties, table_names)
        folder = _out(spark, "snapshots")
    t = Tables(spark, folder)
    records = measures.staff_approval_records(t.permits, t.permit_grid, t.permit_events,
                                              t.permit_meetings)
    export_records_csv(records, _out(spark, f"{measures.APPROVAL_TAGS['index']}_{as_of}"))
    table = publish.with_voluntary_compliance(publish.measure_table(t, start, as_of, records), t.cases,
                                              t.case_closures)
    published = publish.publish(spark, table, _out(spark, "all_measures"))
    export_records_csv(publish.in_report_order(published), _out(spark, f"measures_{as_of}"))
    return published


def property_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group live cases into properties linked by address or coordinates."""
    return analyses.property_groups(spark, Tables(spark, folder).cases)


def kpi_voluntary_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure 19-2: percent of closed historic-district cases that their owners brought into
    compliance, per quarter of closing."""
    t = Tables(spark, folder)
    return measures.voluntary_compliance(t.cases, t.case_closures)


def measure_forecast(spark: SparkSession, folder: str, start=None, as_of=None,
                     horizon: int = 4) -> DataFrame:
    """Linear-trend forecast of every published measure for the next quarters."""
    _, as_of = window(spark, None, as_of)
    return forecast(_measure_rows(spark, folder, start, as_of), horizon, as_of)


def hearing_reset_risk_model(spark: SparkSession, folder: str, as_of=None,
                             cutoff=None) -> DataFrame:
    """Reset risk of initial hearings from the year before ``as_of``, learnt from earlier ones."""
    _, as_of = window(spark, None, as_of)
    cutoff = cutoff or (as_of - dt.timedelta(days=365))
    t = Tables(spark, folder)

    # Fitting passes over the features several times; a reliable checkpoint computes them once
    # and cuts the lineage, so a lost executor re-reads files instead of re-running the joins.
    checkpoint_dir(spark)
    features = risk.hearing_features(_records(t), t.cases, t.inspections, t.hearing_dockets).checkpoint()
    return risk.reset_risk(features, cutoff)


def demolitions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Demolitions and units demolished per month and program."""
    return analyses.demolitions_by_month(Tables(spark, folder).demolitions)
