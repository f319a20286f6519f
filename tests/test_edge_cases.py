"""The eight measures on hand-built rows that each exercise one rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civic_metrics.plans import measures, publish
from civic_metrics.plans.enforcement import hearing_records, hearings_of_reported_cases
from tests.edge_rows import AS_OF, EXPECTED, START, build_tables


@pytest.fixture(scope="module")
def tables(spark):
    return build_tables(spark)


@pytest.fixture(scope="module")
def measure_rows(tables):
    records = measures.staff_approval_records(tables.permits, tables.permit_grid,
                                              tables.permit_events, tables.permit_meetings)
    table = publish.measure_table(tables, START, AS_OF, records)
    return {(r["index"], r["yearqtr"]): (r["value"], r["count"]) for r in table.collect()}


def test_every_expected_cell(measure_rows):
    assert measure_rows == EXPECTED


def test_half_rounds_to_even(measure_rows):
    # 9 days over 4 rows is 2.25; rounding half up would give 2.3.
    assert measure_rows[("19-1", "2015 Q1")] == (2.2, 4)


def test_tied_hearings_are_both_initial(tables):
    rows = hearing_records(tables.cases, tables.case_grid, tables.case_events,
                           tables.event_types).where(F.col("case_id") == 2).collect()
    history = {r["event_id"]: r["casehistory"] for r in rows}
    assert history == {203: "Initial Hearing", 204: "Initial Hearing", 205: "Reset Hearing"}


def test_previous_hearing_and_wait(tables):
    rows = {r["event_id"]: r for r in hearing_records(
        tables.cases, tables.case_grid, tables.case_events, tables.event_types).collect()}
    assert rows[202]["lasthearingstat"] == "Reset: Insufficient Notice"
    assert rows[202]["daystohearing"] == 28
    # The undated hearing is never a predecessor, and has none itself.
    assert rows[212]["casehistory"] == "Initial Hearing"
    assert rows[209]["lasthearing"] is None
    # A case without a summary row has no hearing records.
    assert 210 not in rows


def test_full_join_variant_keeps_one_sided_months(tables):
    full = measures.inspections_measure(tables.cases, tables.inspections, tables.case_events,
                                        tables.demo_inspections, START, AS_OF, how="full")
    got = {r["yearqtr"]: r["value"] for r in full.collect()}
    # May adds its 7 demolition inspections; February 2016 keeps its one inspection.
    assert got == {"2015 Q1": 36, "2015 Q2": 15, "2016 Q1": 1}


def test_reset_options(tables):
    hearings = hearings_of_reported_cases(tables.cases, tables.case_grid, tables.case_events,
                                          tables.event_types)
    summary = measures.initial_hearing_summary(hearings)
    skipped = {r["yearqtr"]: (r["value"], r["count"], r["percent"]) for r in measures.reset_measure(
        summary, 0, "x", skip_nulls=True, with_percent=True).collect()}
    assert skipped["2015 Q2"] == (1, 3, 100.0 / 3)
    assert skipped[None] == (0, 1, 0.0)


def test_case_sensitive_permit_texts(tables):
    from civic_metrics.plans.permits import dataset_staff_permits

    default = dataset_staff_permits(tables.permits, tables.permit_grid, tables.permit_events,
                                    tables.permit_meetings)
    exact = dataset_staff_permits(tables.permits, tables.permit_grid, tables.permit_events,
                                  tables.permit_meetings, case_sensitive=True)
    # The lower-case division of permit 10 only matches when case is ignored.
    assert {r["num"] for r in default.collect()} - {r["num"] for r in exact.collect()} == {10}
