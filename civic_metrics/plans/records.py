"""The records behind every published measure value, so that each number can be traced.

Per index and quarter the published value is the mean amount of its records for measures 6-1 and
19-1, else their sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import at_midnight, days_between, month_start, quarter_label
from civic_metrics.functions.text import matches_any
from civic_metrics.operators.events import flag_initial
from civic_metrics.plans import enforcement, measures, permits
from civic_metrics.sources.monthly import type_monthly_series
from civic_metrics.sources.open_data import type_demolitions


def _records(rows: DataFrame, index: str, source: str, record: str, at: str, amount: Column) -> DataFrame:
    return rows.select(F.lit(index).alias("index"), quarter_label(at).alias("yearqtr"), F.lit(source).alias("source"),
                       F.col(record).cast("string").alias("record_id"), amount.cast("double").alias("amount"))


def _with_series(counted: DataFrame, at: str, series: DataFrame, index: str, source: str) -> list[DataFrame]:
    """Counted events and the hand-kept series, both only for months that have the other."""
    dated = counted.withColumn("month", month_start(at))
    typed = type_monthly_series(series)
    return [_records(dated.join(typed.select("month"), "month", "left_semi"), index, "case_events", "event_id", at, F.lit(1)),
            _records(typed.join(dated.select("month").distinct(), "month", "left_semi"), index, source, "month", "month",
                     F.col("amount"))]


def measure_records(tables, start, as_of) -> DataFrame:
    """One row for each measure and record it counts: ``index, yearqtr, source, record_id, amount``."""
    t = tables
    first = measures.first_inspection_ages(t.cases, t.inspections, start, as_of)
    inspected = enforcement.spawned_inspections(t.cases, t.inspections, t.case_events).where(
        (F.col("inspected_at") >= at_midnight(start)) & (F.col("inspected_at") <= at_midnight(as_of)))
    hearings = enforcement.hearings_of_reported_cases(t.cases, t.case_grid, t.case_events, t.event_types)
    initial = flag_initial(hearings, "case_id", "event_at").where("is_initial")
    complied = hearings.where(matches_any("status", measures.COMPLIANCE_FRAGMENTS) & F.col("event_at").isNotNull())
    approved = permits.staff_issues(t.permits, t.permit_grid, t.permit_events, t.permit_meetings).withColumn(
        "days", days_between("filed_at", "issue_date")).where("days >= 0")
    judged = [_records(initial, index, "case_events", "event_id", "event_at", (F.col("status") == reason).cast("int"))
              for index, reason in (("6-4", measures.RESET_NOTICE), ("6-5", measures.RESET_REINSPECTION))]
    return reduce(DataFrame.unionByName, [
        _records(first, "6-1", "inspections", "inspection_id", "inspected_at", F.col("age")),
        *_with_series(inspected, "inspected_at", t.demo_inspections, "6-2", "demo_inspections"),
        _records(initial, "6-3", "case_events", "event_id", "event_at", F.lit(1)), *judged,
        _records(type_demolitions(t.demolitions), "6-6", "demolitions", "record_id", "demolition_start", F.col("units")),
        *_with_series(complied, "event_at", t.lien_waivers, "6-7", "lien_waivers"),
        _records(approved, "19-1", "permit_events", "permit_event_id", "issue_date", F.col("days"))])
