"""Declared schemas of the source tables.

Timestamps are wall-clock values without a time zone; 0/1 flags are INT; keys and counts BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "TS": T.TimestampNTZType(),
    "DATE": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


CASES = _schema(
    "case_id BIGINT, case_number STRING, location STRING, descr STRING, division_id INT, "
    "filed_at TS, created_at TS, is_closed INT, is_deleted INT, x DOUBLE, y DOUBLE")
INSPECTIONS = _schema(
    "inspection_id BIGINT, case_id BIGINT, inspection_type STRING, inspected_at TS, result STRING, "
    "is_complete INT, is_deleted INT")
CASE_EVENTS = _schema(
    "event_id BIGINT, case_id BIGINT, event_type_id INT, event_name STRING, event_at TS, "
    "status STRING, spawn_id BIGINT, spawn_type INT, is_complete INT, is_deleted INT")
EVENT_TYPES = _schema("event_type_id INT, event_name STRING, type INT")
CASE_GRID = _schema(
    "case_id BIGINT, init_inspection_at TS, init_inspection_status STRING, "
    "first_inspection_at TS, council_district STRING")
PERMITS = _schema(
    "permit_id BIGINT, num BIGINT, num_string STRING, ref_code STRING, code STRING, "
    "submittal_type INT, descr STRING, filed_at TS, expires_at TS, is_closed INT, is_deleted INT")
PERMIT_GRID = _schema(
    "permit_id BIGINT, division STRING, type STRING, filing_date TS, issue_date TS")
PERMIT_EVENTS = _schema(
    "permit_event_id BIGINT, permit_id BIGINT, event_name STRING, event_at TS, is_complete INT, "
    "is_deleted INT")
PERMIT_MEETINGS = _schema(
    "meeting_id BIGINT, permit_id BIGINT, meeting_type STRING, meeting_at TS, is_deleted INT")
DEMOLITIONS_RAW = _schema(
    "record_id STRING, address STRING, program STRING, demolition_start STRING, units STRING, "
    "x DOUBLE, y DOUBLE")
DEMOLITIONS = _schema(
    "record_id STRING, address STRING, program STRING, demolition_start TS, units INT, "
    "x DOUBLE, y DOUBLE")
CASE_CLOSURES = _schema(
    "closure_id BIGINT, case_id BIGINT, department STRING, closed_at TS, reason STRING, "
    "reopened_at TS, is_deleted INT")
HEARING_DOCKETS = _schema(
    "event_id BIGINT, notice_sent_at TS, notice_result STRING, reinspected_at TS, outcome STRING, "
    "reset_cause STRING")
DEMO_INSPECTIONS_RAW = _schema("month STRING, demo_inspections INT")
LIEN_WAIVERS_RAW = _schema("month STRING, approved_lien_waivers INT")
LOADED_SERIES = _schema("series STRING, month DATE, amount INT")

# Source tables by name, with the key column used to split parallel reads.
SOURCE_TABLES: dict[str, tuple[T.StructType, str]] = {
    "cases": (CASES, "case_id"),
    "inspections": (INSPECTIONS, "inspection_id"),
    "case_events": (CASE_EVENTS, "event_id"),
    "event_types": (EVENT_TYPES, "event_type_id"),
    "case_grid": (CASE_GRID, "case_id"),
    "permits": (PERMITS, "permit_id"),
    "permit_grid": (PERMIT_GRID, "permit_id"),
    "permit_events": (PERMIT_EVENTS, "permit_event_id"),
    "permit_meetings": (PERMIT_MEETINGS, "meeting_id"),
    "case_closures": (CASE_CLOSURES, "closure_id"),
    "hearing_dockets": (HEARING_DOCKETS, "event_id"),
    "demolitions": (DEMOLITIONS_RAW, "record_id"),
    "demo_inspections": (DEMO_INSPECTIONS_RAW, "month"),
    "lien_waivers": (LIEN_WAIVERS_RAW, "month"),
}

ENFORCEMENT_TABLES = ["cases", "inspections", "case_events", "event_types", "case_grid"]
MEASURE_SOURCES = ["cases", "inspections", "case_events", "event_types", "case_grid", "case_closures", "permits",
                   "permit_grid", "permit_events", "permit_meetings", "demolitions", "demo_inspections",
                   "lien_waivers"]
PERMIT_TABLES = ["permits", "permit_grid", "permit_events", "permit_meetings"]

# The common layout of published measures.
MEASURE_TABLE = _schema(
    "dept STRING, measure_number STRING, index STRING, org STRING, measure_name STRING, "
    "yearqtr STRING, value DOUBLE, count BIGINT")
