"""Physical plans: no nested-loop or Cartesian joins, no Python in batch jobs, pushed-down scans,
and every window either partitioned or over a bounded number of rows."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from civic_metrics import jobs

BATCH_JOBS = [
    "kpi_days_to_first_inspection", "kpi_inspections", "kpi_initial_hearings", "kpi_reset_notice",
    "kpi_units_demolished", "kpi_owner_compliance", "kpi_days_to_approve", "dataset_hearings",
    "dataset_staff_permits", "previous_hearing_asof", "hearing_is_initial", "case_timeline",
    "latest_hearing_per_case", "permit_exclusion_breakdown", "first_inspection_age_median",
    "measures_quarter_change", "measures_trailing_year", "hearing_calendar_load",
    "case_backlog_history", "case_closing_times", "workflow_bottlenecks", "hearing_readiness",
    "cases_around_demolitions",
]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_forbidden_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # Windows run per partition key; the only unpartitioned one numbers a top-k of 20 rows.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip() or name == "hearing_calendar_load", f"{name} has an unpartitioned window"


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = jobs.kpi_days_to_first_inspection(spark, os.path.join(data_dir, "sf0.001"))
    text = _formatted(df)
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "cases.parquet" in block]
    assert scans, text
    scan = scans[0]
    assert "EqualTo(is_deleted,0)" in scan and "EqualTo(division_id,3)" in scan
    read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
    assert "x:double" not in read_schema and "created_at" not in read_schema


def test_previous_hearing_does_not_window_whole_cases(spark, data_dir):
    """The strict previous-hearing lookup partitions its windows by (case, range), never by case
    alone over raw rows, so one case with a huge history is split across tasks."""
    df = jobs.previous_hearing_asof(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and any("_range" in w for w in windows)
