"""Checks of the source extracts, run before measures are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.periods import as_date
from civic_metrics.functions.text import TEST_MARKER, TEST_PATTERN, canonical_label
from civic_metrics.operators.dedupe import drop_repeats
from civic_metrics.operators.joins import join_spread
from civic_metrics.plans.enforcement import HEARING_TYPE, SPAWNED_BY_INSPECTION, live


def _check_rows(table: str, df: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    """One aggregation per table: each named condition counted over its rows."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(f"stack({len(checks)}, {stack}) AS (check, count)").select(
        F.lit(table).alias("table_name"), "check", F.col("count").cast("bigint"))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first of each exact repeat."""
    return df.groupBy(key).agg((F.count(F.lit(1)) - 1).alias("extra")).agg(
        F.coalesce(F.sum("extra"), F.lit(0)).alias("count"))


def data_quality_summary(cases, inspections, case_events, event_types, case_grid, permits,
                         permit_grid, permit_events) -> DataFrame:
    """Rows affected by each known defect, one row per table and check.

    The checks of one table are conditional counts in a single aggregation; repeated rows are
    those beyond the first copy of an exact repeat.
    """
    test = F.coalesce(F.col("descr").ilike(TEST_PATTERN), F.lit(False))
    parts = [_check_rows("cases", cases, {
        "null_descr": F.col("descr").isNull(),
        "test_record": test,
        "null_filed_at": F.col("filed_at").isNull(),
        "deleted": F.col("is_deleted") == 1,
    })]
    filed = cases.select("case_id", F.col("filed_at").alias("_filed"))
    parts.append(_check_rows("inspections", inspections.join(filed, "case_id", "left"), {
        "before_filing": F.coalesce(as_date("inspected_at") < as_date("_filed"), F.lit(False)),
        "undated": F.col("inspected_at").isNull(),
        "incomplete": F.col("is_complete") == 0,
    }))
    hearing_types = (event_types.where(F.col("type") == HEARING_TYPE).select(
        "event_type_id", F.lit(True).alias("_hearing")))
    typed_events = case_events.join(hearing_types, "event_type_id", "left")
    is_hearing = F.coalesce("_hearing", F.lit(False))
    parts.append(_check_rows("case_events", typed_events, {
        "undated_hearing": is_hearing & F.col("event_at").isNull(),
        "null_status_hearing": is_hearing & F.col("status").isNull(),
    }))
    parts.append(_repeated(case_events, "event_id").select(
        F.lit("case_events").alias("table_name"), F.lit("repeated").alias("check"),
        F.col("count").cast("bigint")))
    missing = live(cases).join(case_grid.select("case_id"), "case_id", "left_anti").agg(
        F.count(F.lit(1)).alias("count"))
    parts.append(missing.select(F.lit("case_grid").alias("table_name"),
                                F.lit("missing").alias("check"), F.col("count").cast("bigint")))
    parts.append(_check_rows("permits", permits, {"test_record": test}))
    parts.append(_check_rows("permit_grid", permit_grid, {
        "issue_before_filing": F.coalesce(as_date("issue_date") < as_date("filing_date"),
                                          F.lit(False)),
    }))
    parts.append(_repeated(permit_events, "permit_event_id").select(
        F.lit("permit_events").alias("table_name"), F.lit("repeated").alias("check"),
        F.col("count").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def classify_case_events(case_events, cases, inspections, event_types) -> DataFrame:
    """Distinct case events with ``reason`` = the first broken rule, or NULL for clean rows.

    Reference checks are left joins on the referenced keys (NULL keys never match).
    """
    events = drop_repeats(case_events, "event_id")
    known_cases = cases.select("case_id", F.lit(True).alias("_case_ok")).dropDuplicates(["case_id"])
    known_types = (event_types.select(
        "event_type_id", F.lit(True).alias("_type_ok")).dropDuplicates(["event_type_id"]))
    known_insp = inspections.select(
        F.col("inspection_id").alias("spawn_id"), F.lit(True).alias("_spawn_ok")
    ).dropDuplicates(["spawn_id"])
    joined = join_spread(events, known_cases, "case_id", "event_id", "left", population=case_events)
    joined = join_spread(joined, known_insp, "spawn_id", "event_id", "left", population=case_events)
    joined = joined.join(known_types, "event_type_id", "left")

    def flag_ok(c):
        return F.coalesce(F.col(c).isin(0, 1), F.lit(False))

    reason = (F.when(F.col("_case_ok").isNull(), "unknown_case")
              .when(F.col("_type_ok").isNull(), "unknown_type")
              .when((F.col("spawn_type") == SPAWNED_BY_INSPECTION) & F.col("_spawn_ok").isNull(),
                    "bad_spawn")
              .when(~(flag_ok("is_complete") & flag_ok("is_deleted")), "bad_flag"))
    return joined.select(*case_events.columns, reason.alias("reason"))


def test_record_audit(cases, permits) -> DataFrame:
    """Test records (``###TEST###`` in any case) per table and marker variant, with live ones."""

    def audit(df: DataFrame, table: str) -> DataFrame:
        marked = df.where(F.col("descr").ilike(TEST_PATTERN))
        variant = (F.when(F.col("descr").ilike("%###TEST###$"), "suffix_dollar")
                   .when(F.col("descr").contains(TEST_MARKER), "exact")
                   .otherwise("other_case"))
        return marked.groupBy(F.lit(table).alias("table_name"), variant.alias("variant")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_deleted") == 0).alias("live"))
    return audit(cases, "cases").unionByName(audit(permits, "permits"))


def judgment_label_audit(case_events, event_types) -> DataFrame:
    """Distinct hearing judgments with their canonical form and whether another stored text
    shares it.
    """
    hearing_types = (
        event_types.where(F.col("type") == HEARING_TYPE).select("event_type_id"))
    hearings = drop_repeats(case_events.join(hearing_types, "event_type_id", "left_semi"),
                            "event_id").where(F.col("status").isNotNull())
    per_status = hearings.groupBy("status").agg(F.count(F.lit(1)).alias("hearings")).withColumn(
        "canonical", canonical_label("status"))
    shared = per_status.groupBy("canonical").agg(F.count(F.lit(1)).alias("_forms"))
    return per_status.join(shared, "canonical").select(
        "status", "canonical", "hearings", (F.col("_forms") > 1).alias("variant"))
