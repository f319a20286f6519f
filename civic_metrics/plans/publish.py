"""All measures in one published layout, and the reports derived from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civic_metrics.functions.periods import quarter_label_ordinal
from civic_metrics.plans import enforcement, measures
from civic_metrics.schemas import MEASURE_TABLE
from civic_metrics.session import checkpoint_dir
from civic_metrics.sources.versions import read_partitions, replace_partitions, update_partitions

# Department and organisation of the code-enforcement measures (numbered 1 to 7 in this order).
ENFORCEMENT_DEPT = "6"
ENFORCEMENT_ORG = "code_enforcement"
MEASURE_COLUMNS = [f.name for f in MEASURE_TABLE.fields]
# Measures whose value is a count, so that trailing totals are meaningful.
COUNT_MEASURES = ["6-2", "6-3", "6-6", "6-7"]


def _tag(df: DataFrame, number: int) -> DataFrame:
    count = F.col("count") if "count" in df.columns else F.lit(None)
    return df.select(
        F.lit(ENFORCEMENT_DEPT).alias("dept"), F.lit(str(number)).alias("measure_number"),
        F.lit(f"{ENFORCEMENT_DEPT}-{number}").alias("index"), F.lit(ENFORCEMENT_ORG).alias("org"),
        F.col("kpi_name").alias("measure_name"), "yearqtr",
        F.col("value").cast("double").alias("value"), count.cast("bigint").alias("count"))


def measure_table(tables, start, as_of, approval_records: DataFrame) -> DataFrame:
    """Union of the eight measures, row for row, in the published layout.

    The hearing inputs of measures 6-3 to 6-5 come from one summary, so the plan computes it once
    and reuses its exchange.
    """
    t = tables
    hearings = enforcement.hearings_of_reported_cases(t.cases, t.case_grid, t.case_events,
                                                      t.event_types)
    summary = measures.initial_hearing_summary(hearings)
    enforcement_measures = [
        measures.days_to_first_inspection(t.cases, t.inspections, start, as_of),
        measures.inspections_measure(t.cases, t.inspections, t.case_events, t.demo_inspections,
                                     start, as_of),
        measures.initial_hearings_measure(summary),
        measures.reset_measure(summary, 0, measures.NAME_RESET_NOTICE),
        measures.reset_measure(summary, 1, measures.NAME_RESET_REINSPECTION),
        measures.units_demolished(t.demolitions),
        measures.owner_compliance_measure(hearings, t.lien_waivers),
    ]
    parts = [_tag(df, i + 1) for i, df in enumerate(enforcement_measures)]
    parts.append(measures.days_to_approve(approval_records).select(
        *[F.col(c) for c in MEASURE_COLUMNS[:6]], F.col("value").cast("double"),
        F.col("count").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def with_voluntary_compliance(table: DataFrame, cases: DataFrame, case_closures: DataFrame) -> DataFrame:
    """The eight measures of ``table`` and the voluntary-compliance measure, in the same layout."""
    return table.unionByName(measures.voluntary_compliance(cases, case_closures))


def read_measure_table(spark: SparkSession, path: str) -> DataFrame:
    """The published table as the last complete run left it."""
    return read_partitions(spark, path, MEASURE_TABLE, "index")


def in_report_order(table: DataFrame) -> DataFrame:
    """Rows by index, then quarter, undated rows last."""
    return table.orderBy("index", F.col("yearqtr").asc_nulls_last())


def publish(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Write the measure table partitioned by ``index``, in place of any earlier one.

    The table is small and computed once. Readers see the earlier table until the new one is
    complete, whenever a run is stopped; an index without rows is gone with the switch.
    """
    checkpoint_dir(spark)
    replace_partitions(spark, path, table.checkpoint(), "index", keep={})
    return read_measure_table(spark, path)


def refresh(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Merge freshly computed measures into the published table keyed by (index, yearqtr).

    Only indexes with a row added, removed or changed are written; the files of the others stay part
    of the table. Rerunning after a stop finds the same difference and gives the same table.
    """
    checkpoint_dir(spark)
    update_partitions(spark, path, current.checkpoint(), "index")  # a few hundred rows, compared and then written
    return read_measure_table(spark, path)


def quarter_change(table: DataFrame) -> DataFrame:
    """Each dated row's value beside the same index's value one calendar quarter earlier."""
    dated = table.where(F.col("yearqtr").isNotNull()).withColumn(
        "_q", quarter_label_ordinal("yearqtr"))
    # At most one row per index and quarter, so the frame holds the previous quarter or nothing.
    quarter_before = Window.partitionBy("index").orderBy("_q").rangeBetween(-1, -1)
    return dated.withColumn("previous", F.max("value").over(quarter_before)).select(
        "index", "yearqtr", "value", "previous", (F.col("value") - F.col("previous")).alias("change"))


def trailing_year(table: DataFrame, indexes: list[str] = COUNT_MEASURES) -> DataFrame:
    """Trailing four-quarter count of rows and sum of non-NULL values for count-type measures.

    The window is partitioned by index over at most one row per quarter, so it stays small.
    """
    dated = table.where(F.col("yearqtr").isNotNull() & F.col("index").isin(indexes)).withColumn(
        "_q", quarter_label_ordinal("yearqtr"))
    w = Window.partitionBy("index").orderBy("_q").rangeBetween(-3, 0)
    return dated.select(
        "index", "yearqtr", F.count(F.lit(1)).over(w).cast("int").alias("quarters"),
        F.coalesce(F.sum("value").over(w), F.lit(0.0)).alias("trailing"))
