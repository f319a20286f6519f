"""Incremental jobs with Structured Streaming.

Each job reads an event extract as a file stream, keeps its state in the streaming checkpoint and
writes to tables under the output root, so a restarted run neither loses nor repeats rows. Runs
use ``availableNow`` triggers: everything that has arrived is processed in bounded micro-batches
and the query stops; schedule the job again to pick up new files. Each job returns its final
table as a batch DataFrame.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_metrics.functions.periods import at_midnight, month_start, quarter_label
from civic_metrics.functions.text import TEST_PATTERN_DOLLAR_SUFFIX, equals_ci
from civic_metrics.operators.events import earliest_time_groups
from civic_metrics.plans.enforcement import (
    HEARING_TYPE, SPAWNED_BY_INSPECTION, completed_inspections, reported_cases)
from civic_metrics.plans.measures import NAME_INITIAL_HEARINGS
from civic_metrics.plans.permits import HISTORIC_DIVISION, ISSUED_EVENT
from civic_metrics.reporting import reporting_window
from civic_metrics.schemas import CASE_EVENTS, PERMIT_EVENTS
from civic_metrics.session import checkpoint_dir, output_path
from civic_metrics.sources.sinks import write_table
from civic_metrics.sources.tables import Tables, is_directory, read_or_empty, table_path
from civic_metrics.sources.versions import read_partitions, update_partitions

# Spark ignores files this much older than the newest one seen; its default of 7 days loses late files.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, directory: str, schema, glob: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet extracts under ``directory`` (files matching ``glob``).

    A file counts however old its modification time is: extracts can be copied in long after they
    were made. Each path is read once, so new rows must arrive in files with new names.
    """
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
              .option("maxFileAge", MAX_FILE_AGE))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)


# Session setting for the default number of files per micro-batch.
FILES_PER_TRIGGER_CONF = "civic_metrics.stream.files_per_trigger"


def _source(spark, folder, table, schema, events_dir, files_per_trigger) -> DataFrame:
    """The event stream: a landing folder when given, else the extract's table (a folder of
    part files, or a single file in the extract folder)."""
    if files_per_trigger is None:
        configured = spark.conf.get(FILES_PER_TRIGGER_CONF, None)
        files_per_trigger = int(configured) if configured else None
    if events_dir:
        return read_stream(spark, events_dir, schema, "*.parquet", files_per_trigger)
    path = table_path(folder, table)
    if is_directory(spark, path):
        return read_stream(spark, path, schema, "*.parquet", files_per_trigger)
    return read_stream(spark, folder, schema, f"{table}.parquet", files_per_trigger)


# Version of the checkpointed state layouts; a new layout starts new checkpoints and tables
# instead of failing on old ones.
STATE_LAYOUT = "v3"


def _stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Folder holding one job's checkpoint and tables, distinct per source location."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return output_path(spark, "streams", f"{name}-{STATE_LAYOUT}-{tag}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------------------------
# Case events: de-duplicated ingest
# ---------------------------------------------------------------------------------------------

def stream_case_event_ingest(spark: SparkSession, folder: str, events_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct case event once to the events table.

    Repeated deliveries are dropped by a streaming de-duplication on ``event_id`` whose state
    lives in the checkpoint, so repeats in later batches or after a restart are dropped too. The
    file sink commits each batch exactly once.
    """
    home = _stream_home(spark, "case_event_ingest", events_dir or folder)
    events = _source(spark, folder, "case_events", CASE_EVENTS, events_dir, files_per_trigger)
    table = posixpath.join(home, "events")
    writer = (events.dropDuplicates(["event_id"]).writeStream.format("parquet")
              .option("path", table).outputMode("append"))
    _run(writer, posixpath.join(home, "checkpoint"))
    return read_or_empty(spark, table, CASE_EVENTS)


# ---------------------------------------------------------------------------------------------
# Counts that are completed with the reference tables of the moment
# ---------------------------------------------------------------------------------------------

def _counted(spark: SparkSession, home: str, events: DataFrame, event_id: str, keys: list[str]) -> DataFrame:
    """Distinct events per ``keys``, over everything that has arrived: columns ``keys`` and ``events``.

    A streaming aggregation without a watermark keeps the counts, so late events of any age are
    counted. Each batch writes the counts it changed to a table partitioned by batch id, so a
    replayed batch overwrites its own rows. Counts only grow: the largest one of a key is current.
    """
    table = posixpath.join(home, "counts")
    counts = (events.select(event_id, *keys).dropDuplicates([event_id])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("events")))

    def record(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id)), table, partition_by=["batch_id"])

    _run(counts.writeStream.outputMode("update").foreachBatch(record), posixpath.join(home, "checkpoint"))
    schema = T.StructType([*counts.schema.fields, T.StructField("batch_id", T.LongType())])
    return read_or_empty(spark, table, schema).groupBy(*keys).agg(F.max("events").alias("events"))


def _monthly_table(spark: SparkSession, home: str, rows: DataFrame) -> DataFrame:
    """Bring the job's monthly table up to date, writing only months that changed."""
    table = posixpath.join(home, "monthly")
    checkpoint_dir(spark)
    update_partitions(spark, table, rows.checkpoint(), "month")
    return read_partitions(spark, table, rows.schema, "month")


def stream_monthly_inspections(spark: SparkSession, folder: str, start=None, as_of=None,
                               events_dir: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Keep inspection-spawned event counts per month current as events arrive.

    The stream counts events per inspection. Each run then joins these counts with the completed
    inspections of reported cases as they stand, so an event may arrive before its inspection, and
    an inspection that changes later takes its events along.
    """
    start, as_of = reporting_window(spark, start, as_of)
    t = Tables(spark, folder)
    events = _source(spark, folder, "case_events", CASE_EVENTS, events_dir, files_per_trigger)
    spawned = events.where((F.col("is_deleted") == 0) & (F.col("spawn_type") == SPAWNED_BY_INSPECTION)
                           & F.col("spawn_id").isNotNull())
    home = _stream_home(spark, "monthly_inspections", events_dir or folder)
    counts = _counted(spark, home, spawned, "event_id", ["spawn_id"])
    inspected = (completed_inspections(t.inspections)
                 .where((F.col("inspected_at") >= at_midnight(start)) & (F.col("inspected_at") <= at_midnight(as_of)))
                 .join(reported_cases(t.cases, test_pattern=TEST_PATTERN_DOLLAR_SUFFIX).select("case_id"),
                       "case_id", "left_semi")
                 .select(F.col("inspection_id").alias("spawn_id"), "inspected_at"))
    monthly = counts.join(inspected, "spawn_id").groupBy(month_start("inspected_at").alias("month")).agg(
        F.sum("events").alias("inspections"))
    return _monthly_table(spark, posixpath.join(home, f"{start}-{as_of}"), monthly)


def stream_initial_hearings(spark: SparkSession, folder: str, events_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Maintain initial hearings per quarter while hearings arrive in any order.

    The stream counts hearings per case and time. The measure takes the earliest time of each
    eligible case from these counts, so a late earlier hearing turns others into resets.
    """
    t = Tables(spark, folder)
    events = _source(spark, folder, "case_events", CASE_EVENTS, events_dir, files_per_trigger)
    hearing_types = t.event_types.where(F.col("type") == HEARING_TYPE).select("event_type_id")
    hearings = (events.where((F.col("is_deleted") == 0) & (F.col("is_complete") == 1))
                .join(hearing_types, "event_type_id", "left_semi"))
    home = _stream_home(spark, "initial_hearings", events_dir or folder)
    counts = _counted(spark, home, hearings, "event_id", ["case_id", "event_at"])
    eligible = (reported_cases(t.cases).select("case_id")
                .join(t.case_grid.select("case_id"), "case_id", "left_semi"))
    initial = earliest_time_groups(counts, "case_id", "event_at", {"hearings": F.max("events")})
    return (initial.join(eligible, "case_id", "left_semi")
            .groupBy(quarter_label("event_at").alias("yearqtr")).agg(F.sum("hearings").alias("value"))
            .withColumn("kpi_name", F.lit(NAME_INITIAL_HEARINGS)))


def stream_permit_issuance(spark: SparkSession, folder: str, events_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Issue events and distinct issued permits per month, kept current as events arrive.

    The stream counts issue events per month and permit, whatever the permit's division; each run
    picks the historic-district permits as they stand.
    """
    t = Tables(spark, folder)
    events = _source(spark, folder, "permit_events", PERMIT_EVENTS, events_dir, files_per_trigger)
    issued = (events.where((F.col("is_deleted") == 0) & (F.col("is_complete") == 1)
                           & equals_ci("event_name", ISSUED_EVENT) & F.col("event_at").isNotNull())
              .withColumn("month", month_start("event_at")))
    home = _stream_home(spark, "permit_issuance", events_dir or folder)
    counts = _counted(spark, home, issued, "permit_event_id", ["month", "permit_id"])
    historic = t.permit_grid.where(equals_ci("division", HISTORIC_DIVISION)).select("permit_id")
    monthly = counts.join(historic, "permit_id", "left_semi").groupBy("month").agg(
        F.sum("events").alias("issued_events"), F.count(F.lit(1)).alias("permits"))
    return _monthly_table(spark, home, monthly)


__all__ = ["read_stream", "stream_case_event_ingest", "stream_monthly_inspections",
           "stream_initial_hearings", "stream_permit_issuance"]
