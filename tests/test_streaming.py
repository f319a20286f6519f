"""Streaming jobs: any order, repeated deliveries, restarts and late rows give the batch result."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from civic_metrics import jobs
from tests.compare import normalise


def _split(spark, folder: str, table: str, target: str, parts: int, seed: int) -> None:
    """Write the table as ``parts`` files in shuffled order, each also repeating some rows."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        chunk = shuffled.where(F.col("_part") == p).drop("_part")
        repeats = shuffled.where(F.col("_part") == (p + 1) % parts).drop("_part").sample(
            fraction=0.2, seed=seed + p)
        chunk.unionByName(repeats).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(target, f"part{p}"))
        # Stream sources read files directly under the folder.
        for name in os.listdir(os.path.join(target, f"part{p}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(target, f"part{p}", name),
                           os.path.join(target, f"batch-{p:03d}.parquet"))


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def stream_spark(spark, tmp_path):
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "out"))
    return spark


@pytest.mark.parametrize("job, batch_job, table", [
    (jobs.stream_case_event_ingest, None, "case_events"),
    (jobs.stream_monthly_inspections, jobs.monthly_inspection_counts, "case_events"),
    (jobs.stream_initial_hearings, jobs.kpi_initial_hearings, "case_events"),
    (jobs.stream_permit_issuance, None, "permit_events"),
])
def test_stream_equals_batch(stream_spark, data_dir, tmp_path, job, batch_job, table):
    spark = stream_spark
    folder = os.path.join(data_dir, "odd")
    landing = tmp_path / "landing"
    landing.mkdir()
    _split(spark, folder, table, str(landing), parts=4, seed=7)
    first = _rows(job(spark, folder, events_dir=str(landing), files_per_trigger=1))
    # A second run restarts from the checkpoint and must not change the table.
    again = _rows(job(spark, folder, events_dir=str(landing), files_per_trigger=1))
    assert first == again
    if batch_job is not None:
        assert first == _rows(batch_job(spark, folder))
    if job is jobs.stream_case_event_ingest:
        distinct = spark.read.parquet(os.path.join(folder, "case_events.parquet")).distinct()
        assert first == _rows(distinct)


def test_late_earlier_hearing_turns_initial_into_reset(stream_spark, data_dir, tmp_path):
    spark = stream_spark
    folder = os.path.join(data_dir, "sf0.001")
    events = spark.read.parquet(os.path.join(folder, "case_events.parquet"))
    types = spark.read.parquet(os.path.join(folder, "event_types.parquet")).where("type = 3")
    hearings = events.join(types.select("event_type_id"), "event_type_id", "left_semi")
    # Hold back each case's earliest hearing and deliver it last.
    earliest = hearings.where("event_at IS NOT NULL AND is_deleted = 0 AND is_complete = 1") \
        .groupBy("case_id").agg(F.min("event_at").alias("event_at"))
    late = events.join(earliest, ["case_id", "event_at"], "left_semi")
    early = events.join(late.select("event_id"), "event_id", "left_anti")
    landing = tmp_path / "landing"
    for i, part in enumerate([early, late]):
        part.select(*events.columns).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
    landing.mkdir()
    for i in range(2):
        for name in os.listdir(tmp_path / f"p{i}"):
            if name.endswith(".parquet"):
                os.replace(tmp_path / f"p{i}" / name, landing / f"batch-{i}.parquet")
    streamed = _rows(jobs.stream_initial_hearings(spark, folder, events_dir=str(landing),
                                                  files_per_trigger=1))
    assert streamed == _rows(jobs.kpi_initial_hearings(spark, folder))


@pytest.mark.parametrize("job, table", [
    (jobs.stream_case_event_ingest, "case_events"),
    (jobs.stream_initial_hearings, "case_events"),
    (jobs.stream_permit_issuance, "permit_events"),
])
def test_restart_after_new_files_arrive(stream_spark, data_dir, tmp_path, job, table):
    """Files arriving between runs are picked up once; repeats of earlier rows stay dropped."""
    spark = stream_spark
    folder = os.path.join(data_dir, "odd")
    staged = tmp_path / "staged"
    staged.mkdir()
    _split(spark, folder, table, str(staged), parts=3, seed=11)
    landing = tmp_path / "landing"
    landing.mkdir()
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    os.replace(staged / names[0], landing / names[0])
    job(spark, folder, events_dir=str(landing)).collect()
    for name in names[1:]:
        os.replace(staged / name, landing / name)
    final = _rows(job(spark, folder, events_dir=str(landing)))
    # The same files in one fresh run give the same table.
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "fresh"))
    assert final == _rows(job(spark, folder, events_dir=str(landing)))
    if job is jobs.stream_case_event_ingest:
        distinct = spark.read.parquet(os.path.join(folder, "case_events.parquet")).distinct()
        assert final == _rows(distinct)
    elif job is jobs.stream_initial_hearings:
        assert final == _rows(jobs.kpi_initial_hearings(spark, folder))


def test_files_per_trigger_from_session(stream_spark, data_dir, tmp_path):
    spark = stream_spark
    folder = os.path.join(data_dir, "sf0.001")
    landing = tmp_path / "landing"
    landing.mkdir()
    _split(spark, folder, "case_events", str(landing), parts=3, seed=3)
    spark.conf.set("civic_metrics.stream.files_per_trigger", "1")
    try:
        got = _rows(jobs.stream_initial_hearings(spark, folder, events_dir=str(landing)))
    finally:
        spark.conf.unset("civic_metrics.stream.files_per_trigger")
    checkpoint_root = tmp_path / "out" / "streams"
    home = [d for d in os.listdir(checkpoint_root) if d.startswith("initial_hearings")][0]
    # One committed micro-batch per file.
    commits = [n for n in os.listdir(checkpoint_root / home / "checkpoint" / "commits")
               if not n.startswith(".")]
    assert len(commits) == 3
    assert got == _rows(jobs.kpi_initial_hearings(spark, folder))


def _deliver(part, scratch, target, days_old: int = 0) -> None:
    """Write ``part`` as one file ``target`` that was last changed ``days_old`` days ago."""
    part.coalesce(1).write.parquet(str(scratch))
    name = next(n for n in os.listdir(scratch) if n.endswith(".parquet"))
    os.replace(scratch / name, target)
    changed = time.time() - days_old * 86_400
    os.utime(target, (changed, changed))


def test_late_file_with_an_old_date_counts(stream_spark, data_dir, tmp_path):
    """A file may be copied in long after it was made; another window starts from its own state."""
    spark = stream_spark
    folder = os.path.join(data_dir, "sf0.001")
    events = spark.read.parquet(os.path.join(folder, "case_events.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    _deliver(events.where("event_id % 2 = 0"), tmp_path / "even", landing / "new.parquet")
    jobs.stream_monthly_inspections(spark, folder, events_dir=str(landing)).collect()
    _deliver(events.where("event_id % 2 = 1"), tmp_path / "odd", landing / "old.parquet", days_old=40)
    streamed = _rows(jobs.stream_monthly_inspections(spark, folder, events_dir=str(landing)))
    assert streamed == _rows(jobs.monthly_inspection_counts(spark, folder))
    shorter = _rows(jobs.stream_monthly_inspections(spark, folder, as_of="2013-12-31", events_dir=str(landing)))
    assert 0 < len(shorter) < len(streamed)


@pytest.mark.parametrize("job, batch_job, events, late_table", [
    (jobs.stream_monthly_inspections, jobs.monthly_inspection_counts, "case_events", "inspections"),
    (jobs.stream_permit_issuance, None, "permit_events", "permit_grid"),
])
def test_events_may_arrive_before_what_they_belong_to(stream_spark, data_dir, tmp_path, job, batch_job, events, late_table):
    """Half of the inspections, or of the permits' summary rows, are added after the first run."""
    spark = stream_spark
    folder, extract, landing = os.path.join(data_dir, "sf0.001"), tmp_path / "extract", tmp_path / "landing"
    extract.mkdir()
    landing.mkdir()
    for name in os.listdir(folder):
        os.symlink(os.path.join(folder, name), extract / name)
    os.symlink(os.path.join(folder, f"{events}.parquet"), landing / "all.parquet")
    os.unlink(extract / f"{late_table}.parquet")
    rows = spark.read.parquet(os.path.join(folder, f"{late_table}.parquet"))
    _deliver(rows.where(F.col(rows.columns[0]) % 2 == 0), tmp_path / "half", extract / f"{late_table}.parquet")
    first = _rows(job(spark, str(extract), events_dir=str(landing)))
    os.unlink(extract / f"{late_table}.parquet")
    os.symlink(os.path.join(folder, f"{late_table}.parquet"), extract / f"{late_table}.parquet")
    spark.catalog.clearCache()
    second = _rows(job(spark, str(extract), events_dir=str(landing)))
    assert sum(row[1] for row in first) < sum(row[1] for row in second)
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "fresh"))
    expected = batch_job(spark, folder) if batch_job else job(spark, folder)
    assert second == _rows(expected)
