"""Jobs that write: reruns replace, refreshes touch only what changed, splits are complete."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from civic_metrics import jobs, schemas
from civic_metrics.sources.versions import partitions
from civic_metrics.sources.open_data import read_published_demolitions, type_demolitions


@pytest.fixture()
def out_spark(spark, tmp_path):
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "out"))
    return spark


def _partition_files(spark, root: str) -> dict[str, float]:
    """The files that make up the published table, by index and name, with their times."""
    found = {}
    for index, run in partitions(spark, root).items():
        folder = os.path.join(root, "data", f"run={run}", f"index={index}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                found[f"index={index}/{run}/{name}"] = os.path.getmtime(os.path.join(folder, name))
    return found


def _copy_extract(src: str, dst: str) -> None:
    os.makedirs(dst)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(src, name), os.path.join(dst, name))


def test_publish_rerun_replaces_rows(out_spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    first = jobs.publish_measures(out_spark, folder).count()
    again = jobs.publish_measures(out_spark, folder)
    assert again.count() == first
    assert again.groupBy("index", "yearqtr").count().where("count > 1").count() == 0
    assert os.path.isdir(tmp_path / "out" / "19-1_2016-06-30")


def test_refresh_rewrites_only_changed_indexes(out_spark, data_dir, tmp_path):
    spark = out_spark
    extract = str(tmp_path / "extract")
    _copy_extract(os.path.join(data_dir, "sf0.001"), extract)
    published = jobs.publish_measures(spark, extract).collect()
    table = str(tmp_path / "out" / "measures")
    before = _partition_files(spark, table)
    # Demolitions feed only measure 6-6; drop one dated row with units.
    demo = spark.read.parquet(os.path.join(extract, "demolitions.parquet"))
    victim = type_demolitions(demo).where("demolition_start IS NOT NULL AND units > 0").first()
    changed = demo.where(F.col("record_id") != victim["record_id"])
    changed.coalesce(1).write.parquet(str(tmp_path / "demo_new"))
    new_file = [n for n in os.listdir(tmp_path / "demo_new") if n.endswith(".parquet")][0]
    shutil.copyfile(tmp_path / "demo_new" / new_file, os.path.join(extract, "demolitions.parquet"))
    refreshed = jobs.refresh_measures_incremental(spark, extract)
    after = _partition_files(spark, table)
    untouched = {k: v for k, v in before.items() if not k.startswith("index=6-6/")}
    assert all(after.get(k) == v for k, v in untouched.items())
    assert not any(k.startswith("index=6-6/") and after.get(k) == v for k, v in before.items())
    # The table now equals a fresh computation, and differs from before only in 6-6.
    fresh = {(r["index"], r["yearqtr"]): (r["value"], r["count"])
             for r in jobs._measure_rows(spark, extract, None, None).collect()}
    assert {(r["index"], r["yearqtr"]): (r["value"], r["count"]) for r in refreshed.collect()} == fresh
    old = {(r["index"], r["yearqtr"]): (r["value"], r["count"]) for r in published}
    assert {k for k in fresh if fresh[k] != old.get(k)} <= {k for k in fresh if k[0] == "6-6"}
    # Restarting the refresh changes nothing.
    assert _partition_files(spark, table) == after
    jobs.refresh_measures_incremental(spark, extract)
    assert _partition_files(spark, table) == after


def test_quarantine_split_is_complete(out_spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    quarantined = jobs.quarantine_case_events(out_spark, folder)
    clean = out_spark.read.parquet(str(tmp_path / "out" / "case_events_validated"))
    distinct = out_spark.read.parquet(os.path.join(folder, "case_events.parquet")).distinct()
    assert clean.count() + quarantined.count() == distinct.count()
    assert clean.join(quarantined, "event_id").count() == 0


def test_dedupe_table_counts_copies(out_spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    deduped = jobs.dedupe_case_events(out_spark, folder)
    raw = out_spark.read.parquet(os.path.join(folder, "case_events.parquet"))
    assert deduped.agg(F.sum("copies")).first()[0] == raw.count()
    assert deduped.count() == raw.distinct().count()


def test_published_demolition_pages(spark, tmp_path):
    # Made-up exported pages of the open-data list.
    csv_page = tmp_path / "page1.csv"
    csv_page.write_text("record_id,address,program,demolition_start,units,x,y\n"
                        "A1,1 Main St,Abatement,2015-03-31T00:00:00.000,2,1.5,2.5\n"
                        "A2,2 Main St,Voluntary,TBD,N/A,,\n")
    json_page = tmp_path / "page2.json"
    json_page.write_text('{"record_id": "B1", "demolition_start": "03/31/2015", "units": " 3"}\n')
    rows = type_demolitions(read_published_demolitions(spark, str(csv_page)).unionByName(
        read_published_demolitions(spark, str(json_page), fmt="json"))).collect()
    got = {r["record_id"]: (r["demolition_start"] is not None, r["units"]) for r in rows}
    assert got == {"A1": (True, 2), "A2": (False, None), "B1": (True, 3)}
    assert read_published_demolitions(spark, str(csv_page)).schema == schemas.DEMOLITIONS_RAW


def test_an_index_without_rows_disappears(out_spark, data_dir, tmp_path):
    extract = str(tmp_path / "extract")
    _copy_extract(os.path.join(data_dir, "sf0.001"), extract)
    for job in (jobs.publish_measures, jobs.refresh_measures_incremental):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", "demolitions.parquet"),
                        os.path.join(extract, "demolitions.parquet"))
        assert "6-6" in {r["index"] for r in jobs.publish_measures(out_spark, extract).collect()}
        empty = tmp_path / f"empty-{job.__name__}"
        out_spark.read.parquet(os.path.join(extract, "demolitions.parquet")).limit(0).coalesce(1).write.parquet(str(empty))
        part = next(n for n in os.listdir(empty) if n.endswith(".parquet"))
        shutil.copyfile(empty / part, os.path.join(extract, "demolitions.parquet"))
        left = {r["index"] for r in job(out_spark, extract).collect()}
        assert "6-6" not in left and "6-2" in left


def _rows(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


@pytest.mark.parametrize("stopped_at", ["data", "versions"])
def test_a_stopped_run_leaves_the_earlier_table(out_spark, data_dir, tmp_path, monkeypatch, stopped_at):
    """A run that dies while it writes the rows, or the list of them, changes nothing for readers."""
    from pyspark.sql import DataFrameWriter

    from civic_metrics.plans import publish

    spark, path = out_spark, str(tmp_path / "table")
    rows = [("6", "1", "6-1", "o", "m", "2015 Q1", 1.0, 1), ("6", "2", "6-2", "o", "m", None, 2.0, None)]
    first = spark.createDataFrame(rows, schemas.MEASURE_TABLE)
    later = spark.createDataFrame([("6", "3", "6-3", "o", "m", "2015 Q2", 3.0, None)], schemas.MEASURE_TABLE)
    assert _rows(publish.publish(spark, first, path)) == set(rows)
    write = {"data": DataFrameWriter.parquet, "versions": DataFrameWriter.json}[stopped_at]

    def dies(self, target, *args, **kwargs):
        if f"/{stopped_at}/" in target:  # some rows have arrived, but the job was not committed
            write(self, target, *args, **kwargs)
            os.remove(os.path.join(target, "_SUCCESS"))
            raise KeyboardInterrupt
        return write(self, target, *args, **kwargs)

    for job in (publish.publish, publish.refresh):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(DataFrameWriter, write.__name__, dies)
            job(spark, later, path)
        assert _rows(publish.read_measure_table(spark, path)) == set(rows)
    assert _rows(publish.refresh(spark, later, path)) == _rows(later)  # the restarted run
    assert _rows(publish.publish(spark, later.limit(0), path)) == set()
    assert _rows(publish.refresh(spark, first, path)) == set(rows)


def test_nine_measures_from_a_database(out_spark, data_dir, tmp_path):
    """The tables lie in an in-process database, under other names and behind a login."""
    folder = os.path.join(data_dir, "sf0.001")
    url = "jdbc:derby:memory:all_measures;create=true"
    login = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "user": "clerk", "password": "made-up"}
    names = {name: f"Extract_{name}" for name in schemas.MEASURE_SOURCES}
    for name, table in names.items():
        out_spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.jdbc(url, table, properties=login)
    from_files = _rows(jobs.publish_measures_with_voluntary_compliance(out_spark, folder))
    published = jobs.publish_measures_with_voluntary_compliance(
        out_spark, "", jdbc_url=url, jdbc_properties=login, table_names=names)
    assert _rows(published) == from_files and {row[2] for row in from_files} >= {"6-1", "19-1", "19-2"}
    report = sorted((tmp_path / "out" / "measures_2016-06-30").glob("*.csv"))
    order = [tuple(line.split(",")[2:3]) + (line.rstrip().split(",")[-3],)
             for name in report for line in name.read_text().splitlines()[1:]]
    assert len(order) == len(from_files)
    assert order == sorted(order, key=lambda row: (row[0], row[1] == "NA", row[1]))
