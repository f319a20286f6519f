"""Sources and sinks: JDBC snapshots, typed text inputs and CSV exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civic_metrics import jobs, schemas
from civic_metrics.sources.jdbc import SchemaMismatch, conform, read_jdbc_table
from civic_metrics.sources.monthly import type_monthly_series
from civic_metrics.sources.open_data import type_demolitions
from civic_metrics.sources.sinks import export_records_csv, read_records_csv

DERBY_URL = "jdbc:derby:memory:civic_sources;create=true"
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_snapshot_round_trip(spark, data_dir, tmp_path):
    """Tables copied through an in-process Derby database snapshot back unchanged."""
    folder = os.path.join(data_dir, "odd")
    for name in schemas.ENFORCEMENT_TABLES:
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.mode("overwrite").jdbc(
            DERBY_URL, name, properties=DERBY)
    split = read_jdbc_table(spark, DERBY_URL, "case_events", "event_id", 4, DERBY)
    assert split.rdd.getNumPartitions() == 4
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "out"))
    counts = {r["table_name"]: r["row_count"]
              for r in jobs.ingest_enforcement_snapshot(spark, folder, jdbc_url=DERBY_URL,
                                                        num_partitions=4).collect()}
    for name in schemas.ENFORCEMENT_TABLES:
        source = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        snapshot = spark.read.parquet(str(tmp_path / "out" / "snapshots" / f"{name}.parquet"))
        assert counts[name] == source.count()
        assert snapshot.exceptAll(source).count() == 0 and source.exceptAll(snapshot).count() == 0
    # The snapshot folder serves as an extract folder for the measures.
    from_snapshot = jobs.kpi_days_to_first_inspection(spark, str(tmp_path / "out" / "snapshots"))
    from_files = jobs.kpi_days_to_first_inspection(spark, folder)
    assert sorted(map(tuple, from_snapshot.collect())) == sorted(map(tuple, from_files.collect()))


def test_conform_rejects_missing_and_mistyped_columns(spark):
    df = spark.createDataFrame([(1, "x")], "CASE_ID BIGINT, CASE_NUMBER STRING")
    with pytest.raises(SchemaMismatch, match="missing column location"):
        conform(df, schemas.CASES, "cases")
    wrong = spark.createDataFrame([("1", 1)], "event_type_id STRING, type INT")
    with pytest.raises(SchemaMismatch, match="event_type_id is string"):
        conform(wrong.withColumn("event_name", F.lit("x")), schemas.EVENT_TYPES)


def test_monthly_series_types_by_position_and_fails_on_bad_rows(spark, tmp_path):
    good = spark.createDataFrame([("2015-01-01", 0), ("2015-02-01", 3)], "Month STRING, N INT")
    assert [tuple(r) for r in type_monthly_series(good).collect()] == [
        (dt.date(2015, 1, 1), 0), (dt.date(2015, 2, 1), 3)]
    for bad in [("2015-13-01", 1), ("Jan 2015", 1), (None, 1)]:
        df = spark.createDataFrame([bad], "Month STRING, N INT")
        with pytest.raises(Exception, match="malformed month"):
            type_monthly_series(df).collect()


def test_one_bad_row_fails_the_whole_load(spark, tmp_path):
    spark.conf.set("civic_metrics.output.dir", str(tmp_path / "out"))
    (tmp_path / "demo_inspections.csv").write_text("Month,DemoInspections\n2015-01-01,7\n")
    waivers = tmp_path / "lien_waivers.csv"
    waivers.write_text("Month,Approved Lien Waivers\n2015-01-01,4\n2015-02-01,0\n")
    good = {("demo_inspections", dt.date(2015, 1, 1), 7), ("lien_waivers", dt.date(2015, 1, 1), 4),
            ("lien_waivers", dt.date(2015, 2, 1), 0)}
    assert {tuple(r) for r in jobs.load_monthly_series(spark, str(tmp_path)).collect()} == good
    loaded = jobs.load_monthly_series(spark, str(tmp_path))
    # Made-up mistakes of hand-kept files: text, a fraction, a wrong date, missing and surplus fields.
    for bad in ["2015-03-01,x", "2015-03-01,1.5", "03/01/2015,1", "2015-02-30,1", "2015-03-01", "2015-03-01,", ",3",
                "2015-03-01,1,2"]:
        waivers.write_text(f"Month,Approved Lien Waivers\n2015-01-01,5\n{bad}\n")
        with pytest.raises(Exception):
            jobs.load_monthly_series(spark, str(tmp_path)).count()
        assert {tuple(r) for r in loaded.collect()} == good


def test_demolition_text_is_typed_strictly(spark):
    rows = [("2015-03-31T00:00:00.000", "2"), ("2015-03-31", " 2"), ("03/31/2015", "2 "),
            ("", ""), ("TBD", "N/A"), (None, None), ("2015-02-30", "2.0"), ("2015-03", "-1")]
    raw = spark.createDataFrame([(f"r{i}", None, None, s, u, None, None)
                                 for i, (s, u) in enumerate(rows)], schemas.DEMOLITIONS_RAW)
    got = [(r["demolition_start"], r["units"])
           for r in type_demolitions(raw).orderBy("record_id").collect()]
    midnight = dt.datetime(2015, 3, 31)
    assert got == [(midnight, 2), (midnight, 2), (midnight, 2), (None, None), (None, None),
                   (None, None), (None, None), (None, -1)]


def test_csv_export_round_trip_and_rerun(spark, tmp_path):
    # Made-up rows with delimiters, quotes, blanks, NULLs and sub-second times.
    df = spark.createDataFrame(
        [(1, 'a, "quoted" text', " padded ", dt.datetime(2015, 1, 2, 3, 4, 5, 123456)),
         (2, None, "", None), (2, None, "", None)],
        "num BIGINT, note STRING, pad STRING, at TIMESTAMP_NTZ")
    target = str(tmp_path / "19-1_2016-06-30")
    export_records_csv(df, target)
    export_records_csv(df, target)
    back = read_records_csv(spark, target, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(open(os.path.join(target, f)).read() for f in os.listdir(target)
                   if f.endswith(".csv"))
    assert "NA" in text and '"a, ""quoted"" text"' in text


def test_scale_conf_sizes_partitions():
    from civic_metrics.session import MAX_SHUFFLE_PARTITIONS, scale_conf

    small = scale_conf(10 * 1024 ** 3)
    assert small["spark.sql.shuffle.partitions"] == "200"
    large = scale_conf(20 * 1024 ** 4)
    assert int(large["spark.sql.shuffle.partitions"]) == 40 * 1024
    assert scale_conf(100 * 1024 ** 5)["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)


def test_jdbc_reads_follow_the_rows(spark, data_dir, monkeypatch):
    from civic_metrics.sources import jdbc

    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(os.path.join(folder, "permits.parquet")).write.mode("overwrite").jdbc(
        DERBY_URL, "permits_split", properties=DERBY)
    monkeypatch.setattr(jdbc, "ROWS_PER_READ", 50)
    df = read_jdbc_table(spark, DERBY_URL, "permits_split", "permit_id", None, DERBY)
    rows = spark.read.parquet(os.path.join(folder, "permits.parquet")).count()
    assert df.rdd.getNumPartitions() == -(-rows // 50)
    assert df.count() == rows


def test_jdbc_reads_are_even_whatever_the_keys(spark):
    """Nine tenths of the keys lie in a range of 10,000 out of four billion; some rows have no key."""
    keys = spark.range(1_000).selectExpr("id * 4000000 - 9 AS k").union(
        spark.range(9_000).selectExpr("3000000000 + id AS k")).union(spark.range(20).selectExpr("CAST(NULL AS BIGINT) AS k"))
    keys.write.mode("overwrite").jdbc(DERBY_URL, "clustered", properties=DERBY)
    df = read_jdbc_table(spark, DERBY_URL, "clustered", "k", 20, DERBY)
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == df.rdd.getNumPartitions() == 20 and sum(sizes) == 10_020
    assert min(sizes) > 350 and max(sizes) < 650
    assert df.exceptAll(keys).count() == 0
    keys.limit(0).write.mode("overwrite").jdbc(DERBY_URL, "no_keys", properties=DERBY)
    assert read_jdbc_table(spark, DERBY_URL, "no_keys", "k", 20, DERBY).count() == 0
