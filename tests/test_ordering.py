"""Total orders: gapless positions, files in order, and hot keys spread over ranges."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from civic_metrics import jobs
from civic_metrics.operators.events import with_previous
from civic_metrics.operators.ordering import in_ranges, number_in_order
from civic_metrics.sources.sinks import CSV_NULL, export_records_csv, read_records_csv


@pytest.fixture()
def many_partitions(spark):
    """200 shuffle partitions that are not merged."""
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def test_positions_are_gapless_over_many_partitions(many_partitions):
    # A third of the rows share one key, and some keys are missing.
    rows = many_partitions.range(5_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 97).alias("key"), "id")
    numbered = number_in_order(rows.repartition(9), F.col("key").asc_nulls_first(), F.col("id").desc())
    expected = sorted((-1 if r["key"] is None else r["key"], -r["id"]) for r in rows.collect())
    found = [(-1 if r["key"] is None else r["key"], -r["id"]) for r in sorted(numbered.collect(), key=lambda r: r["position"])]
    assert found == expected
    assert [r["position"] for r in numbered.collect()] == list(range(1, 5_001))  # partitions are in order too
    assert numbered.rdd.getNumPartitions() > 100


def test_numbering_an_empty_table(spark):
    assert number_in_order(spark.range(0), "id").columns == ["id", "position"]
    assert number_in_order(spark.range(0), "id").count() == 0


def test_hearing_export_is_in_order_by_file_name(many_partitions, data_dir, tmp_path):
    spark = many_partitions
    spark.conf.set("civic_metrics.output.dir", str(tmp_path))
    exported = jobs.export_hearings_csv(spark, os.path.join(data_dir, "sf0.001"))
    count = exported.count()
    files = sorted(glob.glob(str(tmp_path / "hearings_2016-06-30" / "*.csv")))
    assert len(files) > 100 and count > 100
    positions = []
    for name in files:
        with open(name) as lines:
            assert next(lines).startswith("position,event_id,casenumber,")
            positions += [int(line.split(",")[0]) for line in lines]
    assert positions == list(range(1, count + 1))
    assert jobs.export_hearings_csv(spark, os.path.join(data_dir, "sf0.001")).count() == count


def test_exported_texts_survive(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    texts = [None, "", CSV_NULL, "\\" + CSV_NULL, "\\", "\\\\x", " x ", " ", "a\rb", "a\r\nb", "\n", 'say "so"', '"', '\\"',
             "a,b", "# no comment", "\ttab\t", "é 日本", "NA ", "null"]
    df = spark.createDataFrame(list(enumerate(texts)), "n INT, `a text` STRING")
    export_records_csv(df, str(tmp_path / "texts"))
    back = read_records_csv(spark, str(tmp_path / "texts"), df.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_one_busy_day_of_one_case_is_spread(many_partitions):
    """20,000 hearings of one case within one day, a second apart: no range holds many of them, and
    each hearing still finds the one a second earlier, across the ranges too."""
    start = dt.datetime(2015, 3, 2)
    rows = many_partitions.range(20_000).select(
        F.lit(1000).alias("case_id"), F.col("id").alias("event_id"),
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("event_at"))
    sizes = [r["count"] for r in in_ranges(rows, "case_id", "event_at").groupBy("_range").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 1_000
    found = with_previous(rows, "case_id", "event_at", "event_id", []).select("event_id", "prev_event_id").collect()
    assert {r["event_id"]: r["prev_event_id"] for r in found} == {n: n - 1 if n else None for n in range(20_000)}
