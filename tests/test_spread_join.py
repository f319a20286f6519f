"""Joins that deal one hot key's events to many tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civic_metrics.operators.joins import join_spread
from tests.compare import normalise

PLAIN_SHUFFLE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture()
def tables(spark):
    # Made up: key 1 owns nine tenths of the events, key 2 has two details, key 9 has none.
    events = spark.range(4_000).select(
        F.col("id").alias("event"),
        F.when(F.col("id") % 10 > 0, 1).when(F.col("id") % 20 == 0, 2).when(F.col("id") % 30 == 0, 9).alias("key"))
    details = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "key int, detail string")
    return events, details


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_equals_plain_join(tables, how):
    events, details = tables
    plain = events.join(details, "key", how)
    spread = join_spread(events, details, "key", "event", how).select(plain.columns)
    assert normalise([tuple(r) for r in spread.collect()]) == normalise([tuple(r) for r in plain.collect()])


def test_no_task_holds_a_hot_key(spark, tables):
    events, details = tables
    before = {name: spark.conf.get(name) for name in PLAIN_SHUFFLE}
    try:
        for name, value in PLAIN_SHUFFLE.items():
            spark.conf.set(name, value)
        rows = join_spread(events, details, "key", "event").where("key = 1").select(
            F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    held = Counter(row["task"] for row in rows)
    assert sum(held.values()) == 3_600 and max(held.values()) < 1_800
