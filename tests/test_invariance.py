"""Measures do not depend on the session time zone or on how the data is partitioned."""

from __future__ import annotations

import os

from civic_metrics import jobs


def test_measures_ignore_time_zone_and_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for tz, parts in [("UTC", "8"), ("America/New_York", "3"), ("Pacific/Chatham", "13")]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = jobs._measure_rows(spark, folder, None, None).collect()
            results.append(sorted((r["index"], str(r["yearqtr"]), r["value"], r["count"])
                                  for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert results[0] == results[1] == results[2]
