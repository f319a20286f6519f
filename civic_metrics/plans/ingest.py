"""Snapshots of the relational sources and typed loads of the text sources."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.schemas import SOURCE_TABLES
from civic_metrics.sources.jdbc import conform
from civic_metrics.sources.monthly import type_monthly_series
from civic_metrics.sources.sinks import write_table


def snapshot_path(out_dir: str, name: str) -> str:
    return posixpath.join(out_dir, f"{name}.parquet")


def snapshot_tables(spark: SparkSession, read: Callable[[str], DataFrame], names: list[str],
                    out_dir: str) -> DataFrame:
    """Copy each named table into ``out_dir/<name>.parquet`` under its declared schema.

    ``read(name)`` returns the source table (a parallel JDBC read, or files). Each table is
    checked against its declared schema before anything is written, and each snapshot replaces
    the previous one whole, so a stopped run is restarted by running it again. The snapshot
    folder is laid out like an extract folder, so every job can run on it. Returns one row per
    table with the number of rows in its snapshot.
    """
    conformed = {name: conform(read(name), SOURCE_TABLES[name][0], name) for name in names}
    for name, df in conformed.items():
        write_table(df, snapshot_path(out_dir, name))
    counts = [spark.read.schema(SOURCE_TABLES[name][0]).parquet(snapshot_path(out_dir, name))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in names]
    return reduce(DataFrame.unionByName, counts)


def monthly_series(demo_inspections: DataFrame, lien_waivers: DataFrame) -> DataFrame:
    """Both hand-kept series, typed by position, tagged with their source."""
    return (type_monthly_series(demo_inspections).select(
        F.lit("demo_inspections").alias("series"), "month", "amount")
        .unionByName(type_monthly_series(lien_waivers).select(
            F.lit("lien_waivers").alias("series"), "month", "amount")))
