"""Tables whose contents change in one step.

Each write puts its partitions into a folder of its own and then writes a list of all folders that
make up the table. Readers follow the newest complete list, so a write that is stopped at any moment
leaves the earlier table as it was, and partitions that did not change are not written again.
Folders of earlier versions stay until somebody clears them.

    <path>/data/run=<id>/<column>=<value>/...    the rows
    <path>/versions/<number>/...                 one row (value, run) for each partition
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_metrics.sources.tables import child_names, path_exists

LIST = "value STRING, run STRING"
# Spark writes this file when a job has committed all its rows.
COMPLETE = "_SUCCESS"
_MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _newest(spark: SparkSession, path: str) -> str | None:
    versions = posixpath.join(path, "versions")
    for number in sorted(child_names(spark, versions), reverse=True):
        if path_exists(spark, posixpath.join(versions, number, COMPLETE)):
            return posixpath.join(versions, number)
    return None


def partitions(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The table's partition values and the runs that wrote them; None if there is no table yet."""
    newest = _newest(spark, path)
    return None if newest is None else {row["value"]: row["run"] for row in spark.read.schema(LIST).json(newest).collect()}


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, column: str, keep: dict[str, str]) -> None:
    """Make the table consist of ``rows`` and of the partitions ``keep`` of earlier runs.

    ``rows`` are read twice, so they should come from files or a checkpoint. Their values of
    ``column``, which must not be NULL, become the partitions.
    """
    run = uuid.uuid4().hex
    rows.write.options(**_MARKED).partitionBy(column).parquet(posixpath.join(path, "data", f"run={run}"))
    written = {str(row[column]): run for row in rows.select(column).distinct().collect()}
    versions = posixpath.join(path, "versions")
    number = 1 + max(map(int, child_names(spark, versions)), default=0)
    listed = spark.createDataFrame(list((keep | written).items()), LIST).coalesce(1)
    listed.write.options(**_MARKED).json(posixpath.join(versions, f"{number:010d}"))


def update_partitions(spark: SparkSession, path: str, rows: DataFrame, column: str) -> None:
    """Make the table consist of ``rows``, writing only the partitions that differ.

    ``rows`` are read several times, so they should come from files or a checkpoint.
    """
    current = partitions(spark, path)
    if current is None:
        return replace_partitions(spark, path, rows, column, keep={})
    before = read_partitions(spark, path, rows.schema, column)
    differing = rows.exceptAll(before).select(column).union(before.exceptAll(rows).select(column)).distinct()
    changed = [row[column] for row in differing.collect()]  # at most one row for each partition
    if changed:
        names = set(map(str, changed))
        replace_partitions(spark, path, rows.where(F.col(column).isin(*changed)), column,
                           keep={value: run for value, run in current.items() if value not in names})


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """The table's current rows."""
    current = partitions(spark, path)
    if not current:
        return spark.createDataFrame([], schema)
    data = posixpath.join(path, "data")
    runs = [posixpath.join(data, f"run={run}") for run in sorted(set(current.values()))]
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).option(
        "basePath", data).parquet(*runs)
    chosen = reduce(lambda some, other: some | other, (
        (F.col(column) == value) & (F.col("run") == run) for value, run in current.items()))
    return rows.where(chosen).select(*schema.fieldNames())
