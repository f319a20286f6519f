"""Total orders over tables of any size.

Rows are dealt to tasks by ranges of the sort columns and sorted there, so a key that owns many rows
is spread as soon as the columns after it tell its rows apart. A checkpoint fixes which row lies
where; what one range needs to know of the ones before it is a single small row for each range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.session import checkpoint_dir

# monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits.
_PLACE_BITS = (1 << 33) - 1


def in_ranges(df: DataFrame, *order: Column | str, range_column: str = "_range") -> DataFrame:
    """``df`` in ascending ranges of ``order``, sorted within each, with the number of the range.

    The partitions of the result are the ranges, in order. They hold about equal numbers of rows,
    unless many rows are equal in all columns of ``order``.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn(range_column, F.spark_partition_id()).checkpoint()


def number_in_order(df: DataFrame, *order: Column | str, position: str = "position") -> DataFrame:
    """``df`` in the given order with each row's position, from 1 without gaps.

    The order should be total, else rows that tie take any of their positions. Files written from
    the result hold the rows in order when read by name.
    """
    rows = in_ranges(df, *order)
    sizes = sorted(tuple(row) for row in rows.groupBy("_range").count().collect())  # one row for each range
    before = [0, *accumulate(size for _, size in sizes)]
    starts = df.sparkSession.createDataFrame(
        [(number, start) for (number, _), start in zip(sizes, before)], "_range int, _start long")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE_BITS))
    return (rows.withColumn("_place", place).join(F.broadcast(starts), "_range")
            .withColumn(position, F.col("_start") + F.col("_place") + 1).drop("_range", "_start", "_place"))
