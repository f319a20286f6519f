"""Hand-kept monthly series: names and types set by position, malformed rows fail the load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.schemas import LOADED_SERIES
from civic_metrics.session import checkpoint_dir
from civic_metrics.sources.versions import read_partitions, replace_partitions

MONTH_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def type_monthly_series(series: DataFrame) -> DataFrame:
    """Rename the two columns by position to ``month, amount`` and type them.

    The month must be ``yyyy-MM-dd`` and the count an integer; a malformed or missing value
    raises an error instead of becoming NULL, whatever the session's ANSI setting.
    """
    month_raw, amount_raw = series.columns[:2]
    text = F.col(month_raw).cast("string")
    month = text.try_cast("date")
    amount = F.col(amount_raw).cast("string").try_cast("int")
    bad_month = text.isNull() | ~text.rlike(MONTH_TEXT) | month.isNull()
    return series.select(
        F.when(bad_month, F.raise_error(F.concat(F.lit("malformed month: "),
                                                 F.coalesce(text, F.lit("NULL")))))
        .otherwise(month).cast("date").alias("month"),
        F.when(amount.isNull(), F.raise_error(F.concat(
            F.lit("malformed count: "), F.coalesce(F.col(amount_raw).cast("string"), F.lit("NULL")))))
        .otherwise(amount).cast("int").alias("amount"))


def read_monthly_csv(spark: SparkSession, path: str) -> DataFrame:
    """A monthly series file as text: header skipped, columns taken by position.

    Spark only parses the columns that a query uses, so a bad row can pass unseen here;
    ``load_monthly_files`` reads all of them.
    """
    return (spark.read.schema("month STRING, amount STRING").option("header", True).option("enforceSchema", True)
            .option("mode", "FAILFAST").csv(path))


def load_monthly_files(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Load monthly series files into the table ``target``, all of them or none.

    ``files`` maps a series' name to its CSV file. Every value of every row is typed while the new
    table is written. One bad row - a malformed or missing month or count, a missing or surplus
    field - fails the load before anything is committed, whatever is asked of the result later, and
    leaves the table of the last good load. Returns ``series, month, amount``.
    """
    rows = reduce(DataFrame.unionByName, (
        type_monthly_series(read_monthly_csv(spark, path)).select(F.lit(series).alias("series"), "month", "amount")
        for series, path in files.items()))
    checkpoint_dir(spark)
    replace_partitions(spark, target, rows.checkpoint(), "series", keep={})
    return read_partitions(spark, target, LOADED_SERIES, "series")
