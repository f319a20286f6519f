"""Writers for exports and published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How exported CSV files spell a missing value.
CSV_NULL = "NA"
# A text that reads like a missing value, or that begins with this mark, is written behind the mark.
CSV_MARK = "\\"
# Text is kept exactly: Spark's CSV writer would otherwise trim leading and trailing white space.
_CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _written(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        column = column.cast("string")
    elif isinstance(field.dataType, T.StringType):
        marked = (column == CSV_NULL) | column.startswith(CSV_MARK)
        column = F.when(marked, F.concat(F.lit(CSV_MARK), column)).otherwise(column)
    return column.alias(field.name)


def _read_back(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        column = F.when(column.startswith(CSV_MARK), F.substring(column, 2, 2 ** 31 - 1)).otherwise(column)
    return column.alias(field.name)


def export_records_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV part files with a header into ``folder``, replacing earlier files.

    NULL is written as ``NA``, empty text as ``""`` and the text ``NA`` as ``\\NA``, so the three stay
    apart; a text that begins with a backslash gets a second one. Fields holding the delimiter,
    quotes or line breaks are quoted with quotes doubled. Timestamps are written as ``yyyy-MM-dd
    HH:mm:ss`` with a fraction only when present. No row-number column is added.
    """
    df.select(*map(_written, df.schema.fields)).write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_records_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``export_records_csv`` back under ``schema``, failing on bad rows."""
    rows = (spark.read.schema(schema).options(**_CSV_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", True).csv(folder))  # text may hold line breaks
    return rows.select(*map(_read_back, schema.fields))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table. With partitions, only the partitions present in ``df`` are replaced;
    without, the whole table is replaced."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
