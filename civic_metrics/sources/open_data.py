"""The open-data demolition list: typed from the text the portal publishes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.schemas import DEMOLITIONS_RAW

# Date-time layouts the portal uses for the demolition start:
# yyyy-MM-ddTHH:mm:ss with optional milliseconds, yyyy-MM-dd, and MM/dd/yyyy.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^(\d{2})/(\d{2})/(\d{4})$"
INTEGER_TEXT = r"^[+-]?\d+$"


def parse_start(text: Column) -> Column:
    """Wall-clock timestamp from one of the published layouts; anything else is NULL."""
    us_as_iso = F.regexp_replace(text, US_DATE, "$3-$1-$2")
    return (F.when(text.rlike(ISO_DATETIME) | text.rlike(ISO_DATE), text.try_cast("timestamp_ntz"))
            .when(text.rlike(US_DATE), us_as_iso.try_cast("timestamp_ntz")))


def parse_count(text: Column) -> Column:
    """The integer written in the text after trimming white space; anything else is NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def type_demolitions(raw: DataFrame) -> DataFrame:
    """One typed row per published row: ``demolition_start TIMESTAMP_NTZ, units INT``."""
    return raw.select(
        "record_id", "address", "program",
        parse_start(F.col("demolition_start")).alias("demolition_start"),
        parse_count(F.col("units")).alias("units"),
        "x", "y")


def read_published_demolitions(spark, path: str, fmt: str = "csv") -> DataFrame:
    """Read exported pages of the demolition list (CSV with header, or JSON lines) as text."""
    reader = spark.read.schema(DEMOLITIONS_RAW)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")
