"""The reporting window shared by all jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# First day counted by the date-windowed measures, and the extract's reporting date.
DEFAULT_START = dt.date(2010, 1, 1)
DEFAULT_AS_OF = dt.date(2016, 6, 30)

START_CONF = "civic_metrics.start"
AS_OF_CONF = "civic_metrics.as_of"


def reporting_window(spark: SparkSession, start=None, as_of=None) -> tuple[dt.date, dt.date]:
    """``(start, as_of)`` from the arguments, else the session settings, else the defaults."""
    if start is None:
        start = spark.conf.get(START_CONF, None) or DEFAULT_START
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(as_of))
