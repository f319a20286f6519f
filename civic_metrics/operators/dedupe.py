"""Removal of exactly repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeats(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` for extracts whose rows equal in ``key`` are exact copies.

    A map-side partial step collapses copies before the shuffle. With text columns Spark plans it as
    a sort aggregate, so select the columns needed first.
    """
    return df.dropDuplicates([key])


def count_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (all columns compared, NULLs equal) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
