"""Aggregates whose NULL handling differs from Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: Column | str) -> Column:
    """True when no input row of the group has a NULL in ``c``."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL (R's ``sum`` without ``na.rm``)."""
    return F.when(all_present(c), F.sum(_col(c)))


def strict_count_equal(c: Column | str, label: str) -> Column:
    """Rows whose value equals ``label`` exactly; NULL when any value of the group is NULL."""
    return F.when(all_present(c), F.count_if(_col(c) == F.lit(label)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips NULLs and is 0 when every input is NULL (R's ``sum(na.rm = TRUE)``)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
