"""Join helpers: exclusions, joins that spread a hot key, and monthly adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.functions.aggregates import strict_sum
from civic_metrics.functions.periods import quarter_label


def exclude_having(parents: DataFrame, children: DataFrame, key: str,
                   condition: Column | None = None) -> DataFrame:
    """Parents with no child row (matching ``condition``) on ``key``: ``NOT EXISTS`` as an anti-join.

    Only the child keys are shuffled; the children's NULL keys can never match, so this equals a
    ``NOT IN`` over a NULL-free list.
    """
    kids = children if condition is None else children.where(condition)
    return parents.join(kids.select(key), key, "left_anti")


def join_spread(events: DataFrame, details: DataFrame, key: str, spread_by: str, how: str = "inner",
                population: DataFrame | None = None, parts: int = 64) -> DataFrame:
    """Join ``events`` to ``details`` on ``key``, with one key's events dealt to up to ``parts`` tasks.

    A plain join sends all events of a key to one task. Here events also carry a part number, hashed
    from ``spread_by``, and the details of a key are repeated once for each part that its events
    fall in, so rare keys cost one or two rows and a hot one ``parts`` rows. ``how`` is ``inner``,
    ``left`` or ``left_semi``. ``population`` may name a cheaper table with the same values of
    ``key`` and ``spread_by`` as ``events``, such as the rows before repeats were removed.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).alias("_part")
    used = (events if population is None else population).select(key, part).distinct()
    return (events.select("*", part)
            .join(used.join(details, key), [key, "_part"], how).drop("_part"))


def add_monthly_series(monthly: DataFrame, series: DataFrame, count_col: str, amount_col: str,
                       how: str = "inner") -> DataFrame:
    """Add a hand-kept monthly series to monthly counts and total them per calendar quarter.

    ``monthly`` has ``month`` (first day, DATE) and ``count_col``; ``series`` has ``month`` and
    ``amount_col``. With ``how="inner"`` only months on both sides survive; with ``how="full"`` a
    month missing on one side contributes 0 for that side. A NULL amount makes the quarter's
    total NULL. Returns ``yearqtr, value``.
    """
    small = series.select("month", amount_col)
    if how == "inner":
        total = F.col(count_col) + F.col(amount_col)
    elif how == "full":
        total = F.coalesce(F.col(count_col), F.lit(0)) + F.coalesce(F.col(amount_col), F.lit(0))
    else:
        raise ValueError(f"unsupported join type {how!r}")
    combined = monthly.join(small, "month", how).select(
        quarter_label("month").alias("yearqtr"), total.cast("bigint").alias("_total"))
    # A month with a missing amount makes its quarter NULL rather than silently smaller.
    return combined.groupBy("yearqtr").agg(strict_sum("_total").alias("value"))
