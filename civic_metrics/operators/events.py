"""Per-entity event operators: first, latest, strict previous, initial.

``first_per_group`` / ``latest_per_group`` are min/max aggregates over a struct whose leading
fields encode the ordering, so Spark computes them with partial aggregation before the shuffle;
a row_number window would pull an entity's whole history into one task.

``with_previous`` attaches, to each event, the latest event of the same entity that is strictly
earlier in time (a backward, strict as-of lookup). It runs as a two-level prefix scan: events are
first reduced to one row per (entity, timestamp) and dealt to ranges of (entity, timestamp). Within
a range the predecessor is a ``lag``; the last event of each (entity, range) is carried into the
entity's next range. No task ever holds more than one range or one entity's list of ranges, however
many events an entity has in a year, a day or a minute. The result is joined back on (entity,
timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_metrics.operators.ordering import in_ranges


def first_per_group(df: DataFrame, key: str, order: str, tiebreak: str, columns: list[str],
                    nulls_first: bool = True) -> DataFrame:
    """Earliest row per ``key`` by ``order`` then smallest ``tiebreak``.

    With ``nulls_first`` an undated row counts as earliest (as ``ORDER BY d ASC`` does in the
    source database); otherwise undated rows are used only when the group has no dated row.
    Returns ``key`` and ``columns`` (``order`` and ``tiebreak`` may be among them).
    """
    present = F.col(order).isNotNull()
    rank = present if nulls_first else ~present
    fields = [rank.alias("_rank"), F.col(order).alias("_order"), F.col(tiebreak).alias("_tie")]
    fields += [F.col(c).alias(f"_v_{c}") for c in columns]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best._v_{c}").alias(c) for c in columns])


def latest_per_group(df: DataFrame, key: str, order: str, tiebreak: str, columns: list[str],
                     extra_aggs: list[Column] | None = None) -> DataFrame:
    """Latest row per ``key`` by ``order`` then largest ``tiebreak``; undated rows count as oldest."""
    fields = [F.col(order).isNotNull().alias("_rank"), F.col(order).alias("_order"),
              F.col(tiebreak).alias("_tie")]
    fields += [F.col(c).alias(f"_v_{c}") for c in columns]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"), *(extra_aggs or []))
    extra = [c for c in best.columns if c not in (key, "_best")]
    return best.select(key, *[F.col(f"_best._v_{c}").alias(c) for c in columns], *extra)


def previous_per_time(df: DataFrame, key: str, time: str, tiebreak: str,
                      payload: list[str]) -> DataFrame:
    """For each distinct (key, time) with a non-NULL time: the latest row strictly before it.

    Among rows tied on time the largest ``tiebreak`` supplies the values. Returns
    ``key, time, _prev`` where ``_prev`` is a struct ``(t, tie, *payload)`` or NULL.
    """
    fields = [F.col(time).alias("t"), F.col(tiebreak).alias("tie")]
    fields += [F.col(p).alias(p) for p in payload]
    at_time = (df.where(F.col(time).isNotNull())
               .groupBy(key, time)
               .agg(F.max(F.struct(*fields)).alias("_last")))
    at_time = in_ranges(at_time, key, time)
    in_range = at_time.withColumn(
        "_prev_in_range", F.lag("_last").over(Window.partitionBy(key, "_range").orderBy(time)))
    # Carry into each range: the last row of the key's previous range (one row per key and range).
    ranges = at_time.groupBy(key, "_range").agg(F.max("_last").alias("_range_last"))
    carry = ranges.select(
        key, "_range", F.lag("_range_last").over(Window.partitionBy(key).orderBy("_range")).alias("_carry"))
    return (in_range.join(carry, [key, "_range"])
            .select(key, time, F.coalesce("_prev_in_range", "_carry").alias("_prev")))


def with_previous(df: DataFrame, key: str, time: str, tiebreak: str, payload: list[str],
                  prefix: str = "prev_", history: DataFrame | None = None) -> DataFrame:
    """Attach the latest strictly earlier row of the same ``key`` (backward strict as-of join).

    Rows with a NULL ``time`` get no predecessor and are never one. Rows tied on ``time`` are not
    each other's predecessor; among tied predecessors the largest ``tiebreak`` wins. Adds
    ``{prefix}{time}``, ``{prefix}{tiebreak}`` and ``{prefix}{p}`` for every payload column.

    ``history`` holds the candidate predecessors when they differ from ``df`` (by default ``df``
    itself). It may still contain exact repeated rows: copies fall into the same (key, time)
    group and the maximum absorbs them, so the caller can skip de-duplicating this side.
    """
    prev = previous_per_time(df if history is None else history, key, time, tiebreak, payload)
    joined = df.join(prev, [key, time], "left")
    added = [F.col("_prev.t").alias(prefix + time), F.col("_prev.tie").alias(prefix + tiebreak)]
    added += [F.col(f"_prev.{p}").alias(prefix + p) for p in payload]
    return joined.select(*[F.col(c) for c in df.columns], *added)


def flag_initial(df: DataFrame, key: str, time: str, flag: str = "is_initial") -> DataFrame:
    """Flag rows with no strictly earlier row of the same ``key``.

    Rows tied at the key's earliest time are all initial; undated rows are initial and never make
    another row a repeat. The key's earliest time is a partial aggregate, joined back on
    (key, time) so a hot key's rows spread over many join partitions.
    """
    firsts = (df.where(F.col(time).isNotNull()).groupBy(key)
              .agg(F.min(time).alias(time)).withColumn("_first", F.lit(True)))
    joined = df.join(firsts, [key, time], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce(F.col("_first"), F.col(time).isNull()).alias(flag))


def earliest_time_groups(df: DataFrame, key: str, time: str, aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over each key's initial rows, without joining back to the rows.

    Initial rows are those at the key's earliest non-NULL time plus all undated rows. ``aggs``
    maps output names to additive aggregate expressions (counts); the result has one row per key
    for its earliest dated time and one per key with undated rows, with columns
    ``key, time, *aggs``. Sum the counts over any grouping of the result.

    Both parts come out of one aggregation per key over the per-(key, time) counts, so the input
    is scanned and shuffled once.
    """
    names = list(aggs)
    per_time = df.groupBy(key, time).agg(*[expr.alias(n) for n, expr in aggs.items()])
    dated = F.col(time).isNotNull()
    per_key = per_time.groupBy(key).agg(
        F.min(F.when(dated, F.struct(F.col(time).alias(time), *[F.col(n) for n in names])))
        .alias("_first"),
        *[F.sum(F.when(~dated, F.col(n))).alias(f"_undated_{n}") for n in names])
    undated = F.when(
        F.col(f"_undated_{names[0]}").isNotNull(),
        F.struct(F.lit(None).cast(df.schema[time].dataType).alias(time),
                 *[F.col(f"_undated_{n}").alias(n) for n in names]))
    parts = F.filter(F.array(F.col("_first"), undated), lambda g: g.isNotNull())
    return per_key.select(key, F.inline(parts))
