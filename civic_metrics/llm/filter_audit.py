"""How text filters interact: what each one removes, in every order they can be applied in.

Five filters are checked on every whole text, so each text has a mask of the filters it fails. In a
given order the first failed filter removes it. All orders that begin with the same passed filters
and then reach a failed one are neighbours in lexicographic order, so a mask's removals at a step
cover a few intervals of Lehmer ranks. A part's counts are added where such an interval begins and
taken off where it ends; one running sum over all ranks then gives every order's removals.

Only counts per part and mask (at most 32 per part) are gathered; texts are read once.

Defined results for odd input: a null text is empty, a null part is the empty string; a document
counts as good or toxic if one of its label rows says so; rows without an id are never copies; rows
that share an id are not copies of each other; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import staged, text_bytes

# A: few words, B: few different words, C: many capitals, D: symbols, E: copy of a smaller id's text
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = re.compile(rb"[#$%&*|]")

ORDERS = list(permutations(range(len(FILTERS))))  # in lexicographic order
_CAPITALS = bytes(range(65, 91))
_CONTINUATIONS = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """Bits of the filters A to D that a text fails; words are runs outside ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATIONS))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITALS_PERCENT * characters, SYMBOLS.search(text) is not None)
    return sum(fail << bit for bit, fail in enumerate(fails))


def removal_intervals(mask: int, left: tuple[int, ...] = tuple(range(len(FILTERS))),
                      start: int = 0) -> Iterator[tuple[int, int, int]]:
    """``step, first rank, end``: the orders in which that step (from 0) removes texts with ``mask``."""
    for digit, bit in enumerate(left):
        width = factorial(len(left) - 1)
        first = start + digit * width
        if mask >> bit & 1:
            yield len(FILTERS) - len(left), first, first + width
        else:
            yield from removal_intervals(mask, left[:digit] + left[digit + 1:], first)


def all_orders(masks: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Totals for every order and step from the counts (documents, good, toxic) of each mask."""
    change = np.zeros((3, len(FILTERS), len(ORDERS) + 1), np.int64)
    for mask, count in zip(masks.tolist(), counts, strict=True):
        for step, first, end in removal_intervals(mask):
            change[:, step, first] += count
            change[:, step, end] -= count
    removed, good, toxic = change.cumsum(axis=2)[:, :, :-1].transpose(0, 2, 1)  # by rank and step
    applied = np.array(ORDERS)
    fails = masks[:, None] >> np.arange(len(FILTERS)) & 1
    alone = counts[:, 0] @ (fails * (masks[:, None] & (masks[:, None] - 1) == 0))
    over_orders = np.bincount(applied.ravel(), weights=removed.ravel()).astype(np.int64)
    return {
        "kept": counts[:, 0].sum() - removed.cumsum(axis=1), "removed": removed,
        "redundant": (counts[:, 0] @ fails)[applied] - removed, "unique_fails": alone[applied],
        "good_lost": good, "toxic_lost": toxic, "shapley": over_orders[applied],
    }


def failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id, part, mask`` of every row, the copies filter included."""

    def measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text")
            digests = [hashlib.blake2b(text.as_py(), digest_size=16).digest() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"),
                 pa.array([failed_filters(text.as_py()) for text in texts], pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "mask", "digest"])

    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       text_bytes().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(rows.mapInArrow(measure, f"doc_id {kind}, part string, mask int, digest binary"), "filter-failures")
    # One row for each text meets the rows by text and id, so many copies of a text are spread.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copies = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(copies, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row for each value of ``part``, order of the filters and step, with counts of documents."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = failures(docs, part).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def expand(group: pa.Table) -> pa.Table:
        numbers = np.stack([group.column(name).to_numpy() for name in ("documents", "good", "toxic")], axis=1)
        totals = all_orders(group.column("mask").to_numpy(), numbers)
        orders = ["".join(FILTERS[bit] for bit in order) for order in ORDERS]
        steps = len(FILTERS)
        return pa.table({
            "part": pa.array([group.column("part")[0].as_py()] * len(ORDERS) * steps),
            "filter_order": np.repeat(orders, steps).tolist(),
            "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))),
            **{name: pa.array(values.ravel()) for name, values in totals.items()}})

    return counts.groupBy("part").applyInArrow(
        expand, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")
