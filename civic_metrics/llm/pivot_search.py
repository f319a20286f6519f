"""Exact top-k search by inner product: a k-nearest-neighbour join over Voronoi cells.

A bounded sample of vectors serves as pivots, and every vector belongs to the cell of its nearest
pivot. For a query ``q`` and a member ``x`` of the cell of ``p``, ``q.x`` differs from ``q.p`` by at
most ``|q|`` times the distance of ``x`` from ``p``. Each cell's radius and its smallest distances
therefore tell which cells can hold one of a query's ``k`` best vectors; the query is sent to these
only and solved there exactly. Cells with many vectors are cut into blocks of about ``block_rows``,
and the queries sent to a cell into parts of about ``query_rows``. Every block meets every part in a
group of its own, so memory is bounded on both sides however little the bounds rule out.

Defined results for odd input: vectors that are null or hold a null or non-finite component, and
rows without an id, take no part; of rows that share an id the smallest vector counts; missing
trailing components count as zero; with fewer than ``k`` other vectors a query returns them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_metrics.llm.common import runs, staged

PIVOTS = 64
BLOCK_ROWS = 8_192
QUERY_ROWS = 8_192


def quantised(column: str, scale: int = 256) -> Column:
    """Components as whole numbers: ``floor(scale * x)`` with ``x`` as double."""
    return F.transform(column, lambda x: F.floor(scale * x.cast("double")))


def usable(column: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & finite


def _matrix(vectors: list, width: int) -> np.ndarray:
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        table[row, :len(vector)] = vector
    return table


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where every sum is a whole number it can hold."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] < 2 ** 52:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _repeats(copies: np.ndarray, limit: int = 10_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every entry as often as ``copies`` says, with the number of the copy, ``limit`` at a time."""
    ends = np.cumsum(copies)
    for start in range(0, int(copies.sum()), limit):
        place = np.arange(start, min(start + limit, int(ends[-1])))
        entry = np.searchsorted(ends, place, side="right")
        yield entry, place - (ends - copies)[entry]


def meetings(rows: DataFrame, width: int, *, k: int, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
             query_rows: int = QUERY_ROWS) -> DataFrame:
    """The vectors and queries (``asks``) of each group (``cell``, ``block``, ``part``) to be solved.

    ``rows`` has ``vec_id``, ``vector`` of at most ``width`` components and ``is_query``.
    """
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    centres = np.unique(_matrix([row["vector"] for row in sample], width), axis=0).astype(float)
    if not len(centres):
        centres = np.zeros((1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _matrix(batch.column("vector").to_pylist(), width).astype(float)
            squares = ((table ** 2).sum(1)[:, None] - 2 * table @ centres.T + (centres ** 2).sum(1))
            cell = squares.argmin(1)
            distance = np.sqrt(((table - centres[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(distance)], [*batch.schema.names, "cell", "distance"])

    placed = staged(rows.mapInArrow(
        assign, "vec_id long, vector array<long>, is_query boolean, cell long, distance double"), "cells")
    nearest = Window.partitionBy("cell").orderBy("distance")
    close = (placed.select("cell", "distance").withColumn("place", F.row_number().over(nearest))
             .where(F.col("place") <= k + 1).select("cell", "distance").collect())
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("distance").alias("radius")).collect()
    radius, blocks = np.full(len(centres), -np.inf), np.zeros(len(centres), np.int64)
    for row in cells:
        radius[row["cell"]], blocks[row["cell"]] = row["radius"], -(-row["rows"] // block_rows)
    known = np.array([row["cell"] for row in close], int), np.array([row["distance"] for row in close])

    def targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rows of queries, each with a cell that may hold an answer."""
        asked = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False))
        if not len(asked):
            return asked, asked
        table = _matrix(batch.column("vector").take(pa.array(asked)).to_pylist(), width).astype(float)
        length, middle = np.sqrt((table ** 2).sum(1))[:, None], table @ centres.T
        # One of the k + 1 surest vectors may be the query itself.
        surest = np.sort(middle[:, known[0]] - length * known[1], axis=1)[:, -(k + 1):]
        least = surest[:, :1] if surest.shape[1] > k else np.full((len(asked), 1), -np.inf)
        reach = middle + length * np.where(np.isfinite(radius), radius, 0)
        query, target = np.nonzero((reach >= least - 1e-6 * (1 + np.abs(least))) & (blocks > 0))
        return asked[query], target

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(centres), np.int64)
        for batch in batches:
            total += np.bincount(targets(batch)[1], minlength=len(centres))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres))), pa.array(total)], ["cell", "queries"])

    parts = np.zeros(len(centres), np.int64)
    for row in (placed.where("is_query").mapInArrow(count, "cell long, queries long")
                .groupBy("cell").agg(F.sum("queries").alias("queries")).collect()):
        parts[row["cell"]] = -(-row["queries"] // query_rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector to its own block, once per part; every query to its own part of all blocks."""
        for batch in batches:
            cell, ids = batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)
            query, target = targets(batch)
            row, cell = np.concatenate([np.arange(len(ids)), query]), np.concatenate([cell, target])
            asks = np.arange(len(row)) >= len(ids)
            own = spread[row] % np.maximum(np.where(asks, parts[cell], blocks[cell]), 1)
            for entry, copy in _repeats(np.where(asks, blocks[cell], parts[cell])):
                take, asking = pa.array(row[entry]), asks[entry]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell[entry]), pa.array(np.where(asking, copy, own[entry])),
                     pa.array(np.where(asking, own[entry], copy)), pa.array(asking),
                     batch.column("vec_id").take(take), batch.column("vector").take(take)],
                    ["cell", "block", "part", "asks", "vec_id", "vector"])

    return placed.mapInArrow(send, "cell long, block long, part long, asks boolean, vec_id long, vector array<long>")


def top_k(vectors: DataFrame, is_query: Column, *, k: int, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best other vectors for every query.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Ties go to the smaller id.
    """
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = staged(rows.withColumn("is_query", is_query), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["cell", "block", "part"]):
            asks = table.column("asks").to_numpy()
            ids, vectors = table.column("vec_id").to_numpy(), _matrix(table.column("vector").to_pylist(), width)
            order = np.argsort(ids[~asks])
            mine, data = ids[~asks][order], vectors[~asks][order]
            for start in range(0, int(asks.sum()), 512):
                names = ids[asks][start:start + 512]
                score = _products(vectors[asks][start:start + 512], data)
                other = names[:, None] != mine
                ranked = np.argsort(np.where(other, -score, np.iinfo(np.int64).max), axis=1, kind="stable")[:, :k]
                query = np.repeat(np.arange(len(names)), ranked.shape[1])
                best = ranked.ravel()
                query, best = query[other[query, best]], best[other[query, best]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[query]), pa.array(mine[best]), pa.array(score[query, best])],
                    ["query_id", "vec_id", "score"])

    groups = meetings(rows, width, k=k, pivots=pivots, block_rows=block_rows, query_rows=query_rows)
    found = (groups.repartition("cell", "block", "part").sortWithinPartitions("cell", "block", "part")
             .mapInArrow(solve, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
