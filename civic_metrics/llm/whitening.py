"""Whitening: vectors projected on their leading components, each scaled to unit variance.

Mean and covariance are those of the distinct vectors, so copies carry no weight. Every task sums
the centred products of its own vectors, and Spark adds these sums up; only a matrix of the vectors'
dimension reaches the driver, which finds the components and sends them to all tasks.

Defined results for odd input: of vectors of different lengths the most frequent length counts (the
smaller of two equally frequent ones) and the others are left out, as are null and empty vectors;
repeated rows are projected each; components without variance are not returned, so a table with
fewer than two distinct vectors gives no rows; a deviation too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import staged
from civic_metrics.llm.leading_eigenvectors import leading


def table_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int, kind: str) -> np.ndarray:
    """The sum over all vectors of a small matrix that ``part`` gives for some of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(table_of(batch.column("vector"))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(rows), pa.int32()), pa.array(total.tolist())], ["place", "entries"])

    def add(group: pa.Table) -> pa.Table:
        total = table_of(group.column("entries").combine_chunks()).sum(axis=0)
        return pa.table({"place": group.column("place")[:1], "entries": [total.tolist()]})

    schema = f"place int, entries array<{kind}>"
    found = vectors.select("vector").mapInArrow(partial, schema).groupBy("place").applyInArrow(add, schema).collect()
    return np.array([row["entries"] for row in sorted(found, key=lambda row: row["place"])])


def deviations(table: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """``sum((count * x - sums) ** 2)`` of each row, exactly."""
    largest, longest = (max(abs(int(some.min())), abs(int(some.max()))) for some in (table, sums))
    exact = table.astype(object if largest * max(largest, longest) * len(sums) >= 2 ** 63 else np.int64)
    squares, products, constant = (exact * exact).sum(1), exact @ sums, sum(int(s) ** 2 for s in sums)
    found = (count * count * int(a) - 2 * count * int(b) + constant for a, b in zip(squares, products, strict=True))
    return [value if value < 2 ** 63 else None for value in found]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every row of ``vectors`` (vec_id, vector of whole numbers) on each leading component.

    ``n`` is the number of distinct vectors, ``deviation`` the row's squared distance from their mean
    times ``n`` squared, ``whitened`` its place on the component, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the whitened vectors' covariance, measured on the
    distinct vectors, is from the identity at most.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    size = F.size("vector")
    usual = (vectors.where(size > 0).groupBy(size.alias("size")).count()
             .orderBy(F.desc("count"), "size").first())
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = vectors.where(size == usual["size"]).select("vec_id", "vector")
    fitted = staged(rows.select("vector").distinct(), "distinct-vectors")

    width, count = usual["size"], fitted.count()
    sums = summed(fitted, lambda table: table.sum(axis=0, keepdims=True), 1, "long")[0]
    mean = sums / count
    covariance = summed(fitted, lambda table: (table - mean).T @ (table - mean), width, "double") / count
    values, axes = leading(covariance, components)
    axes = axes[values > width * np.finfo(float).eps * max(values[0], 0)]
    values = values[:len(axes)]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = (axes / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)

    def spread(table: np.ndarray) -> np.ndarray:
        placed = (table - mean) @ scaled
        return placed.T @ placed

    error = float(np.abs(summed(fitted, spread, len(values), "double") / count - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table, each = table_of(batch.column("vector")), len(values)
                take = pa.array(np.repeat(np.arange(len(table)), each))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(take),
                     pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(table))),
                     pa.array(np.full(len(take), count)), pa.array(deviations(table, count, sums), pa.int64()).take(take),
                     pa.array(((table - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(table))),
                     pa.array(np.full(len(take), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
