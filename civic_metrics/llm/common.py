"""Helpers shared by the text operators: reading texts as bytes, staging intermediate tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new folder of the shared checkpoint directory and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    its running tasks.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column that tells all rows apart and stays the same when they are read again.

    For tables read from Parquet files it is the row's file and its place in there. Other tables are
    written first.
    """
    try:
        return docs.select("*", F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias(key))
    except AnalysisException:
        return staged(docs.withColumn(key, F.expr("uuid()")), "keyed-rows")


def id_hash(column: str = "doc_id") -> Column:
    """CRC-32 of the id written as text; a null id hashes like the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def text_volume(docs: DataFrame, column: str = "text") -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes in ``column`` (one row at least)."""
    start, size = 0, 0
    lengths = pc.binary_length(batch.column(column)).to_pylist()
    for row, length in enumerate(lengths):
        if size and size + (length or 0) > limit:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def runs(rows: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``keys``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in rows:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:], strict=False):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
