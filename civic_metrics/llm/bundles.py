"""Documents gathered into compressed bundles, so that facts can be exchanged once per bundle.

Work that needs corpus-wide facts about a text's words would otherwise shuffle every word. A bundle
lists its distinct words or n-grams once, and gets the answers back in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import staged, text_bytes

BUNDLE_BYTES = 5 << 20


def bundled(docs: DataFrame, *, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """``bundle, payload``: rows (doc_id, text, and any other column) as compressed Arrow tables.

    A bundle holds about ``bundle_bytes`` of text, or one text. No shuffle is needed.
    """

    def pack(rows: list[pa.RecordBatch]) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, rows[0].schema, options=options) as stream:
            for batch in rows:
                stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 24, [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([pack(held)], pa.binary())],
                                              ["bundle", "payload"])

        for batch in rows:
            for start in range(0, batch.num_rows, 100):
                held.append(batch.slice(start, 100))
                size += sum(map(len, held[-1].column("text").to_pylist()))
                if size >= bundle_bytes:
                    yield out()
                    number, held, size = number + 1, [], 0
        if held:
            yield out()

    rows = docs.withColumn("text", text_bytes())
    return staged(rows.mapInArrow(batches, "bundle long, payload binary"), "bundles")


def unpacked(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def one_by_one(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries; only one bundle at a time is held as Python objects."""
    for batch in rows:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def with_answers(bundles: DataFrame, answers: DataFrame) -> DataFrame:
    """Bundles with all their rows of ``answers`` (column ``bundle`` and others) in one array."""
    gathered = answers.groupBy("bundle").agg(  # a bundle's answers are no more than its own questions
        F.collect_list(F.struct(*(c for c in answers.columns if c != "bundle"))).alias("answers"))
    return bundles.join(gathered, "bundle", "left")
