"""Token-id storage as wavelet matrices: one compressed file per shard of documents.

A shard holds the ids of consecutive documents. Ids are numbered by their rank among the shard's
distinct ids, and each bit of these numbers is kept as one bit-plane, zeros sorted before ones from
plane to plane. Together with counts of ones at regular places this gives single ids, the number of
occurrences of an id before a place, and the place of its n-th occurrence without decoding the rest.

Shards are Parquet files with one row each, written by Spark in ascending order of doc_id. Shard
limits are quantiles of doc_id, so shards hold equal numbers of documents.

Defined results for odd input: a null or empty text has its end id only; repeated ids lie next to
each other; rows without a doc_id come first; an empty table gives an index without shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civic_metrics.llm.common import runs, slices, text_volume
from civic_metrics.llm.token_cache import encoder

SHARD_BYTES = 16 << 20
STEP = 512  # bits between two stored counts


@dataclass
class WaveletMatrix:
    """Bit-planes, highest bit first, of a sequence of ids."""

    length: int
    symbols: np.ndarray          # the distinct ids, ascending
    planes: list[np.ndarray]     # packed bits
    zeros: list[int]             # zeros in each plane
    counts: list[np.ndarray]     # ones before every STEP-th bit of each plane

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        often = np.bincount(ids)
        symbols = np.flatnonzero(often)
        number = np.zeros(len(often), np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
        number[symbols] = np.arange(len(symbols))
        row, planes, zeros, counts = number[ids], [], [], []
        for level in reversed(range(max(1, int(len(symbols) - 1).bit_length()))):
            ones = row & row.dtype.type(1 << level) != 0
            planes.append(np.packbits(ones))
            zeros.append(len(ones) - int(np.count_nonzero(ones)))
            blocks = np.zeros((-(-len(ones) // STEP), STEP // 8), np.uint8)
            blocks.ravel()[:len(planes[-1])] = planes[-1]
            sums = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1, dtype=np.uint32)
            counts.append(np.concatenate([[0], np.cumsum(sums)[:-1]]).astype(np.uint32))
            row = np.concatenate([row.compress(~ones), row.compress(ones)])
        return cls(len(ids), symbols.astype(np.uint32), planes, zeros, counts)

    def _ones(self, plane: int, place: int) -> int:
        """Ones before ``place``."""
        block = min(place // STEP, len(self.counts[plane]) - 1)
        some = self.planes[plane][block * STEP // 8:-(-place // 8)]
        return int(self.counts[plane][block]) + int(np.unpackbits(some)[:place - block * STEP].sum())

    def _bit(self, plane: int, place: int) -> int:
        return int(self.planes[plane][place // 8]) >> (7 - place % 8) & 1

    def access(self, place: int) -> int:
        """The id at a place."""
        number = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = self._bit(plane, place), self._ones(plane, place)
            number = number << 1 | bit
            place = zeros + ones if bit else place - ones
        return int(self.symbols[number])

    def _number(self, symbol: int) -> int | None:
        number = int(np.searchsorted(self.symbols, symbol))
        return number if number < len(self.symbols) and self.symbols[number] == symbol else None

    def _range(self, number: int, place: int) -> tuple[int, int]:
        """Where occurrences of a symbol before ``place`` lie below the last plane."""
        start = 0
        for plane, zeros in enumerate(self.zeros):
            before, upto = self._ones(plane, start), self._ones(plane, place)
            if number >> (len(self.zeros) - 1 - plane) & 1:
                start, place = zeros + before, zeros + upto
            else:
                start, place = start - before, place - upto
        return start, place

    def count(self, symbol: int, place: int | None = None) -> int:
        """Occurrences of an id before a place (all of them without one)."""
        number = self._number(symbol)
        if number is None:
            return 0
        start, stop = self._range(number, self.length if place is None else place)
        return stop - start

    def find(self, symbol: int, nth: int) -> int:
        """The place of the n-th occurrence of an id, from 0; -1 if there are fewer."""
        if nth < 0 or nth >= self.count(symbol):
            return -1
        low, high = 0, self.length - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(symbol, middle + 1) > nth else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' sorting is undone from the last plane to the first."""
        row = np.zeros(self.length, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones, earlier = np.unpackbits(plane, count=self.length).view(bool), np.empty_like(row)
            earlier[np.flatnonzero(~ones)] = row[:zeros]
            earlier[np.flatnonzero(ones)] = row[zeros:] | row.dtype.type(1 << level)
            row = earlier
        return self.symbols[row]


SHARD = ("shard long, doc_ids array<long>, lengths array<long>, symbols binary, planes array<binary>, "
         "zeros array<long>, counts array<binary>")


def write_index(docs: DataFrame, path: str, tokenizer: str, *, end_id: int,
                shard_bytes: int = SHARD_BYTES) -> None:
    """Encode whole documents (doc_id, text) and write one file per shard below ``path``."""
    shards = max(1, -(-text_volume(docs) // shard_bytes))
    limits = docs.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 0.1 / shards) if shards > 1 else []
    edges = np.array(sorted(limits), float)

    def encode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer).encode, int(end_id).to_bytes(4, "little")
        for batch in (part for batch in rows for part in slices(batch, "text")):
            names = batch.column("doc_id").to_pylist()
            shard = [0 if name is None else int(np.searchsorted(edges, name)) for name in names]
            ids = [(found + end) for found in ids_of(batch.column("text").to_pylist())]
            wide = [np.frombuffer(one, "<u4") for one in ids]
            small = [one.astype("<u2").tobytes() if one.max() < 65_536 else None for one in wide]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int64()), pa.array(names, pa.int64()), pa.array(small, pa.binary()),
                 pa.array([None if s is not None else one for s, one in zip(small, ids, strict=True)], pa.binary())],
                ["shard", "doc_id", "small", "wide"])

    def build(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(rows, ["shard"]):
            parts = [np.frombuffer(small, "<u2") if small is not None else np.frombuffer(wide, "<u4")
                     for small, wide in zip(table.column("small").to_pylist(), table.column("wide").to_pylist(),
                                            strict=True)]
            index = WaveletMatrix.build(np.concatenate(parts))
            yield pa.RecordBatch.from_pylist([{
                "shard": table.column("shard")[0].as_py(), "doc_ids": table.column("doc_id").to_pylist(),
                "lengths": [len(part) for part in parts], "symbols": index.symbols.tobytes(),
                "planes": [plane.tobytes() for plane in index.planes], "zeros": index.zeros,
                "counts": [counts.tobytes() for counts in index.counts]}],
                pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                           ("symbols", pa.binary()), ("planes", pa.list_(pa.binary())),
                           ("zeros", pa.list_(pa.int64())), ("counts", pa.list_(pa.binary()))]))

    encoded = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        encode, "shard long, doc_id long, small binary, wide binary")
    (encoded.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id").mapInArrow(build, SHARD)
     .write.option("compression", "zstd").partitionBy("shard").parquet(path))


def matrix_of(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one shard row."""
    return WaveletMatrix(sum(row["lengths"]), np.frombuffer(row["symbols"], np.uint32),
                         [np.frombuffer(plane, np.uint8) for plane in row["planes"]], row["zeros"],
                         [np.frombuffer(counts, np.uint32) for counts in row["counts"]])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The shards below ``path``, one row each."""
    return spark.read.schema(SHARD).parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``ids`` are little-endian 32-bit integers."""

    def decode(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in rows for row in batch.to_pylist()):
            ids = matrix_of(row).decode().astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for first in range(0, len(ends), 1_000):
                some = slice(first, first + 1_000)
                texts = [ids[a:b].tobytes() for a, b in zip(starts[some], ends[some], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][some], pa.int64()), pa.array(starts[some] + row["before"]),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    # One small row per shard: its number of ids, summed over the shards before it.
    sizes = shards.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("ids"))
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return shards.join(before, "shard").drop("counts").withColumn(
        "counts", F.array().cast("array<binary>")).mapInArrow(decode, "doc_id long, start long, ids binary")
