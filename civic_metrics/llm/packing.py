"""Packing of documents into sequences of at most ``capacity`` tokens.

A document longer than a sequence is cut into full pieces, the first of which may be shorter; no
other document is cut. Pieces are dealt to tasks in equal shares, large enough that each task's own
packing loses at most a fraction of a sequence. A task first puts every piece, longest first, where
it leaves the smallest gap. A local search then exchanges pieces between underfull sequences, one
for one or two for one, or moves them, so that the sum of squared fills grows until a sequence is
empty. Partners are looked up among all underfull sequences, until no such exchange is left.

Defined results for odd input: a null or empty text has its end token only; repeated rows and null
ids are packed like other rows; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import slices, staged
from civic_metrics.llm.token_cache import encoder

PIECES_PER_TASK = 100_000


def cut(docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, int(end_id).to_bytes(4, "little")
        for batch in (part for batch in rows for part in slices(batch, "text")):
            found: list[tuple[int, int, int, int, int]] = []
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += end
                total, start = len(ids) // 4, 0
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    found.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            columns = np.array(found, np.int64).T.copy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
                 *map(pa.array, columns[2:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = docs.select("doc_id").schema.add("piece", "integer")
    for name in ("start", "length", "ids_crc32"):
        schema = schema.add(name, "long")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(batches, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: every item, longest first, goes where it leaves the smallest gap."""
    bins: list[list[int]] = []
    by_gap: dict[int, list[int]] = defaultdict(list)
    gaps = 0  # bit g is set while a bin has a gap of g
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[item]
        wide = gaps >> length
        if wide:
            gap = length + (wide & -wide).bit_length() - 1
            place = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
            bins[place].append(item)
        else:
            gap, place = capacity, len(bins)
            bins.append([item])
        by_gap[gap - length].append(place)
        gaps |= 1 << (gap - length)
    return bins


class _OpenBins:
    """Underfull bins by the length of a piece they could give back (0: none) and by their gap."""

    def __init__(self) -> None:
        self._bins: dict[tuple[int, int], dict[int, tuple[int, ...]]] = defaultdict(dict)
        self._gaps: dict[int, int] = defaultdict(int)  # by length; bit g is set while a bin has a gap of g

    def add(self, place: int, items: list[int], lengths: list[int], gap: int) -> None:
        for length, back in ({0: ()} | {lengths[item]: (item,) for item in items}).items():
            self._bins[length, gap][place] = back
            self._gaps[length] |= 1 << gap

    def remove(self, place: int, items: list[int], lengths: list[int], gap: int) -> None:
        for length in {0} | {lengths[item] for item in items}:
            del self._bins[length, gap][place]
            if not self._bins[length, gap]:
                del self._bins[length, gap]
                self._gaps[length] &= ~(1 << gap)

    def best_exchange(self, giver: list[int], lengths: list[int],
                      gap: int) -> tuple[int, int, tuple[int, ...], tuple[int, ...]] | None:
        """The largest gain for a bin with at most ``gap``: the gain, the bin, what it gets and gives back."""
        alike: dict[int, list[int]] = defaultdict(list)
        for item in giver:
            alike[lengths[item]].append(item)
        some = [item for items in alike.values() for item in items[:2]]  # a pair needs no more of one length
        offers = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(some, 2)}
        offers |= {length: (items[0],) for length, items in alike.items()}
        most, found = 0, None
        for size, offer in offers.items():
            for gain in range(min(size, gap), most, -1):
                fitting = (self._gaps.get(size - gain, 0) & ((2 << gap) - 1)) >> gain
                if fitting:
                    most = gain
                    found = size - gain, gain + (fitting & -fitting).bit_length() - 1, offer
                    break
        if found is None:
            return None
        place, back = next(iter(self._bins[found[:2]].items()))
        return most, place, found[2], back


def exchange_pieces(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by exchanges that raise the sum of squared fills.

    In each round the emptiest bins give first, each to any bin at least as full. The search ends
    when a round changes nothing, or when the number of bins equals the total length divided by the
    capacity, rounded up: fewer are impossible.
    """
    fills = [sum(lengths[item] for item in items) for items in bins]
    least, used, changed = -(-sum(fills) // capacity), len(bins), True
    partners = _OpenBins()
    for place, items in enumerate(bins):
        if fills[place] < capacity:
            partners.add(place, items, lengths, capacity - fills[place])
    while changed and used > least:
        changed = False
        for giver in sorted((b for b in range(len(bins)) if 0 < fills[b] < capacity), key=lambda b: fills[b]):
            if used <= least:
                break
            if fills[giver] == capacity:
                continue
            partners.remove(giver, bins[giver], lengths, capacity - fills[giver])
            while bins[giver] and (found := partners.best_exchange(bins[giver], lengths, capacity - fills[giver])):
                gain, taker, given, returned = found
                partners.remove(taker, bins[taker], lengths, capacity - fills[taker])
                bins[giver] = [i for i in bins[giver] if i not in given] + list(returned)
                bins[taker] = [i for i in bins[taker] if i not in returned] + list(given)
                fills[giver] -= gain
                fills[taker] += gain
                if fills[taker] < capacity:
                    partners.add(taker, bins[taker], lengths, capacity - fills[taker])
                changed = True
            if bins[giver]:
                partners.add(giver, bins[giver], lengths, capacity - fills[giver])
            else:
                used -= 1
    return [items for items in bins if items]


def pack(pieces: DataFrame, *, capacity: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (column ``length``)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = list(rows)
        if not share:
            return
        table = pa.Table.from_batches(share)
        lengths = table.column("length").to_pylist()
        bins = exchange_pieces(best_fit(lengths, capacity), lengths, capacity)
        first = TaskContext.get().partitionId() << 32
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(bins):
            place = 0
            for item in items:
                sequence[item], offset[item] = first + number, place
                place += lengths[item]
        table = table.append_column("sequence_id", pa.array(sequence))
        yield from table.append_column("offset", pa.array(offset)).to_batches(10_000)

    schema = pieces.schema
    schema = type(schema)(list(schema.fields)).add("sequence_id", "long").add("offset", "long")
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    return pieces.repartition(tasks).mapInArrow(batches, schema)


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int) -> DataFrame:
    """Cut and pack whole documents (doc_id, text)."""
    pieces = staged(cut(docs, tokenizer, end_id=end_id, capacity=capacity), "pieces")
    return pack(pieces, capacity=capacity)
