"""Benchmark questions and answers inside training texts.

Test texts and documents are normalised alike: words are runs of digits, letters a to z (capitals
are lowered) and characters outside ASCII. Every run of ``WINDOW`` words of a test text is a pattern
of one Aho-Corasick automaton, which reads a document once, whatever the number of patterns. What it
finds is given as passages of the original text.

A byte of test text takes up to 400 bytes of the automaton, which every Python worker holds. So an
automaton is built from about ``TEST_BYTES`` of test texts, and larger benchmarks are searched in
turns, each of which adds its findings to the rows.

Defined results for odd input: null texts and texts without words hold nothing and are found
nowhere; a test text of fewer than ``WINDOW`` words is one window; test rows that share an id count as
one item, and a null id is written as the empty string; repeated documents are searched each.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import staged, text_bytes

WINDOW = 10
TEST_BYTES = 1 << 20
PASSAGES = "array<struct<start: long, stop: long, words: long>>"

# Every byte as it counts in a word; all others become spaces.
_LETTERS = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32
                 for byte in range(256))


def windows(text: bytes, size: int = WINDOW) -> Iterator[tuple[str, int]]:
    """Every run of ``size`` words (or all words, if fewer), spaced, with its number of words."""
    words = text.translate(_LETTERS).split()
    for start in range(max(1, len(words) - size + 1) if words else 0):
        some = words[start:start + size]
        yield (b" " + b" ".join(some) + b" ").decode("latin-1"), len(some)


class Finder:
    """The automaton over the windows of some test items."""

    def __init__(self, items: list[tuple[str, bytes]]) -> None:
        owners, length = defaultdict(set), {}
        for name, text in items:
            for window, words in windows(text):
                owners[window].add(name)
                length[window] = words
        self._automaton = ahocorasick.Automaton()
        for window, names in owners.items():
            self._automaton.add_word(window, (length[window], frozenset(names)))
        self._automaton.make_automaton()

    def search(self, text: bytes, passages: list[dict]) -> tuple[int, list[dict], set[str]]:
        """Words of a text, its passages (those given included) and the items they come from."""
        lowered = text.translate(_LETTERS)
        words = lowered.split()
        spaced = (b" " + b" ".join(words) + b" ").decode("latin-1")
        found = list(self._automaton.iter(spaced)) if words and len(self._automaton) else []
        if not found:
            return len(words), passages, set()
        gaps = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), np.uint8) == 32)
        ends = np.searchsorted(gaps, [end for end, _ in found])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends - [length for _, (length, _) in found], 1)
        np.add.at(change, ends, -1)

        # Lowering keeps every byte in place, so a word's bytes are its bytes in the original.
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], np.frombuffer(lowered, np.uint8) != 32, [False]])
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        edges = characters[np.flatnonzero(inside[1:] != inside[:-1])]
        starts, stops = edges[::2], edges[1::2]
        for passage in passages:
            change[np.searchsorted(starts, passage["start"])] += 1
            change[np.searchsorted(stops, passage["stop"]) + 1] -= 1
        hit = np.concatenate([[False], change.cumsum()[:-1] > 0, [False]])
        turns = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        merged = [{"start": int(starts[first]), "stop": int(stops[end - 1]), "words": end - first}
                  for first, end in zip(turns[::2], turns[1::2], strict=True)]
        return len(words), merged, set().union(*(names for _, (_, names) in found))


_finders: dict[str, Finder] = {}


def _finder(key: str, items: list[tuple[str, bytes]]) -> Finder:
    """The finder of this process; tasks of one worker share it."""
    if key not in _finders:
        _finders.clear()
        _finders[key] = Finder(items)
    return _finders[key]


def find_items(docs: DataFrame, benchmark: DataFrame, *, test_bytes: int = TEST_BYTES) -> DataFrame:
    """``doc_id, n_words, passages, items`` of every document.

    ``passages`` are the stretches of the text, in characters from 0, that test windows cover, with
    their number of words; ``items`` are the ids of the test items found, as sorted strings.
    """
    tests = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), text_bytes().alias("text"))
    turns = max(1, -(-(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // test_bytes))
    rows = docs.select("doc_id", text_bytes().alias("text"), F.array().cast(PASSAGES).alias("passages"),
                       F.array().cast("array<string>").alias("items"))
    for turn in range(turns):
        some = tests.where(F.pmod(F.xxhash64("name", "text"), F.lit(turns)) == turn).collect()
        if turn:
            rows = staged(rows, "searched-texts")
        rows = _searched(rows, [(row["name"], bytes(row["text"])) for row in some], keep_text=turn < turns - 1)
    return rows.select("doc_id", "n_words", "passages", "items")


def _searched(rows: DataFrame, items: list[tuple[str, bytes]], keep_text: bool) -> DataFrame:
    """``rows`` with the findings of one automaton added; texts are passed on if others follow."""
    key, shared = uuid.uuid4().hex, rows.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(key, shared.value)
        for batch in batches:
            passages, names = batch.column("passages").to_pylist(), batch.column("items").to_pylist()
            found = [finder.search(text.as_py(), known)
                     for text, known in zip(batch.column("text"), passages, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text") if keep_text else pa.nulls(len(found), pa.binary()),
                 pa.array([words for words, _, _ in found], pa.int64()),
                 pa.array([merged for _, merged, _ in found], batch.schema.field("passages").type),
                 pa.array([sorted(new.union(known)) for (_, _, new), known in zip(found, names, strict=True)],
                          pa.list_(pa.string()))], ["doc_id", "text", "n_words", "passages", "items"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, text binary, n_words long, passages {PASSAGES}, items array<string>")
