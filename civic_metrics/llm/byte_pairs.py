"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are split into words by the tokenizer's pattern. Each task lists the distinct words of its
texts ahead of the texts themselves. A listed word starts as an array of single bytes, and a fold
merges the adjacent pair of lowest rank until no pair has a rank. The ranks are a literal in the plan,
two arrays addressed by a pair's number. Decoding concatenates the byte pieces of the ids. The texts then pick their
words' ids up from the same stream of rows, so nothing is shuffled or written on the way.

A task remembers words until their texts reach ``held_bytes``, then starts afresh; this bounds its
memory and changes no result. Words longer than ``FOLDED_BYTES`` would take time by the square of
their length; the tokenizer library encodes those, with the same ranks and the same result.

Defined results for odd input: a null or empty text has no ids; repeated rows are encoded each.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.common import slices, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDED_BYTES = 256
HELD_BYTES = 6 << 20
NO_RANK = 2 ** 31 - 1
_SPREAD = 4093  # keeps the slots of pairs apart, and their numbers within 32 bits


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def rank_function(ranks: dict[bytes, int]) -> Callable[[Column, Column], Column]:
    """A column function from two pieces' ids to the rank of both joined, or to ``NO_RANK``.

    A piece's rank is its id. A slot and the left id in it fix the right id. The id after the last one
    is allowed too and joins with nothing.
    """
    size = 1 << (max(ranks.values()) + 1).bit_length()
    lefts: list[list[int]] = [[] for _ in range(size)]
    joined = [[NO_RANK] for _ in range(size)]  # found at position 0, where a left id is missing
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                slot = (left * _SPREAD + right) % size
                lefts[slot].append(left)
                joined[slot].append(rank)
    left_ids, results = _literal(lefts, "array<array<int>>"), _literal(joined, "array<array<int>>")

    def rank_of(left: Column, right: Column) -> Column:
        slot = (left * _SPREAD + right) % size
        return F.get(F.get(results, slot), F.array_position(F.get(left_ids, slot), left).cast("int"))

    return rank_of


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(*arrays: Column) -> Column:
    return F.flatten(F.array(*arrays))  # inside a fold this is faster than concat


def encoded(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of one word, an array of its bytes' numbers, by a fold over its possible merges."""
    rank = rank_function(ranks)
    byte_ids = _literal([ranks[bytes([number])] for number in range(256)], "array<int>")
    border = F.array(F.lit(max(ranks.values()) + 1))  # stands before the first piece and after the last

    def merge(state: Column, lowest: Column, place: Column) -> Column:
        ids, pairs = state.ids, state.pairs
        return F.struct(
            _joined(F.slice(ids, F.lit(1), place - 1), F.array(lowest),
                    F.slice(ids, place + 2, F.size(ids))).alias("ids"),
            _joined(F.slice(pairs, F.lit(1), place - 2),
                    F.array(rank(F.get(ids, place - 2), lowest), rank(lowest, F.get(ids, place + 1))),
                    F.slice(pairs, place + 2, F.size(ids))).alias("pairs"))

    def step(state: Column, _: Column) -> Column:
        return _with(F.array_min(state.pairs), lambda lowest: F.when(lowest < NO_RANK, _with(
            F.array_position(state.pairs, lowest).cast("int"),
            lambda place: merge(state, lowest, place))).otherwise(state))

    start = _with(_joined(border, F.transform(word, lambda byte: F.get(byte_ids, byte)), border),
                  lambda ids: F.struct(ids.alias("ids"), F.transform(
                      F.slice(ids, F.lit(1), F.size(ids) - 1),
                      lambda left, i: rank(left, F.get(ids, i + 1))).alias("pairs")))
    return F.aggregate(F.sequence(F.lit(1), F.size(word)), start, step,
                       lambda state: F.slice(state.ids, F.lit(2), F.size(state.ids) - 2))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of ids, as characters of the same number (ISO 8859-1): their pieces, concatenated."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, number in ranks.items():
        pieces[number] = piece.decode("latin-1")
    literal = _literal(pieces, "array<string>")
    return F.array_join(F.transform(ids, lambda i: F.get(literal, i)), "")


def _parts(text: bytes) -> list[bytes]:
    """Cut a text before its spaces. No word of the pattern spans such a cut.

    Only a space inside or at the end of a longer run of white space must stay with its neighbours.
    """
    if _LONG_SPACE.search(text):
        return [part.encode() for part in _CUT.split(text.decode())]
    return text.replace(b" ", b"\xff ").split(b"\xff")  # no UTF-8 text holds this byte


def _words(part: bytes) -> list[bytes]:
    return [word.encode() for word in _WORDS.findall(part.decode())]


class _Encoded(dict):
    """Ids and decoded bytes of parts, put together from those of their words when first asked for."""

    def __init__(self, words: dict[bytes, bytes], long: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self.words, self.long = words, long

    def __missing__(self, part: bytes) -> bytes:
        self[part] = found = b"".join(
            [self.words[word] if len(word) <= FOLDED_BYTES else self.long(word) for word in _words(part)])
        return found


def round_trip(docs: DataFrame, ranks_file: str, *, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = read_ranks(ranks_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def list_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run of texts, after the words that the task has not listed yet; an empty word forgets all."""
        parts: set[bytes] = set()
        listed: set[bytes] = set()
        held = 0
        for batch in (part for batch in rows for part in slices(batch, "text", min(1 << 20, held_bytes))):
            fresh: set[bytes] = set()
            for text in batch.column("text").to_pylist():
                fresh.update(_parts(text))
            new = []
            if held > held_bytes:
                parts, listed, held, new = set(), set(), 0, [b""]
            fresh -= parts
            parts |= fresh
            held += sum(map(len, fresh))
            words = {word for part in fresh for word in _words(part) if len(word) <= FOLDED_BYTES} - listed
            listed |= words
            new.extend(words)
            ends = np.cumsum([0, *map(len, new)], dtype=np.int32)
            numbers = np.frombuffer(b"".join(new), np.uint8).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(new), batch.column("doc_id").type), pa.nulls(len(new), pa.binary()),
                 pa.array(new, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers))],
                ["doc_id", "text", "word", "bytes"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text").cast(pa.binary()), pa.nulls(batch.num_rows, pa.binary()),
                 pa.nulls(batch.num_rows, pa.list_(pa.int32()))], ["doc_id", "text", "word", "bytes"])

    def join_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})

        def long_ids(word: bytes) -> bytes:
            return np.array(library.encode_ordinary(word.decode()), "<u4").tobytes()

        def long_bytes(word: bytes) -> bytes:
            return library.decode_bytes(library.encode_ordinary(word.decode()))

        ids, back = _Encoded({}, long_ids), _Encoded({}, long_bytes)
        for batch in rows:
            is_text = batch.column("word").is_null().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(is_text[1:] != is_text[:-1]) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                some = batch.slice(start, stop - start)
                if start == stop:
                    continue
                if not is_text[start]:
                    words = some.column("word").to_pylist()
                    if not words[0]:
                        ids, back = _Encoded({}, long_ids), _Encoded({}, long_bytes)
                    codes = some.column("ids")
                    data = codes.flatten().to_numpy().astype("<u4").tobytes()
                    ends = (4 * np.cumsum([0, *codes.value_lengths().to_pylist()])).tolist()
                    ids.words.update(zip(words, (data[a:b] for a, b in zip(ends, ends[1:]))))
                    back.words.update(zip(words, (one.encode("latin-1") for one in some.column("decoded").to_pylist())))
                    continue
                found = []
                for text in some.column("text").to_pylist():
                    parts = _parts(text)
                    code = b"".join(map(ids.__getitem__, parts))
                    found.append((len(code) // 4, hashlib.sha256(code).hexdigest(),
                                  hashlib.sha256(b"".join(map(back.__getitem__, parts))).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), *(pa.array(column) for column in zip(*found))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    words = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        list_words, f"doc_id {kind}, text binary, word binary, bytes array<int>")
    codes = words.select("doc_id", "text", "word", F.when(F.size("bytes") > 0, encoded(F.col("bytes"), ranks)).otherwise(
        F.when(F.col("word").isNotNull(), F.array().cast("array<int>"))).alias("ids"))
    return codes.withColumn("decoded", decoded(F.col("ids"), ranks)).mapInArrow(
        join_up, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


_CUT = regex.compile(r"(?<=\S)(?= )")
_WORDS = regex.compile(PATTERN)
# A space after white space (or the last byte of any longer character) and before white space or the end.
_LONG_SPACE = re.compile(rb" (?<=[\x09-\x0d\x1c-\x20\x80-\xbf] )"
                         rb"(?=[\x09-\x0d\x1c-\x20]|\xc2[\x85\xa0]|\xe1\x9a|\xe2[\x80\x81]|\xe3\x80|\Z)")
