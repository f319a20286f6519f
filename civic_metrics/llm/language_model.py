"""Word-pair language model with deleted interpolation, counted over and applied to whole texts.

The probability of a word mixes three estimates: how often it followed the word before it, how often
it occurs at all, and an equal share for every known word and one unknown. The weights of the mix
depend on how often the word before was seen. Expectation maximisation learns them from the training
counts with each occurrence deleted from its own estimate, as if it were held out.

Counts are exchanged by bundles of documents: a bundle sends the keys and counts of its distinct
words and pairs, split by key range; each range adds up the counts of all bundles and answers every
bundle with totals in the order of its keys. No row per word is ever shuffled, and frequent words cost no
more than rare ones. Keys are 48 bits beside the range, of a 64-bit hash.

Defined results for odd input: a null text is empty and has its end token only; repeated rows count
and are scored each; without training documents every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm.bundles import bundled, one_by_one, unpacked, with_answers
from civic_metrics.llm.common import runs, staged
from civic_metrics.llm.word_hash import mixed, word_keys

END = np.uint64(0x0E4D)
CONTEXTS = 24        # classes of context frequency: 0, 1, 2-3, 4-7, ...
GRID, STEP = 48, 0.25  # cells of log10 probability


class _Words:
    """The tokens of a bundle: distinct words and pairs, and where they occur."""

    def __init__(self, payload: bytes) -> None:
        table = unpacked(payload)
        self.doc_ids = table.column("doc_id").combine_chunks()
        self.learns = table.column("learns").to_numpy()
        texts = [np.append(word_keys(text.lower()), END) for text in table.column("text").to_pylist()]
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        tokens = np.concatenate(texts)
        before = np.roll(tokens, 1)  # a text's first word follows the end of another
        before[0] = END
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens), return_inverse=True)
        self.context = np.concatenate([[np.searchsorted(self.words, END)], self.word[:-1]])
        self.counted = np.repeat(self.learns, self.lengths)


def _squeezed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit keys as compressed planes of their differences' bytes."""
    steps = np.diff(keys, prepend=np.uint32(0)).astype("<u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * length, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(planes.reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


def _questions(bits: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, payload in ((row["bundle"], row["payload"]) for row in one_by_one(rows)):
            found = _Words(payload)
            for kind, keys, places in ((0, found.words, found.word), (1, found.pairs, found.pair)):
                counts = np.bincount(places[found.counted], minlength=len(keys)).astype(np.uint32)
                part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
                parts, starts = np.unique(part, return_index=True)
                short = (keys << np.uint64(bits)) >> np.uint64(16)
                cuts = [*starts.tolist(), len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bundle] * len(parts)), pa.array([kind] * len(parts)), pa.array(parts),
                     pa.array([_squeezed((short[a:b] >> np.uint64(16)).astype("<u4")) for a, b in zip(cuts, cuts[1:])]),
                     pa.array([short[a:b].astype("<u2").tobytes() for a, b in zip(cuts, cuts[1:])]),
                     pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                    ["bundle", "kind", "part", "high", "low", "counts"])
    return batches


def _totals(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one key range over all bundles; ``types`` and ``tokens`` stand in its first answer."""
    for table in runs(rows, ["kind", "part"]):
        lows = [np.frombuffer(one, "<u2") for one in table.column("low").to_pylist()]
        high = [_restored(one, len(low)) for one, low in zip(table.column("high").to_pylist(), lows, strict=True)]
        low = np.concatenate(lows)
        counts = np.concatenate([np.frombuffer(one, np.uint32) for one in table.column("counts").to_pylist()])
        keys = np.concatenate(high).astype(np.uint64) << np.uint64(16) | low
        _, place = np.unique(keys, return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        totals, ends = sums[place], np.cumsum([len(one) for one in high])
        first = np.zeros(table.num_rows, np.int64)
        first[0] = 1
        yield pa.RecordBatch.from_arrays(
            [table.column("bundle").combine_chunks(), table.column("kind").combine_chunks(),
             table.column("part").combine_chunks(),
             pa.array([part.astype("<u8" if len(part) and part.max() >= 2 ** 32 else "<u4").tobytes()
                       for part in np.split(totals, ends[:-1])]),
             pa.array([len(part) for part in high], pa.int64()),
             pa.array(first * int((sums > 0).sum())), pa.array(first * int(sums.sum()))],
            ["bundle", "kind", "part", "totals", "keys", "types", "tokens"])


def _counts(answers: list[dict], kind: int) -> np.ndarray:
    own = sorted((a for a in answers if a["kind"] == kind), key=lambda a: a["part"])
    return np.concatenate([np.frombuffer(a["totals"], "<u4" if len(a["totals"]) == 4 * a["keys"] else "<u8")
                           for a in own]).astype(np.int64)


def _class(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], CONTEXTS - 1)


def _cell(probability: np.ndarray) -> np.ndarray:
    """Cell 0 is for probability zero."""
    with np.errstate(divide="ignore"):
        return np.where(probability > 0, 1 + np.clip(-np.log10(probability) / STEP, 0, GRID - 2), 0).astype(np.int64)


def learn_weights(cells: list[tuple[int, int, int, int]], unknown: float, steps: int = 100) -> np.ndarray:
    """Weights (pair, word, unknown) for each class of context frequency, by maximisation.

    ``cells`` counts held-out words by context class and by their cells of pair and word probability.
    """
    weights = np.tile([0.0, 0.9, 0.1], (CONTEXTS, 1))
    table = np.array(cells, np.int64).reshape(-1, 4)
    centre = np.concatenate([[0.0], 10.0 ** (-(np.arange(GRID - 1) + 0.5) * STEP)])
    for group in np.unique(table[:, 0]):
        own = table[table[:, 0] == group]
        estimates = np.stack([centre[own[:, 1]], centre[own[:, 2]], np.full(len(own), unknown)], axis=1)
        mix = np.array([0.4, 0.4, 0.2])
        for _ in range(steps):
            shares = estimates * mix
            shares /= shares.sum(axis=1, keepdims=True)
            mix = np.maximum(own[:, 3] @ shares / own[:, 3].sum(), 1e-6)
            mix /= mix.sum()
        weights[group] = mix
    weights[0] = [0.0, *(weights[0][1:] / weights[0][1:].sum())]  # an unseen context says nothing
    return weights


def score(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the rows where ``learns`` holds.

    Returns ``doc_id, learns, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is
    the add-one score of single words; both scores are log10 probabilities of the whole text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    bundles = bundled(docs.select("doc_id", "text", learns.alias("learns")))
    bits = max(0, int(bundles.count() - 1).bit_length() - 1)
    questions = bundles.mapInArrow(
        _questions(bits), "bundle long, kind long, part long, high binary, low binary, counts binary")
    answers = staged(questions.repartition("kind", "part").sortWithinPartitions("kind", "part").mapInArrow(
        _totals, "bundle long, kind long, part long, totals binary, keys long, types long, tokens long"), "totals")
    size = answers.where("kind = 0").agg(F.sum("types"), F.sum("tokens")).first()
    types, total = size[0] or 0, size[1] or 0
    unknown = 1.0 / (types + 1)
    answered = staged(with_answers(bundles, answers.drop("types", "tokens")), "answered")

    def cells(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(rows):
            found = _Words(row["payload"])
            words, pairs = _counts(row["answers"], 0), _counts(row["answers"], 1)
            use = found.counted
            context = words[found.context[use]] - 1
            pair = (pairs[found.pair[use]] - 1) / np.maximum(context, 1)
            word = (words[found.word[use]] - 1) / max(1, total - 1)
            flat = (_class(context) * GRID + _cell(pair)) * GRID + _cell(word)
            at, often = np.unique(flat, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(often)], ["cell", "often"])

    held_out = answered.mapInArrow(cells, "cell long, often long").groupBy("cell").agg(F.sum("often")).collect()
    weights = learn_weights([(c // GRID ** 2, c // GRID % GRID, c % GRID, n) for c, n in held_out], unknown)

    def scores(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(rows):
            found = _Words(row["payload"])
            words, pairs = _counts(row["answers"], 0), _counts(row["answers"], 1)
            word, context = words[found.word], words[found.context]
            mix = weights[_class(context)]
            mixture = (mix[:, 0] * pairs[found.pair] / np.maximum(context, 1) + mix[:, 1] * word / max(1, total)
                       + mix[:, 2] * unknown)
            starts = np.cumsum(found.lengths) - found.lengths
            base = np.log10((word + 1) / (total + types + 1))
            yield pa.RecordBatch.from_arrays(
                [found.doc_ids, pa.array(found.learns), pa.array(found.lengths),
                 pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(starts), total, np.int64)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(np.log10(mixture), starts))],
                ["doc_id", "learns", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return answered.mapInArrow(
        scores, f"doc_id {kind}, learns boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")
