"""Token counts under a unigram model, with one search per shared word beginning.

A word's best segmentation into vocabulary pieces maximises the sum of the pieces' scores. The best
score of a beginning does not depend on what follows, so words are put into a trie and the scores
are computed once for every beginning they share. A word's count of pieces is stored where it ends.
Sorted words visit the trie depth first: only the path from the root to the current word is held.

The vocabulary comes from a public tokenizer file. Its pieces are ranked by frequency; a piece of
rank r scores as under Zipf's law, ``-log(r + 2.7)``. Characters outside the vocabulary count as
their UTF-8 bytes.

Defined results for odd input: a null text or one without words has no tokens; repeated rows are
counted each; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from civic_metrics.llm.common import text_bytes

WORD_START = "▁"
BYTE_SCORE = -20.0
CACHED_WORDS = 500_000


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Scores of the pieces of a sentencepiece model file; control and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {piece: -log(rank + 2.7) for rank, piece in enumerate(pieces, 1)}


def trie_counts(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """Number of pieces of the best segmentation of every word; ties take fewer pieces."""
    longest = max(map(len, scores), default=1)
    counts: dict[str, int] = {}
    path = ""
    best: list[tuple[float, int]] = [(0.0, 0)]  # for each beginning: score, minus its pieces
    for word in sorted(words):
        shared = 0
        for a, b in zip(path, word, strict=False):
            if a != b:
                break
            shared += 1
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, pieces = best[end - 1]
            width = len(word[end - 1].encode("utf-8", "replace"))
            found = (score + width * BYTE_SCORE, pieces - width)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    before = best[start]
                    found = max(found, (before[0] + piece, before[1] - 1))
            best.append(found)
        path = word
        counts[word] = -best[-1][1]
    return counts


_known: dict[str, dict[bytes, int]] = {}


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text; a word is a run outside ASCII white space."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = piece_scores(vocabulary), _known.setdefault(vocabulary, {})
        for batch in rows:
            texts = [text.as_py().split() for text in batch.column("text")]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = {word for words in texts for word in words if word not in known}
            if new:
                names = {WORD_START + word.decode("utf-8", "replace"): word for word in new}
                found = trie_counts(list(names), scores)
                known.update((word, found[WORD_START + word.decode("utf-8", "replace")]) for word in new)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        batches, f"doc_id {kind}, n_words long, n_tokens long")
