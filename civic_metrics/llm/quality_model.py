"""Quality classifier: an additive model over counts taken from each whole text.

The model is fitted on a bounded sample of labelled texts (``max_training`` ids, taken in the order
of a hash of the id) and then scores every text in one pass without a shuffle.

Defined results for odd input: a null text counts as empty and gets a score like any other; rows
that repeat get the same score each; labels other than 0 and 1, null ids and ids with conflicting
labels teach nothing; without usable labels every text scores 0.5. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm import text_measures as tm
from civic_metrics.llm.additive_model import AdditiveModel, fit
from civic_metrics.llm.common import text_bytes

MAX_TRAINING = 20_000
FEATURES = ("log_words", "word_length", "symbols", "capitals", "digits", "exclamations", "bars",
            "full_stops", "distinct_words", "commonest_word", "doubled_words", "repeated_words",
            "repeated_lines", "odd_bytes")


def features_of(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text; zeros for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts = len(words), tm.byte_counts(text)
    keys = tm.word_keys(words)
    _, often = np.unique(keys, return_counts=True)
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    characters = max(1, tm.word_characters(counts))
    return [
        np.log1p(n), characters / n, counts[tm.SYMBOLS].sum() / characters,
        counts[65:91].sum() / letters, counts[48:58].sum() / characters,
        counts[33] / characters, counts[124] / n, counts[46] / n,
        len(often) / n, often.max() / n, float((keys[1:] == keys[:-1]).sum()) / n,
        tm.repeated_words(keys) / n, tm.repeated_lines(text) / (1 + counts[10]),
        counts[:9].sum() / characters,
    ]


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features_of(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.list_(pa.float64()))],
            ["doc_id", "label", "features"])


def train(docs: DataFrame, labels: DataFrame, *, label: str = "quality",
          max_training: int = MAX_TRAINING) -> AdditiveModel:
    """Fit the model on texts of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels``."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("most"))
             .where("label = most").select("doc_id", "label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    texts = (docs.select("doc_id", text_bytes().alias("text"))
             .join(F.broadcast(chosen), "doc_id")  # max_training small rows at most
             .select("doc_id", "label", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (texts.mapInArrow(_feature_batches, f"doc_id {kind}, label int, features array<double>")
            .groupBy("doc_id").agg(F.min(F.struct("features", "label")).alias("row"))
            .select("doc_id", "row.*").toPandas().sort_values("doc_id"))
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(features, rows["label"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with ``score`` from 0 to 1."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([features_of(text.as_py()) for text in batch.column("scored_text")])
            scores = model.score(found.reshape(batch.num_rows, len(FEATURES)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), pa.array(scores, pa.float64())],
                [*keep, "score"])

    schema = docs.select(*keep).schema.add("score", "double")
    return docs.select(*keep, text_bytes().alias("scored_text")).mapInArrow(batches, schema)
