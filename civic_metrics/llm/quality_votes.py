"""Quality rules under weak supervision: rules vote or abstain, and their votes are weighed.

Each rule votes only on what it knows: a text full of symbols is bad, but one without symbols need
not be good. Expectation maximisation over all documents estimates, without labels, how often each
rule's votes are right. A text is kept if its posterior probability of being good reaches one half.

Rules for good and for bad texts can both speak, as for prose with a refrain. The rule that more
often contradicts the others then weighs less. A vote never counts for its opposite, though: every
rule is taken to be right more often than not (``LEAST_ACCURACY``), so a text that only rules against
it speak on is never kept.

The votes of all documents are counted by pattern first; there are at most ``2 ** len(RULES)``
patterns, whatever the number of documents, and only these counts reach the driver.

Defined results for odd input: a null text has no words; texts below ``min_words`` words, or with
more than ``max_repeated_percent`` of their words in repeated windows, fail the base rule and are
never kept; repeated rows are judged each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_metrics.llm import text_measures as tm
from civic_metrics.llm.common import staged, text_bytes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# What each rule votes when it speaks: "-" for bad, "+" for good. ``measures_of`` has the tests.
RULES = {
    "symbols": "-", "duplicate_lines": "-", "capitals": "-", "doubled_words": "-",
    "exclamations": "-", "odd_word_length": "-", "sentences": "+", "varied_words": "+",
}
LEAST_ACCURACY = 0.55
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures_of(text: bytes) -> tuple[list[int], str]:
    """The values of ``COUNTS`` and the votes of ``RULES`` (``+``, ``-`` or ``0``) for one text."""
    words, counts = text.split(), tm.byte_counts(text)
    n, keys = len(words), tm.word_keys(words)
    characters, symbols = tm.word_characters(counts), int(counts[tm.SYMBOLS].sum())
    lines, repeated = tm.repeated_lines(text), tm.repeated_words(keys)
    values = [n, characters, symbols, lines, repeated]
    if not n:
        return values, "0" * len(RULES)
    symbol_share = symbols / max(1, characters)
    capital_share = counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum())
    doubled_share = (keys[1:] == keys[:-1]).sum() / n
    plain = symbol_share < 0.01 and capital_share < 0.3 and counts[33] < 0.05 * n
    speaks = {
        "symbols": symbol_share >= 0.04,
        "duplicate_lines": lines >= 0.5 * (1 + counts[10]),
        "capitals": capital_share >= 0.6,
        "doubled_words": doubled_share >= 0.15,
        "exclamations": counts[33] >= 0.3 * n,
        "odd_word_length": not 2.5 <= characters / n <= 15,
        "sentences": plain and doubled_share < 0.05 and 0.01 * n <= counts[46] <= 0.3 * n,
        "varied_words": plain and len(set(words)) >= 0.4 * min(n, 500),
    }
    return values, "".join(vote if speaks[rule] else "0" for rule, vote in RULES.items())


def good_probability(patterns: dict[str, int], *, share_good: float = 0.5, accuracy: float = 0.8,
                     steps: int = 200) -> dict[str, float]:
    """Posterior probability of a good text for each vote pattern, from the patterns' counts.

    ``accuracy`` is the first guess of how often a vote is right; rules that contradict the others
    lose weight, rules that agree gain some. ``share_good`` is the probability without any vote.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[name] for name in names], float)
    votes = np.array([[{"+": 1, "-": -1}.get(vote, 0) for vote in name] for name in names])
    right, prior = np.full(votes.shape[1], accuracy), np.log(share_good / (1 - share_good))
    for _ in range(steps):
        good = 1.0 / (1.0 + np.exp(-np.clip(prior + votes @ np.log(right / (1 - right)), -50, 50)))
        agrees = np.where(votes > 0, good[:, None], np.where(votes < 0, 1 - good[:, None], 0))
        # Ten votes' worth of the first guess keep a rule that rarely speaks near it.
        update = ((weight @ agrees + 10 * accuracy) / (weight @ np.abs(votes) + 10)).clip(LEAST_ACCURACY, 0.99)
        if np.abs(update - right).max() < 1e-9:
            break
        right = update
    return dict(zip(names, good.tolist(), strict=True))


def judge(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), *, min_words: int = MIN_WORDS,
          max_repeated_percent: int = MAX_REPEATED_PERCENT) -> DataFrame:
    """The columns ``keep`` of every row with its counts, votes, ``good_probability`` and ``kept``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [measures_of(text.as_py()) for text in batch.column("judged_text")]
            numbers = np.array([values for values, _ in found], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in keep), *map(pa.array, numbers.T.copy()),
                 pa.array([votes for _, votes in found], pa.string())], [*keep, *COUNTS, "votes"])

    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("votes", "string")
    measured = staged(docs.select(*keep, text_bytes().alias("judged_text"))
                      .mapInArrow(batches, schema), "quality-votes")
    # The base rule decides about its texts alone, so they teach the other rules nothing.
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    patterns = {row["votes"]: row["count"]
                for row in measured.where(~failed).groupBy("votes").count().collect()}
    found = good_probability(patterns)
    table = docs.sparkSession.createDataFrame(
        [(votes, p) for votes, p in found.items()], "votes string, good_probability double")
    return (measured.withColumn("base_failed", failed)
            .join(F.broadcast(table), "votes", "left")  # one row for each vote pattern
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("good_probability") >= 0.5, F.lit(False))))
