"""Counts taken from one whole text: characters, words, lines and their repetitions.

Words are the runs between ASCII white space, so everything works on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = np.frombuffer(b"\x09\x0a\x0b\x0c\x0d\x20", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WINDOW = 8

# Odd multipliers, one for each place in a window of words.
_PLACES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word; equal within one process for equal words."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def repeated_words(keys: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, the first included."""
    starts = len(keys) - window + 1
    if starts < 2:
        return 0
    mixed = np.zeros(starts, np.uint64)
    for place in range(window):
        mixed += keys[place:place + starts] * _PLACES[place]
    order = np.argsort(mixed)
    ranked = mixed[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    found = np.zeros(starts, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    change = np.zeros(len(keys) + 1, np.int64)
    change[:starts] += found
    change[window:] -= found
    return int((np.cumsum(change)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def word_characters(counts: np.ndarray) -> int:
    """Code points outside white space, from the byte counts of a text."""
    return int(counts.sum() - counts[0x80:0xC0].sum() - counts[WHITE_SPACE].sum())
