"""64-bit keys of the words of a text, the same in every process, computed without a Python loop."""

from __future__ import annotations

import numpy as np

_BASE = 0xC2B2AE3D27D4EB4F  # odd, so that it has an inverse modulo 2**64
_BYTE_KEYS = np.random.default_rng(20_240_501).integers(1, 2 ** 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _running_powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _grow(length: int) -> None:
    global _powers, _inverses
    if len(_powers) < length:
        size = 1 << length.bit_length()
        _powers = _running_powers(_BASE, size)
        _inverses = _running_powers(pow(_BASE, -1, 1 << 64), size)


def word_keys(text: bytes) -> np.ndarray:
    """Keys of the words (runs outside ASCII white space) of a UTF-8 text, in order."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    bounds = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(bounds):
        return np.zeros(0, np.uint64)
    starts, ends = bounds[::2], bounds[1::2]
    _grow(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverses[starts])


def shingle_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Keys of all runs of ``size`` words; a shorter text counts as one run."""
    if not len(words):
        return words
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, np.uint64(run))
    for place in range(run):
        total = mixed(total + words[place:place + len(total)])
    return total
