"""The largest eigenvalues of a symmetric matrix and their vectors.

Householder reflections make the matrix tridiagonal, Sturm counts bisect for the wanted eigenvalues
only, and inverse iteration finds their vectors. Vectors of eigenvalues that lie close together are
made orthogonal to each other at every step.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the matrix's size belong to one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, turn`` with ``matrix = turn @ T @ turn.T`` for the tridiagonal ``T``."""
    rest, turn = np.array(matrix, float), np.eye(len(matrix))
    for column in range(len(rest) - 2):
        mirror = rest[column + 1:, column].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        rest[column + 1:] -= 2 * np.outer(mirror, mirror @ rest[column + 1:])
        rest[:, column + 1:] -= 2 * np.outer(rest[:, column + 1:] @ mirror, mirror)
        turn[:, column + 1:] -= 2 * np.outer(turn[:, column + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), turn


def count_below(diagonal: list[float], squares: list[float], limit: float, least: float) -> int:
    """Eigenvalues below ``limit``: the negative pivots of ``T - limit`` (its Sturm count)."""
    below, pivot = 0, 1.0
    for value, square in zip(diagonal, squares, strict=True):
        pivot = value - limit - square / pivot
        if abs(pivot) < least:
            pivot = -least
        below += pivot < 0
    return below


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows."""
    size = len(matrix)
    diagonal, beside, turn = tridiagonal(matrix)
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    scale = max(abs(low), abs(high)) or 1.0
    entries, squares = diagonal.tolist(), [0.0, *(beside ** 2).tolist()]
    values = []
    for place in range(min(count, size)):
        lower, upper = low - 1e-15 * scale, values[-1] if values else high + 1e-15 * scale
        for _ in range(100):
            middle = (lower + upper) / 2
            if not lower < middle < upper:
                break
            if count_below(entries, squares, middle, 1e-300 + 1e-30 * scale) < size - place:
                lower = middle
            else:
                upper = middle
        values.append((lower + upper) / 2)

    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start, vectors = np.random.default_rng(0), []
    for place, value in enumerate(values):
        cluster = place
        while cluster and values[cluster - 1] - values[cluster] < CLUSTER * scale:
            cluster -= 1
        # A shift beside the eigenvalue keeps the system solvable; equal values get shifts of their own.
        shifted = band - (value + (1 + place - cluster) * 4e-16 * scale) * np.eye(size)
        vector = start.standard_normal(size)
        for _ in range(6):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in vectors[cluster:]:
                    vector -= (vector @ other) * other
        vectors.append(vector / np.linalg.norm(vector))
    return np.array(values), np.array(vectors).reshape(-1, size) @ turn.T
