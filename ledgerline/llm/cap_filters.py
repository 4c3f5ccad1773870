"""Spherical-cap filters from a random product code.

A filter is a direction; a vector passes those closest to it.  Directions are
all combinations of one codeword from each block of coordinates, so many
filters need few codewords, and the closest filters of a vector are found from
the closest codewords of each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CapFilters:
    """``words ** blocks`` filters over vectors of ``dimension`` coordinates."""

    dimension: int
    words: int
    blocks: int
    passed: int  # filters that a vector passes, whatever their number
    seed: int = 1

    def codewords(self) -> list[np.ndarray]:
        rng = np.random.default_rng([self.seed, self.dimension])
        parts = [rng.standard_normal((self.words, len(part)))
                 for part in np.array_split(np.arange(self.dimension), self.blocks)]
        return [p / np.linalg.norm(p, axis=1, keepdims=True) for p in parts]

    def passing(self, unit: np.ndarray) -> np.ndarray:
        """The filters that each of the unit vectors passes, a sorted row for each."""
        sums, codes = np.zeros((len(unit), 1)), np.zeros((len(unit), 1), np.int64)
        for part, words in zip(np.array_split(unit, self.blocks, axis=1), self.codewords()):
            near, word = _largest(part @ words.T, self.passed)
            # With both lists in falling order, i * j sums are at least the one of the i-th and j-th.
            i, j = np.nonzero(np.outer(np.arange(1, sums.shape[1] + 1), np.arange(1, near.shape[1] + 1)) <= self.passed)
            sums, best = _largest(sums[:, i] + near[:, j], self.passed)
            codes = np.take_along_axis(codes[:, i] * self.words + word[:, j], best, axis=1)
        return np.sort(codes, axis=1)


def _largest(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest values of each row in falling order, and where they stand."""
    if values.shape[1] > most:
        at = np.argpartition(values, -most, axis=1)[:, -most:]
    else:
        at = np.broadcast_to(np.arange(values.shape[1]), values.shape)
    found = np.take_along_axis(values, at, axis=1)
    order = np.argsort(-found, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(at, order, axis=1)
