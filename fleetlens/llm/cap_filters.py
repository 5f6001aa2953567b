"""Filters for close directions: spherical caps around the words of a random product code.

A vector is turned by a random rotation and cut into parts. Each part has a small code of random unit
directions, and a filter is one direction from each part's code. A vector passes all filters that it is
nearly as close to as to its closest one, so that none is without filters. Two vectors at a small angle
pass many of the same ones, others hardly any. The filters are never listed: those that a vector passes
are decoded part by part, dropping a beginning as soon as the best possible rest can't reach the
threshold.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Independent codes, parts of each, and filters of each that a vector passes on average. Of pairs at
#: cosine 0.98, about one in 10,000 shares no filter.
CODES, PARTS, PASSED = 3, 3, 6
#: Random directions that set a code's threshold, and numbers held at once while decoding.
_TRIALS, _CELLS = 300, 1 << 22


class ProductCode:
    """Filters for vectors of ``dims`` components; one of ``vectors`` random ones has few in common with others."""

    def __init__(self, dims: int, vectors: int, seed: int):
        rnd = np.random.default_rng([dims, seed])
        self.rotation = np.linalg.qr(rnd.standard_normal((dims, dims)))[0]
        self.parts = [part for part in np.array_split(np.arange(dims), PARTS) if len(part)]
        self.words = max(4, int(np.ceil((PASSED * max(vectors, 1)) ** (1 / len(self.parts)))))
        self.codes = [self._units(rnd, len(part)) / np.sqrt(len(self.parts)) for part in self.parts]
        trials = self._units(rnd, dims, _TRIALS)
        self.margin, step = 0.0, 1e-3
        while self._passed_on_average(trials, self.margin + step) < PASSED and self.margin + step < 2:
            self.margin, step = self.margin + step, 2 * step
        while step > 1e-4:
            step /= 2
            if self._passed_on_average(trials, self.margin + step) < PASSED:
                self.margin += step

    def _units(self, rnd: np.random.Generator, dims: int, count: int | None = None) -> np.ndarray:
        drawn = rnd.standard_normal((count or self.words, dims))
        return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)

    def _passed_on_average(self, trials: np.ndarray, margin: float) -> float:
        return len(self._decode(trials, margin)[0]) / len(trials)

    def _decode(self, units: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        turned = units @ self.rotation
        scores = [turned[:, part] @ code.T for part, code in zip(self.parts, self.codes, strict=True)]
        best = np.array([score.max(axis=1) for score in scores])
        row, total, name = np.arange(len(units)), np.zeros(len(units)), np.zeros(len(units), np.int64)
        for k, score in enumerate(scores):
            reach = best[: k + 1].sum(axis=0) - margin - 1e-12  # the other parts can add their best at most
            at, word = np.nonzero(total[:, None] + score[row] >= reach[row][:, None])
            name, total, row = name[at] * self.words + word, total[at] + score[row[at], word], row[at]
        return row, name

    def passed(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of each filter that the unit vectors pass."""
        step = max(1, _CELLS // (16 * self.words))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for begin in range(0, len(units), step):
            row, name = self._decode(units[begin : begin + step], self.margin)
            found.append((row + begin, name))
        rows, names = zip(*found, strict=True)
        return np.concatenate(rows), np.concatenate(names)


@lru_cache(maxsize=8)
def product_codes(dims: int, vectors: int) -> list[ProductCode]:
    return [ProductCode(dims, vectors, seed) for seed in range(CODES)]
