"""Rolling digests over texts as sequences of bytes or of words.

A digest depends only on the content of a stretch, so equal stretches have
equal digests wherever they lie. All of them come from one running total, at a
fixed cost per element and without a Python loop.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
#: Bytes that are handled at once, so that a long text needs little memory.
STEP = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (FACTOR, pow(FACTOR, -1, 2**64)):
        powers = np.full(length, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, at least ``length`` of each."""
    return _powers(max(1 << (length - 1).bit_length(), 2 * STEP))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Digests:
    """Digests of any stretches of ``values``."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.totals = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.totals[1:])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.totals[end] - self.totals[first]) * self.down[first] + (end - first).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Digests of all stretches of ``length`` elements."""
        count = len(self.totals) - length
        return mixed((self.totals[length:] - self.totals[:count]) * self.down[:count] + np.uint64(length))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_values(data: np.ndarray) -> np.ndarray:
    """One 64-bit number per word, by its bytes."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + STEP, len(data))
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        first, last = word_spans(data[at:end])
        parts.append(Digests(BYTE_VALUES[data[at:end]]).of(first, last))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def byte_values(data: np.ndarray) -> np.ndarray:
    return BYTE_VALUES[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, at a cost that does not depend on ``width``."""
    count = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])
