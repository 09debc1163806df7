"""Hashes of many substrings at once.

With the prefix sums of ``value(byte) * base ** position``, the hash of any
substring is one subtraction and one product, modulo 2 ** 64.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over the word; different inputs stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


class Substrings:
    """Hashes of substrings of one byte string."""

    def __init__(self, content: np.ndarray):
        size = 1 << max(20, int(len(content)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(_VALUES[content] * powers[: len(content)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def all(self, length: int) -> np.ndarray:
        """The hash of the substring of ``length`` from each position that has one."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])


def batches_of(texts: list[bytes], size: int = 1_000_000):
    """Positions from and to which ``texts`` hold about ``size`` bytes, or one longer text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)
