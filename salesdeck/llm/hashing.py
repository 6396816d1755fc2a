"""Rolling hashes and content-defined anchors over sequences, vectorised with numpy.

An anchor is the position of the smallest gram hash in some window of grams. Two equal stretches
of `gram + width - 1` units have their anchors at the same places, wherever they lie in their
documents, so copies can be found by looking at anchors alone: about 2 in `width` positions.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C55
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_codes(data: bytes) -> np.ndarray:
    """A random-looking 64-bit code for every byte."""
    return _BYTE_CODES[np.frombuffer(data, np.uint8)]


def _grow(n: int) -> None:
    """Keep the powers of the base and of its inverse, modulo 2**64, for n positions at least."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        inverse = pow(_BASE, -1, 1 << 64)
        steps = np.ones((2, size), np.uint64)
        steps[:, 1:] = np.array([[_BASE], [inverse]], np.uint64)
        _powers, _inverses = np.cumprod(steps, axis=1, dtype=np.uint64)


class RollingHash:
    """Hashes of any stretch of a sequence of 64-bit codes, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        _grow(self.n + 1)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes * _powers[: self.n], out=self._sums[1:])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every stretch of `length` codes, by start."""
        count = max(0, self.n - length + 1)
        return mix((self._sums[length : length + count] - self._sums[:count]) * _inverses[:count])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the stretch from each start to its end (exclusive)."""
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts])


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every `width` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions whose gram hash is the smallest of some `width` consecutive ones; ties all count."""
    if len(grams) < width:
        return np.empty(0, np.int64)
    least = _sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), width, np.maximum))
