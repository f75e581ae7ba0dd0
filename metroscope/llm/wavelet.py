"""Wavelet matrix: a sequence of small integers as bit planes that answer questions without unpacking.

Plane 0 holds the highest bit of every value in order.  For each next plane the
values are re-ordered stably, those with a 0 in the plane before them first.  A
count of ones before every 512th bit makes ``rank`` (ones before a place) and
``select`` (place of the k-th one) quick.
"""

from __future__ import annotations

import numpy as np

STEP = 512  # bits between two stored counts


class WaveletMatrix:
    """``planes``: packed bits, one row for each bit of a value; ``zeros``: each plane's zeros."""

    def __init__(self, planes: np.ndarray, n: int):
        self.planes, self.n, self.width = planes, n, len(planes)
        ones = np.bitwise_count(planes.view("<u8")).reshape(self.width, -1, STEP // 64).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((self.width, 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = n - self.before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        n = len(values)
        planes = np.zeros((width, -(-n // STEP) * STEP // 8), np.uint8)
        for level in range(width):
            bits = (values >> (width - 1 - level) & 1).astype(bool)
            planes[level, :-(-n // 8)] = np.packbits(bits, bitorder="little")
            values = np.concatenate([values[~bits], values[bits]])
        return cls(planes, n)

    def values(self, kind: str = "<u4") -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, kind)
        for level in reversed(range(self.width)):
            bits = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            after, out = out, np.empty(self.n, kind)
            out[~bits] = after[:self.zeros[level]]
            out[bits] = after[self.zeros[level]:] | out.dtype.type(1 << (self.width - 1 - level))
        return out

    def _rank(self, level: int, at: int) -> int:
        """Ones of a plane before place ``at``."""
        block, rest = divmod(at, STEP)
        part = np.unpackbits(self.planes[level, block * STEP // 8:(at + 7) // 8], bitorder="little")[:rest]
        return int(self.before[level, block]) + int(part.sum())

    def _select(self, level: int, k: int, bit: int) -> int:
        """Place of the ``k``-th (from 0) one or zero of a plane."""
        before = self.before[level] if bit else np.arange(self.before.shape[1]) * STEP - self.before[level]
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * STEP // 8:(block + 1) * STEP // 8], bitorder="little")
        return block * STEP + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def __getitem__(self, at: int) -> int:
        """The value at place ``at``."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(self.width):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            value = value << 1 | bit
            at = int(self.zeros[level]) + ones if bit else at - ones
        return value

    def _narrow(self, value: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` within [start, stop) stand after the last plane."""
        for level in range(self.width):
            a, b = self._rank(level, start), self._rank(level, stop)
            if value >> (self.width - 1 - level) & 1:
                start, stop = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of ``value`` in places [start, stop)."""
        if value >> self.width:
            return 0
        a, b = self._narrow(value, start, self.n if stop is None else stop)
        return b - a

    def find(self, value: int, k: int = 0) -> int:
        """Place of the ``k``-th occurrence of ``value``, from 0."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        at = self._narrow(value, 0, self.n)[0] + k
        for level in reversed(range(self.width)):
            bit = value >> (self.width - 1 - level) & 1
            at = self._select(level, at - int(self.zeros[level]) * bit, bit)
        return at
