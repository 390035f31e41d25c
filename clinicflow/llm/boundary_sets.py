"""Sorted sets of text offsets that answer "where is boundary number k", laid out like Roaring bitmaps.

The offsets are split by their upper bits into ranges of 65,536. Each range with members has a
container of the smallest kind for them: a sorted array, a bitmap, or runs of consecutive offsets.
Cumulative cardinalities say which container holds the k-th member; a local select finds it there.
"""

from __future__ import annotations

import numpy as np

RANGE = 1 << 16
BITMAP_BYTES = RANGE // 8


class ArrayContainer:
    """Up to a few thousand members as they are; two bytes each."""

    def __init__(self, low: np.ndarray) -> None:
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """One bit for each offset of the range, with the number of members before each byte."""

    def __init__(self, low: np.ndarray) -> None:
        bits = np.zeros(RANGE, dtype=np.uint8)
        bits[low] = 1
        self.octets = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.octets), dtype=np.int32) - np.bitwise_count(self.octets)

    def select(self, k: int) -> int:
        octet = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = int(self.octets[octet])
        for _ in range(k - int(self.before[octet])):
            bits &= bits - 1  # drops the lowest member
        return octet * 8 + (bits & -bits).bit_length() - 1


class RunContainer:
    """Runs of consecutive offsets: where each begins and how many members stand before it."""

    def __init__(self, low: np.ndarray, firsts: np.ndarray) -> None:
        self.starts, self.before = low[firsts].astype(np.uint16), firsts.astype(np.int32)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below 65,536."""
    firsts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low, firsts)
    return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """An immutable set of offsets, built from a sorted array of distinct ones."""

    def __init__(self, offsets: np.ndarray) -> None:
        high = offsets >> 16
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.bases = high[starts] << 16
        self.totals = np.append(starts, len(offsets))  # members before each container, then all
        self.containers = [container(offsets[a:b] - base) for a, b, base in zip(self.totals, self.totals[1:], self.bases)]

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, k: int) -> int:
        """The k-th smallest offset, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.totals, k, side="right")) - 1
        return int(self.bases[at]) + self.containers[at].select(k - int(self.totals[at]))
