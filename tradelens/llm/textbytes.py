"""Vectorised work on the UTF-8 bytes of many texts at once, for use inside Spark tasks.

A task gets its texts as Arrow arrays. :func:`text_blocks` cuts them into
blocks of whole texts of about two megabytes, so that the working arrays stay
small however many texts a batch holds. Hashes are 64-bit polynomial hashes
of byte ranges, the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


_BYTES = constants(256, 1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have[:n]


@dataclass
class TextBlock:
    """Consecutive texts: ``first`` is the row of the first, ``bounds`` holds where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin and end of every run of bytes other than ASCII white space, and the first word of each text."""
        black = ~_WHITE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.zeros(len(black) + 1, bool)
        before[1:] = black
        after = np.zeros(len(black) + 1, bool)
        after[:-1] = black
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def prefix(self, fold: bool = False) -> np.ndarray:
        """Running hash of the bytes; with ``fold``, A-Z count as a-z."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTES)[self.data] * _powers(_BASE, len(self.data)), out=out[1:])
        return out

    def hashes(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range, the same wherever the range stands."""
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Whole texts in blocks of about ``most`` bytes, a longer text alone; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield TextBlock(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + length - 1``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)
