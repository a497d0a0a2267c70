"""Longest previous factors of byte texts, from sorted suffixes."""

from __future__ import annotations

import numpy as np


def _ranks(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Rank of every position by its next 8, 16, 32 ... bytes, up to ``length``."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    word = sum((padded[j : j + len(data)] << np.uint64(56 - 8 * j) for j in range(8)), np.zeros(len(data), np.uint64))
    h, ranks = 8, {8: np.unique(word, return_inverse=True)[1].astype(np.uint64)}
    while 2 * h <= length:
        later = np.append(ranks[h][h:], np.zeros(min(h, len(data)), np.uint64))
        ranks[2 * h] = np.unique(ranks[h] << np.uint64(32) | later, return_inverse=True)[1].astype(np.uint64)
        h *= 2
    return ranks


def _common(data: np.ndarray, ranks: dict[int, np.ndarray], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``length``."""
    found = np.zeros(len(a), np.int64)
    widths = sorted(ranks, reverse=True)
    for h in [widths[0]] * (length // widths[0]) + widths[1:] + [1] * 7:
        rank = ranks.get(h, data)
        inside = found + h <= length
        at = np.where(inside, found, 0)
        found += h * (inside & (rank[a + at] == rank[b + at]))
    return found


def _previous(place: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For suffixes in order, the longest common prefix with the nearest one before that has a smaller place."""
    before, shared = np.arange(len(place)) - 1, common.copy()
    while True:
        go = np.flatnonzero((before >= 0) & (place[before] > place))
        if not len(go):
            return np.where(before >= 0, shared, 0)
        # Everything between has a larger place, so one may jump on from the one found so far.
        via = before[go]
        shared[go], before[go] = np.minimum(shared[go], shared[via]), before[via]


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Longest match of each start with an earlier start, and with a later one, at most ``length`` bytes.

    ``starts`` ascend and each has ``length`` bytes of ``data`` after it;
    ``length`` is 8 or more. Returns two columns. In suffix order, the longest
    earlier match of a suffix is one of the nearest suffixes on either side
    that start earlier in the text.
    """
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    ranks = _ranks(data, length)
    h = max(ranks)
    key = ranks[h][starts] << np.uint64(32) | ranks[h][starts + length - h]
    order = np.argsort(key, kind="stable")
    at = starts[order]
    common = np.append(0, _common(data, ranks, at[:-1], at[1:], length))
    factors = np.zeros((len(starts), 2), np.int64)
    for side, place in enumerate((at, -at)):
        after = _previous(place[::-1], np.append(0, common[:0:-1]))[::-1]
        factors[order, side] = np.maximum(_previous(place, common), after)
    return factors
