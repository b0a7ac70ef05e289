"""Hashes of all parts of a text at once, from one running sum over its bytes."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size, inverse = max(n, 1 << 16), pow(_STEP, -1, 1 << 64)
        _powers = tuple(np.multiply.accumulate(np.array([1] + [b] * size, np.uint64))
                        for b in (_STEP, inverse))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def part_hashes(data: np.ndarray):
    """A function that hashes the parts data[start:end] for arrays of starts and ends."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    return lambda start, end: mixed((total[end] - total[start]) * down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    span, runs = 1, values
    while 2 * span <= length:
        runs, span = mixed(runs[:-span] * np.uint64(_STEP) + runs[span:]), 2 * span
    return mixed(runs[:n] * np.uint64(_STEP) + runs[length - span:length - span + n]) if span < length else runs[:n]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
