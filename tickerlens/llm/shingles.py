"""Hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word of all texts, the texts' offsets in words, and where each word begins in ``data``.

    Words are what ASCII white space parts.  The hash is a polynomial in the
    word's bytes, read off running sums, so no word is handled by itself.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edge = np.ones(len(data) + 1, bool)
    edge[:-1] = space
    first = ~edge[:-1]
    first[1:] &= space[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = ~space[starts]
    begins = np.flatnonzero(first)
    last = ~edge[:-1] & edge[1:]
    last[starts[1:] - 1] |= ~space[starts[1:] - 1]
    ends = np.flatnonzero(last) + 1
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * _powers(_BACK, size)[begins])
    return hashes, np.searchsorted(begins, offsets), begins


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words inside a text, and the texts' offsets in runs.

    A shorter text that has words is one run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(offsets[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    ends = np.repeat(offsets[1:], runs)
    total = np.zeros(len(starts), np.uint64)
    for i in range(length):
        at = starts + i
        word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(words) else total
        total = total * np.uint64(_BASE) + word
    return mix(total), bounds
