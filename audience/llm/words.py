"""Finding and hashing the words of many texts at once with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def word_bytes(separators: bytes) -> np.ndarray:
    """A table of 256 flags: true for each byte that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words end at the six ASCII white-space characters.
SPACED = word_bytes(b" \t\n\x0b\x0c\r")


def spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    The last result has one entry more than there are texts. No word crosses
    from one text into the next.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = table[data]
    fresh = inside[:-1].astype(bool)
    fresh[1:] &= inside[:-2] == 0
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    fresh[edges] = inside[edges] == 1
    last = inside[:-1].astype(bool) & (inside[1:] == 0)
    closing = edges[1:] - 1
    last[closing] = inside[closing] == 1
    starts = np.flatnonzero(fresh)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; it depends on those bytes alone."""
    size = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words inside one text, and its first word's index."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + word_hashes[i : i + n]
    whole = np.ones(len(word_hashes) + 1, bool)
    for edge in first[1:-1]:
        whole[max(0, edge - size + 1) : edge] = False
    at = np.flatnonzero(whole[:n])
    return mix(out[at]), at
