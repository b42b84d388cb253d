"""Suffix arrays by the difference-cover method, in numpy."""

from __future__ import annotations

import numpy as np


def _packed(*parts: np.ndarray) -> np.ndarray:
    """One number for each tuple of symbols, in the order of the tuples."""
    code = parts[0].astype(np.int64)
    for part in parts[1:]:
        width = int(part.max(initial=0)).bit_length()
        if int(code.max(initial=0)).bit_length() + width > 62:
            code = np.unique(code, return_inverse=True)[1]
        code = code << width | part
    return code


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, for symbols that are positive.

    The suffixes at positions that 3 does not divide are sorted by their first
    three symbols and named by their rank. While names are shared, the string
    of names is sorted the same way. The other suffixes follow from one symbol
    and the rank of the sampled suffix behind it, and are merged in.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(3, np.int64)])
    # One more sampled suffix, an empty one, ends the names of the first half.
    ones = np.arange(1, n + (n % 3 == 1), 3)
    sample = np.concatenate([ones, np.arange(2, n, 3)])
    triples = _packed(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(triples, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = triples[order[1:]] != triples[order[:-1]]
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(fresh)
    if not fresh.all():
        order = suffix_array(names)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample[order]] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_packed(s[rest], ranks[rest + 1]), kind="stable")]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    place = np.arange(len(rest))
    both = np.concatenate([rest, first])
    codes = _packed(s[both], ranks[both + 1])
    place += np.searchsorted(codes[len(rest) :], codes[: len(rest)])
    both = np.concatenate([rest, second])
    codes = _packed(s[both], s[both + 1], ranks[both + 2])
    place += np.searchsorted(codes[len(rest) :], codes[: len(rest)])
    out = np.empty(n, np.int64)
    free = np.ones(n, bool)
    out[place] = rest
    free[place] = False
    out[free] = sampled
    return out
