"""Hashed words and word shingles of a text, computed over whole byte arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, "uint64"), np.ones(1, "uint64")]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse, up to ``size`` at least."""
    if len(_powers[0]) < size:
        for i, factor in enumerate((BASE, INVERSE)):
            table = np.full(2 * size, factor, "uint64")
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text``, A-Z in lower case; words end at ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), "uint8")
    inside = np.zeros(len(data) + 2, "int8")
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64")
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum((data.astype("uint64") + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, "uint64")
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(total))
