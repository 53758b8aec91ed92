"""Hashes of many stretches of a byte string at once, with numpy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

# Odd multipliers; arithmetic wraps at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Sums modulo 2**64 cannot tell apart some pairs of words from 1,024 characters on.
LONG_WORD = 128
_powers = np.ones((2, 1), np.uint64)


def powers(size: int) -> np.ndarray:
    """BASE and its inverse to the powers 0 to ``size``, in two rows."""
    global _powers
    if _powers.shape[1] <= size:
        steps = np.empty((2, max(size + 1, 1 << 16)), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, BASE, INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(data: np.ndarray, starts, ends) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each pair, in time linear in the data."""
    power = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[0, :len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * power[1][starts])


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the runs of ``size`` words of a text, ascending.

    Words are what ASCII white space separates, with A-Z lower-cased. A text of fewer
    words has one run of all of them; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    border = np.diff(inside)
    starts, ends = np.flatnonzero(border == 1), np.flatnonzero(border == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    words = stretch_hashes(data.astype(np.uint64), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        words[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + words[i:i + len(runs)])
    return np.unique(runs)
