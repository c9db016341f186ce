"""Word, shingle and window hashes of one text, as numpy arrays inside a task.

Words are the runs of anything but the six ASCII white-space characters (space, tab, line feed,
vertical tab, form feed, carriage return), which is what `bytes.split()` gives for UTF-8 text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map of unsigned 64-bit numbers)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive words, by its first word; none if the text is shorter."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64)))
    return mix((sums[width:] - sums[:-width]) * _powers(_INVERSE, n - width + 1))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs of `width`; a shorter text is one run; no word, no run."""
    words = (text or b"").split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(width, len(words))))
